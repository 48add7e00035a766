"""Streaming jobs over the trip topic.

Each job reads message envelopes as a stream, runs until the available input
is consumed (``availableNow``), keeps its result readable in a fresh folder of
the cluster's shared checkpoint area, and returns that result read back as a
batch DataFrame. The checkpoint lives beside, never inside, the output, so a
job restarted on the same folders resumes without losing or repeating rows.

Jobs come in two forms: ``<job>(spark, tables_dir)`` streams the
``trip_messages`` table of a tables folder, and ``<job>_from(spark, source,
out)`` streams any :class:`MessageSource` or :class:`TopicSource` into given folders.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from farebox.operators import distributions as D
from farebox.operators.lookups import enrich, with_payment
from farebox.operators.records import cleaned, decode_envelope, event_times, raw_codes, typed_trips
from farebox.operators.windows import WINDOWS_PER_ROW, window_counts, with_lateness
from farebox.schemas import EVENT_TIME
from farebox.session import prepare, run_dir, table_path
from farebox.sources.topic import DEFAULT_TOPIC, read_envelopes, read_topic
from farebox.streaming import storage
from farebox.streaming.change_log import BATCH_ID, newest_rows
from farebox.streaming.sinks import append_to_table, current, materialize, run_until_idle

WINDOW_KEYS = ("passenger_count", "window_start", "window_end")


@dataclass(frozen=True)
class MessageSource:
    """Envelope files to stream: a folder, which files in it, how many per micro-batch."""

    path: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    topic: str | None = DEFAULT_TOPIC

    def read(self, spark: SparkSession) -> DataFrame:
        return read_envelopes(
            spark,
            self.path,
            topic=self.topic,
            streaming=True,
            file_glob=self.file_glob,
            max_files_per_trigger=self.max_files_per_trigger,
        )


@dataclass(frozen=True)
class TopicSource:
    """A live Kafka topic to stream; ``options`` are those of Spark's Kafka source."""

    servers: str
    topic: str = DEFAULT_TOPIC
    jaas: str | None = field(default=None, repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, self.servers, self.topic, jaas=self.jaas, **self.options)


@dataclass(frozen=True)
class Output:
    """Where a streaming job keeps its result and, separately, its checkpoint; and when it runs.

    Without a ``trigger`` a job consumes what is available and returns. With
    one, such as ``{"processingTime": "1 minute"}``, it keeps running and
    returns once its query is stopped; its result stays readable meanwhile.
    ``file_format`` is that of the archive tables, for example ``delta`` where
    Delta Lake is installed.
    """

    path: str
    checkpoint: str
    trigger: dict | None = None
    file_format: str = "parquet"

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> Output:
        base = run_dir(spark, job)
        return Output(f"{base}/result", f"{base}/checkpoint")


def table_source(spark: SparkSession, tables_dir: str, topic: str | None = DEFAULT_TOPIC) -> MessageSource:
    """The ``trip_messages`` table of a tables folder, one file or a folder of them, as one stream."""
    path = table_path(tables_dir, "trip_messages")
    if storage.is_folder(spark, path):
        return MessageSource(path, topic=topic)
    return MessageSource(tables_dir.rstrip("/"), file_glob="trip_messages.parquet", topic=topic)


def _run(spark, stream: DataFrame, out: Output, mode: str, finish=None, name=None, keys=None) -> DataFrame | None:
    query = materialize(
        stream,
        out.path,
        out.checkpoint,
        mode=mode,
        finish=finish,
        query_name=name,
        trigger=out.trigger,
        keys=keys,
    )
    run_until_idle(query)
    if keys:
        return None
    return current(spark, out.path) if mode == "complete" else spark.read.parquet(out.path)


def _typed(spark: SparkSession, source: MessageSource, columns=None) -> DataFrame:
    prepare(spark)
    return typed_trips(source.read(spark), columns)


# Live views: append mode, one output row per input row.


def raw_message_view_from(spark: SparkSession, source: MessageSource, out: Output) -> DataFrame:
    """Key, broker time and payload of each message as text."""
    prepare(spark)
    return _run(spark, decode_envelope(source.read(spark)), out, "append")


def raw_codes_view_from(spark: SparkSession, source: MessageSource, out: Output) -> DataFrame:
    """Raw vendor, rate and payment codes beside the recorded times."""
    columns = ["VendorID", "RatecodeID", "payment_type", "tpep_dropoff_datetime", "tpep_pickup_datetime"]
    return _run(spark, raw_codes(_typed(spark, source, columns)), out, "append")


def event_times_view_from(spark: SparkSession, source: MessageSource, out: Output) -> DataFrame:
    """Simulated pickup and drop-off times beside the recorded ride duration."""
    columns = ["simulated_pickup_timestamp", "simulated_dropoff_datetime", "duration_mins"]
    return _run(spark, event_times(_typed(spark, source, columns)), out, "append")


def cleaned_trips_view_from(spark: SparkSession, source: MessageSource, out: Output) -> DataFrame:
    """Labelled trips in cleaned form."""
    return _run(spark, cleaned(enrich(_typed(spark, source))), out, "append")


# Running aggregates: complete mode, no state ever expires.


def _running(spark, stream: DataFrame, out: Output, finish: Callable) -> DataFrame:
    return _run(spark, stream, out, "complete", finish=finish)


def running_ride_counts_from(spark: SparkSession, source: MessageSource, out: Output) -> DataFrame:
    """Rides per passenger count over everything consumed so far, ordered NULL first."""
    counts = D.counts_by(_typed(spark, source, ["passenger_count"]), "passenger_count")
    result = _running(spark, counts, out, finish=lambda b: b)
    return D.order_counts(result, "passenger_count")


def _running_histogram(spark, source, out, col: str, width: float) -> DataFrame:
    return _running(spark, D.histogram(_typed(spark, source, [col]), col, width), out, finish=lambda b: b)


def running_distance_distribution_from(spark, source: MessageSource, out: Output) -> DataFrame:
    """The one-mile distance histogram over everything consumed so far."""
    return _running_histogram(spark, source, out, "trip_distance", 1.0)


def running_duration_distribution_from(spark, source: MessageSource, out: Output) -> DataFrame:
    """The five-minute duration histogram over everything consumed so far."""
    return _running_histogram(spark, source, out, "duration_mins", 5.0)


def running_amount_distribution_from(spark, source: MessageSource, out: Output) -> DataFrame:
    """The five-dollar amount histogram over everything consumed so far."""
    return _running_histogram(spark, source, out, "total_amount", 5.0)


def running_payment_distribution_from(spark, source: MessageSource, out: Output) -> DataFrame:
    """Rides and their percentage per payment label over everything consumed so far.

    The stream keeps only the counts as state; percentages are taken over the
    few result rows after each batch.
    """
    counts = D.counts_by(with_payment(_typed(spark, source, ["payment_type"])), "payment")
    return _running(spark, counts, out, finish=D.with_percentages)


# Event-time windows with a 60-minute lateness allowance.


def _windowed(spark, source: MessageSource) -> DataFrame:
    return window_counts(with_lateness(_typed(spark, source, ["passenger_count", "simulated_pickup_timestamp"])))


def watermarked_window_counts_from(spark, source: MessageSource, out: Output) -> DataFrame:
    """Sliding-window passenger counts, each window emitted once, when the watermark passes its end."""
    return _run(spark, _windowed(spark, source), out, "append")


def sliding_window_counts_update_from(spark, source: MessageSource, out: Output) -> DataFrame:
    """Sliding-window passenger counts in update mode, folded to each window's latest count."""
    _run(spark, _windowed(spark, source), out, "update", keys=WINDOW_KEYS)
    return newest_rows(spark, out.path, WINDOW_KEYS)


def sliding_window_counts_complete_from(spark, source: MessageSource, out: Output) -> DataFrame:
    """Sliding-window passenger counts in complete mode, where lateness drops nothing."""
    return _run(spark, _windowed(spark, source), out, "complete", finish=lambda b: b)


# Archives: append-only tables fed by checkpointed streams.


def _archive(stream: DataFrame, out: Output, table: str) -> DataFrame:
    run_until_idle(append_to_table(stream, table, out.path, out.checkpoint, file_format=out.file_format, trigger=out.trigger))
    return stream.sparkSession.read.format(out.file_format).load(out.path)


def archive_raw_messages_from(
    spark: SparkSession, source: MessageSource, out: Output, table: str
) -> DataFrame:
    """Append every message of the source's topic, unparsed and with its full envelope, to ``table``."""
    prepare(spark)
    return _archive(source.read(spark), out, table)


def archive_enriched_trips_from(
    spark: SparkSession, source: MessageSource, out: Output, table: str
) -> DataFrame:
    """Append the labelled trips of the source's topic to ``table``."""
    return _archive(enrich(_typed(spark, source)), out, table)


class BatchReports(StreamingQueryListener):
    """Keeps what Spark reports about each micro-batch of one query, as a JSON file per batch."""

    def __init__(self, spark: SparkSession, query_name: str, path: str):
        self.spark, self.query_name, self.path = spark, query_name, path
        self.run, self.ended = None, threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        if batch.name == self.query_name and "arrived" in batch.observedMetrics:
            arrived = batch.observedMetrics["arrived"]
            report = {BATCH_ID: batch.batchId, "watermark": batch.eventTime.get("watermark"), "input_rows": arrived["rows"], "timed": arrived["timed"]}
            storage.write_text(self.spark, f"{self.path}/{batch.batchId}.json", json.dumps(report))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()


def watermark_drop_report_from(spark, source: MessageSource, out: Output) -> DataFrame:
    """Per micro-batch with input of the watermarked window stream: how much of its input came too late to be counted.

    ``input_rows``; ``watermark``, as Spark reports it for the batch (NULL
    while there is none); ``late_row_windows``, the pairs of row and window
    that arrived but are missing from the counts. The stream runs in update
    mode, so what a batch has counted is how far its windows' counts rose.
    """
    name = f"watermark_report_{uuid.uuid4().hex}"
    trips = _typed(spark, source, ["passenger_count", EVENT_TIME])
    arrived = trips.observe("arrived", F.count(F.lit(1)).alias("rows"), F.count(EVENT_TIME).alias("timed"))
    reports = BatchReports(spark, name, f"{out.path}/reports")
    spark.streams.addListener(reports)
    try:
        windows = Output(f"{out.path}/windows", out.checkpoint, out.trigger)
        changes = _run(spark, window_counts(with_lateness(arrived)), windows, "update", name=name)
        reports.ended.wait(60)  # reports arrive shortly after their batches
    finally:
        spark.streams.removeListener(reports)
    before = F.lag("count", 1, 0).over(Window.partitionBy(*WINDOW_KEYS).orderBy(BATCH_ID))
    counted = changes.select(BATCH_ID, (F.col("count") - before).alias("rise")).groupBy(BATCH_ID).agg(F.sum("rise").alias("counted"))
    batches = spark.read.schema(f"{BATCH_ID} bigint, watermark timestamp, input_rows bigint, timed bigint").json(f"{out.path}/reports")
    late = WINDOWS_PER_ROW * F.col("timed") - F.coalesce("counted", F.lit(0))
    return (
        batches.join(counted, BATCH_ID, "left")
        .select(BATCH_ID, "input_rows", F.when(F.col("watermark") > F.timestamp_seconds(F.lit(0)), F.col("watermark")).alias("watermark"), late.alias("late_row_windows"))
        .where("input_rows > 0")
        .orderBy(BATCH_ID)
    )


# The same jobs over the trip_messages table of a tables folder.


def _over_table(job: Callable, name: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return job(spark, table_source(spark, tables_dir), Output.fresh(spark, name))

    run.__name__ = name
    run.__doc__ = f"{job.__doc__.splitlines()[0]} Streams the trip_messages table of ``tables_dir``."
    return run


raw_message_view = _over_table(raw_message_view_from, "raw_message_view")
raw_codes_view = _over_table(raw_codes_view_from, "raw_codes_view")
event_times_view = _over_table(event_times_view_from, "event_times_view")
cleaned_trips_view = _over_table(cleaned_trips_view_from, "cleaned_trips_view")
running_ride_counts = _over_table(running_ride_counts_from, "running_ride_counts")
running_distance_distribution = _over_table(
    running_distance_distribution_from, "running_distance_distribution"
)
running_duration_distribution = _over_table(
    running_duration_distribution_from, "running_duration_distribution"
)
running_amount_distribution = _over_table(running_amount_distribution_from, "running_amount_distribution")
running_payment_distribution = _over_table(
    running_payment_distribution_from, "running_payment_distribution"
)
watermarked_window_counts = _over_table(watermarked_window_counts_from, "watermarked_window_counts")
sliding_window_counts_update = _over_table(
    sliding_window_counts_update_from, "sliding_window_counts_update"
)
sliding_window_counts_complete = _over_table(
    sliding_window_counts_complete_from, "sliding_window_counts_complete"
)
watermark_drop_report = _over_table(watermark_drop_report_from, "watermark_drop_report")


def archive_raw_messages(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Archive every raw message of ``topic`` from the trip_messages table to a new named table."""
    out = Output.fresh(spark, "archive_raw_messages")
    table = f"raw_trip_messages_{uuid.uuid4().hex[:12]}"
    return archive_raw_messages_from(spark, table_source(spark, tables_dir, topic), out, table)


def archive_enriched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the labelled trips of the trip_messages table to a new named table."""
    out = Output.fresh(spark, "archive_enriched_trips")
    table = f"enriched_trips_{uuid.uuid4().hex[:12]}"
    return archive_enriched_trips_from(spark, table_source(spark, tables_dir), out, table)
