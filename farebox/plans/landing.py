"""Jobs over the landing area: trip CSV files under a root folder.

Each job takes the landing root and a path prefix (``tripdata/yellow/`` by
default) and returns a lazy DataFrame, except where it writes a table or
publishes messages, in which case it returns what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import fares, recorded_trips
from farebox.operators.durations import estimate_durations
from farebox.operators.reconciliation import reconcile
from farebox.operators.records import typed_messages
from farebox.session import prepare
from farebox.sources import landing
from farebox.sources.landing import DEFAULT_PREFIX
from farebox.sources.topic import DEFAULT_TOPIC, publish
from farebox.sources.trip_files import trip_message_stream, trip_messages_from_csv, typed_csv_trips


def file_discovery(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Files whose relative path starts with ``prefix``: relative path and size in bytes."""
    return landing.list_files(spark, root, prefix)


def csv_scan(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The trip CSV rows under ``prefix``, every value as text, matched by header name."""
    return landing.read_trip_csv(spark, root, prefix)


def csv_header_report(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per file: missing, extra and reordered trip fields, and counts of data, short and long rows."""
    return landing.header_report(spark, root, prefix)


def csv_files_to_typed_trips(
    spark: SparkSession, root: str, table: str, path: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Load the trip CSV files into a typed trip table named ``table`` stored at ``path``.

    The table must not exist yet. Returns the table's rows, read back.
    """
    prepare(spark)
    typed = typed_csv_trips(spark, root, prefix)
    typed.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(table)
    return spark.read.parquet(path)


def publish_trip_files(
    spark: SparkSession,
    root: str,
    path: str,
    prefix: str = DEFAULT_PREFIX,
    topic: str = DEFAULT_TOPIC,
    servers: str | None = None,
    **options: str,
) -> DataFrame:
    """Publish every CSV data row under ``prefix`` as one JSON message on ``topic``.

    Messages go to Kafka when ``servers`` is given, else to envelope files at
    ``path``; ``options`` go to that sink, such as a broker's credentials
    (``kafka.sasl.jaas.config``). Returns the published ``key``, ``value`` and ``topic`` read back
    from ``path`` (empty when publishing to Kafka).
    """
    prepare(spark)
    messages = trip_messages_from_csv(spark, root, prefix, topic)
    publish(messages, topic, path=path, servers=servers, **options)
    if servers is not None:
        return spark.createDataFrame([], "key binary, value binary, topic string")
    return spark.read.parquet(path)


def publish_landing_stream(
    spark: SparkSession,
    root: str,
    path: str,
    checkpoint: str,
    prefix: str = DEFAULT_PREFIX,
    topic: str = DEFAULT_TOPIC,
    servers: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    **options: str,
):
    """Publish the rows of CSV files as they land under ``prefix``, one message per row.

    Files must carry the standard 18-field header (checked per file). The
    checkpoint records which files were published, so a restart publishes
    each new file once. Returns the running query; the default trigger
    publishes what has landed and stops. ``options`` go to the sink.
    """
    prepare(spark)
    messages = trip_message_stream(spark, root, prefix, topic, max_files_per_trigger=max_files_per_trigger)
    trigger = {"availableNow": True} if trigger is None else trigger
    return publish(messages, topic, path=path, servers=servers, checkpoint=checkpoint, trigger=trigger, **options)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Messages published as envelope files at ``path``."""
    return spark.read.parquet(path)


def route_travel_times(spark: SparkSession, root: str, zones: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Rides, median duration and median distance between each pair of zones, from the trip files under ``prefix``."""
    prepare(spark)
    return recorded_trips.route_travel_times(typed_csv_trips(spark, root, prefix), zones)


def daily_revenue_by_borough(spark: SparkSession, root: str, zones: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Fares, tips, tolls and totals per pickup day and borough, from the trip files under ``prefix``."""
    prepare(spark)
    return recorded_trips.daily_revenue(typed_csv_trips(spark, root, prefix), zones)


def estimate_ride_durations(spark: SparkSession, root: str, path: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every recorded trip of finite distance with the duration that similar trips suggest.

    The typed trips are stored at ``path`` first, as they are read several
    times; nothing may be there yet.
    """
    prepare(spark)
    known = ("file_path", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "duration_mins")
    typed_csv_trips(spark, root, prefix).select(*known).write.mode("errorifexists").parquet(path)
    return estimate_durations(spark.read.parquet(path))


def reconcile_files_with_topic(spark: SparkSession, root: str, messages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per trip file under ``prefix``: its distinct trips, those published, and the messages of the topic that carried them.

    ``messages`` are the topic's envelopes.
    """
    prepare(spark)
    return reconcile(file_discovery(spark, root, prefix), typed_csv_trips(spark, root, prefix), typed_messages(messages))


def unusual_fares(spark: SparkSession, root: str, path: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Recorded trips whose fare is far from what trips of the same rate and distance cost.

    The trips with a fare are stored at ``path`` first, as they are read
    twice; nothing may be there yet.
    """
    prepare(spark)
    fares.priced_trips(typed_csv_trips(spark, root, prefix)).write.mode("errorifexists").parquet(path)
    return fares.unusual_fares(spark.read.parquet(path))
