"""The trip table for analysts: every message of the topic once, readable or set aside.

A broker may deliver a message again at any time. The tables themselves say
which messages were loaded, so nothing has to be kept in streaming state, and
a message delivered again after a year is still recognised.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.conversions import utf8_text
from farebox.operators.lookups import enrich, with_zones
from farebox.operators.records import type_fields, with_duration
from farebox.plans.streams import MessageSource, Output, TopicSource, table_source
from farebox.schemas import ENRICHED_TRIP_COLUMNS, RECORD_FIELDS, RECORD_SCHEMA, field_type
from farebox.session import prepare, table_path
from farebox.streaming import storage
from farebox.streaming.sinks import run_until_idle

MESSAGE = ("partition", "offset")
ZONE_COLUMNS = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
LABELS = ("vendor_name", "rate_type", "payment", *ZONE_COLUMNS)
TRIP_COLUMNS = (*MESSAGE, *ENRICHED_TRIP_COLUMNS, *ZONE_COLUMNS)
REJECT_COLUMNS = (*MESSAGE, "value", "reason")

# Both tables are stored by ranges of this many offsets, so that looking for a
# batch's messages reads the ranges that the batch touches and no others.
OFFSETS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class TripTables:
    """Names of the table of trips and of the table of messages that hold none."""

    trips: str
    rejects: str


def _column_type(name: str) -> str:
    known = {"partition": "int", "offset": "bigint", "value": "binary", "duration_mins": "double"}
    return known.get(name) or ("string" if name in (*LABELS, "reason") else field_type(name).simpleString())


def _create(spark: SparkSession, table: str, path: str, columns: tuple[str, ...]) -> None:
    fields = ", ".join(f"`{name}` {_column_type(name)}" for name in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({fields}, offset_range bigint) "
        "USING parquet PARTITIONED BY (offset_range) LOCATION :path",
        args={"path": path},
    )
    if storage.exists(spark, path):  # written under another catalog, or by a batch that was cut off
        spark.catalog.recoverPartitions(table)


def _append(rows: DataFrame, table: str, columns: tuple[str, ...]) -> None:
    rows.select(*columns, "offset_range").write.insertInto(table)


def distinct_messages(batch: DataFrame) -> DataFrame:
    """The messages of a batch, each once, with their ``offset_range``."""
    ranged = batch.select(*MESSAGE, "value", F.floor(F.col("offset") / OFFSETS_PER_RANGE).alias("offset_range"))
    return ranged.dropDuplicates(MESSAGE)


def new_messages(messages: DataFrame, tables: TripTables) -> DataFrame:
    """Those of the distinct ``messages`` that neither table holds yet.

    A batch that is redone after a stop thereby adds what its first attempt
    had not written, whichever table that was for.
    """
    spark = messages.sparkSession
    touched = messages.groupBy("offset_range").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    near = F.lit(False)
    for part in touched:
        near |= (F.col("offset_range") == part.offset_range) & F.col("offset").between(part.low, part.high)
    loaded = [spark.table(table).where(near).select(*MESSAGE) for table in (tables.trips, tables.rejects)]
    loaded = loaded[0].union(loaded[1])
    return messages if loaded.isEmpty() else messages.join(loaded, list(MESSAGE), "left_anti")


def with_record(messages: DataFrame) -> DataFrame:
    """Messages beside their 20 record fields as text, and ``reason``: why a message holds no trip, else NULL."""
    text = utf8_text("value")
    rows = messages.select("*", F.inline(F.array(F.from_json(text, RECORD_SCHEMA))))
    reason = (
        F.when(F.coalesce(*RECORD_FIELDS).isNotNull(), None)
        .when(F.col("value").isNull(), "no payload")
        .when(F.trim(text) == "", "empty payload")
        .when(F.json_object_keys(text).isNull(), "not a JSON object")
        .otherwise("no trip field")
    )
    return rows.withColumn("reason", reason)


def start_trip_table(
    spark: SparkSession, source: MessageSource | TopicSource, zones: DataFrame, tables: TripTables, out: Output
) -> StreamingQuery:
    """Start loading the topic into ``tables``, stored below ``out.path``; returns the running query.

    Each message goes to exactly one table, once: readable ones, labelled with
    names and zones, to ``tables.trips``, all others, with their payload and a
    reason, to ``tables.rejects``. A job stopped at any point, also between the
    two writes of a batch, goes on from its checkpoint without loss or repeats.
    """
    prepare(spark)
    _create(spark, tables.trips, f"{out.path}/trips", TRIP_COLUMNS)
    _create(spark, tables.rejects, f"{out.path}/rejects", REJECT_COLUMNS)

    def load(batch: DataFrame, _: int) -> None:
        # Writing to a table drops whatever is persisted of plans that read it, so
        # the batch is persisted before the tables are asked which messages they hold.
        read = with_duration(type_fields(with_record(distinct_messages(batch))))
        read = read.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        try:
            rows = new_messages(read, tables)
            _append(with_zones(enrich(rows.where("reason IS NULL").drop("value", "reason")), zones), tables.trips, TRIP_COLUMNS)
            _append(rows.where("reason IS NOT NULL"), tables.rejects, REJECT_COLUMNS)
        finally:
            read.unpersist()

    stream = source.read(spark).select(*MESSAGE, "value")
    writer = stream.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(load)
    return writer.trigger(**(out.trigger or {"availableNow": True})).start()


def curated_trip_table_from(
    spark: SparkSession, source: MessageSource | TopicSource, zones: DataFrame, tables: TripTables, out: Output
) -> DataFrame:
    """Load what the topic holds, as :func:`start_trip_table` does, and return the trip table."""
    run_until_idle(start_trip_table(spark, source, zones, tables, out))
    return spark.table(tables.trips).select(*TRIP_COLUMNS)


def curated_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the trip_messages table of ``tables_dir`` into new trip and reject tables; returns the trips."""
    run = uuid.uuid4().hex[:12]
    zones = spark.read.parquet(table_path(tables_dir, "taxi_zones"))
    tables = TripTables(f"curated_trips_{run}", f"rejected_messages_{run}")
    return curated_trip_table_from(spark, table_source(spark, tables_dir), zones, tables, Output.fresh(spark, "curated_trip_table"))
