"""Trip CSV rows turned into typed trips or into trip messages."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.conversions import duration_minutes, typed
from farebox.functions.messages import encode_record, ride_minutes, simulated_times
from farebox.schemas import EVENT_TIME_FIELDS, TRIP_FIELDS
from farebox.sources.landing import DEFAULT_PREFIX, read_row_stream, read_rows, read_trip_csv
from farebox.sources.topic import DEFAULT_TOPIC


def typed_csv_trips(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The trip CSV files as typed trips: ``file_path``, the 18 typed fields, ``duration_mins``."""
    return typed_rows(read_trip_csv(spark, root, prefix))


@cache
def _typed_columns() -> list[Column]:
    return [typed(f, F.col(f)).alias(f) for f in TRIP_FIELDS]


def typed_rows(rows: DataFrame) -> DataFrame:
    """The text fields of trip CSV rows converted, with ``duration_mins`` added."""
    typed_rows = rows.select("file_path", *_typed_columns())
    return typed_rows.withColumn(
        "duration_mins", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


def trip_messages_from_csv(
    spark: SparkSession,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    topic: str = DEFAULT_TOPIC,
    at: Column | None = None,
) -> DataFrame:
    """One JSON message per CSV data row, keyed by its file's own header names.

    The payload holds every header cell as a string (``""`` for an empty
    cell; cells missing from a short row are left out) plus
    ``simulated_pickup_timestamp`` (``at``, the publish time by default) and
    ``simulated_dropoff_datetime`` (15 to 60 whole minutes later). Columns:
    ``key`` (NULL), ``value`` (UTF-8 JSON bytes) and ``topic``.
    """
    return row_messages(read_rows(spark, root, prefix), topic, at)


def row_messages(rows: DataFrame, topic: str = DEFAULT_TOPIC, at: Column | None = None) -> DataFrame:
    """Messages for CSV rows ``file_path, names, cells``, batch or stream.

    Of a repeated header name the first cell counts, as in the trip fields.
    """
    at = F.current_timestamp() if at is None else at
    pickup, dropoff = simulated_times(at, ride_minutes("file_path", "cells"))
    place = lambda name: F.array_position("names", name).cast("int")
    of_header = F.array_except("names", F.array(*map(F.lit, EVENT_TIME_FIELDS)))
    names = F.filter(of_header, lambda name: place(name) <= F.size("cells"))
    members = F.map_concat(
        F.map_from_arrays(names, F.transform(names, lambda name: F.get("cells", place(name) - 1))),
        F.create_map(F.lit(EVENT_TIME_FIELDS[0]), pickup, F.lit(EVENT_TIME_FIELDS[1]), dropoff),
    )
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        encode_record(members).alias("value"),
        F.lit(topic).alias("topic"),
    )


def trip_message_stream(
    spark: SparkSession,
    root: str,
    prefix: str = DEFAULT_PREFIX,
    topic: str = DEFAULT_TOPIC,
    header: tuple[str, ...] = TRIP_FIELDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages for CSV files of one layout as they land; each micro-batch stamps its own time."""
    return row_messages(read_row_stream(spark, root, prefix, header, max_files_per_trigger), topic)
