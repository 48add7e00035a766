"""Keeping the typed trip table current while trip files land."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.plans.streams import Output
from farebox.schemas import TRIP_FIELDS, field_type
from farebox.session import prepare
from farebox.sources.landing import DEFAULT_PREFIX, list_files, new_files, rows_of_files, trip_fields
from farebox.sources.trip_files import typed_rows
from farebox.streaming import storage

TRIP_COLUMNS = {"file_path": "string", **{f: field_type(f).simpleString() for f in TRIP_FIELDS}, "duration_mins": "double"}
LOG_COLUMNS = {"path": "string", "rows": "bigint"}


@dataclass(frozen=True)
class LoadTables:
    """Names of the table of typed trips and of the table that logs each loaded file."""

    trips: str
    log: str


def _create(spark: SparkSession, table: str, path: str, columns: dict[str, str]) -> None:
    fields = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({fields}, batch bigint) USING parquet PARTITIONED BY (batch) LOCATION :path",
        args={"path": path},
    )
    if storage.exists(spark, path):
        spark.catalog.recoverPartitions(table)


def _write(rows: DataFrame, table: str, columns: dict[str, str], batch_id: int) -> None:
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (batch = {int(batch_id)}) SELECT * FROM {{rows}}", rows=rows.select(*columns)
    )


def _empty_files(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Empty files that a file stream takes in: they start a micro-batch, but Spark reads no row for them."""
    empty = list_files(spark, root, prefix).where((F.col("length") == 0) & ~F.col("path").rlike("(^|/)[_.][^/]*$"))
    return [row.path for row in empty.collect()]


def _unlogged(spark: SparkSession, paths: list[str], log: str, batch_id: int) -> list[str]:
    """Those of some empty files that no other batch has logged."""
    if not paths:
        return []
    logged = {row.path for row in spark.table(log).where((F.col("rows") == 0) & (F.col("batch") != batch_id)).collect()}
    return [path for path in paths if path not in logged]


def load_files_as_they_land(
    spark: SparkSession,
    root: str,
    tables: LoadTables,
    out: Output,
    prefix: str = DEFAULT_PREFIX,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading every file that lands under ``prefix`` into ``tables``, stored below ``out.path``.

    Each file is read once, by its own header, so files of different layouts
    may land together. The log gets one row per file: its ``path`` and the
    number of trip ``rows`` it gave, 0 for an empty file. Both tables are
    partitioned by micro-batch. A batch redone after a stop takes the place of
    its first attempt, so neither table loses or repeats anything.

    Returns the running query; without a trigger in ``out`` it loads what has
    landed and stops.
    """
    prepare(spark)
    _create(spark, tables.trips, f"{out.path}/trips", TRIP_COLUMNS)
    _create(spark, tables.log, f"{out.path}/log", LOG_COLUMNS)
    root_uri = storage.qualified(spark, root).rstrip("/")
    trigger = out.trigger or {"availableNow": True}
    listed = False

    def load(batch: DataFrame, batch_id: int) -> None:
        nonlocal listed
        paths = [row.abs_path for row in batch.collect()]
        _write(typed_rows(trip_fields(rows_of_files(spark, root, paths))), tables.trips, TRIP_COLUMNS, batch_id)
        # A run over what has landed takes in no later files. Its first batch, the only one that can be a redone one, logs all that are empty.
        empty = [] if listed else _unlogged(spark, _empty_files(spark, root, prefix), tables.log, batch_id)
        names = [path[len(root_uri) + 1 :] for path in paths] + empty
        files = spark.createDataFrame(pa.table({"path": pa.array(names, pa.string())})).coalesce(1)
        loaded = spark.table(tables.trips).where(F.col("batch") == batch_id).groupBy(F.col("file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
        _write(files.join(loaded, "path", "left").fillna(0, ["rows"]), tables.log, LOG_COLUMNS, batch_id)
        listed = "availableNow" in trigger

    files = new_files(spark, root, prefix, max_files_per_trigger)
    return files.writeStream.option("checkpointLocation", out.checkpoint).foreachBatch(load).trigger(**trigger).start()
