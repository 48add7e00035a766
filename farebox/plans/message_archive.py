"""The raw messages of a topic in a table by day, with its small files merged.

A stream adds a few small files with every micro-batch. Left alone, a year of
them makes even one day slow to read; here they are merged as the stream runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.plans.streams import MessageSource, Output, TopicSource, table_source
from farebox.schemas import ENVELOPE_SCHEMA
from farebox.session import prepare
from farebox.streaming import storage
from farebox.streaming.daily_table import DailyFolders, delta_installed
from farebox.streaming.sinks import append_to_table, run_until_idle

DAY = "archive_date"
COLUMNS = (*ENVELOPE_SCHEMA.names, DAY)
STORED = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField(DAY, T.DateType())])


@dataclass(frozen=True)
class ArchiveTable:
    """Name, place and format of an archive."""

    name: str
    path: str
    file_format: str = "delta"

    def folders(self, spark: SparkSession) -> DailyFolders:
        return DailyFolders(spark, self.name, self.path, STORED, DAY, self.file_format)


def start_archive(
    spark: SparkSession,
    source: MessageSource | TopicSource,
    table: ArchiveTable,
    checkpoint: str,
    trigger: dict | None = None,
    merge_every: int = 20,
) -> StreamingQuery:
    """Start adding every message of the source, as it is, to ``table``; returns the running query.

    Rows keep their full envelope and get ``archive_date``, the UTC date of
    the broker's time, by which the table is stored. Started again with the
    same checkpoint, which lies apart from the table, the job goes on without
    losing or repeating a row. Small files are merged after every
    ``merge_every`` batches; a Delta table merges on :func:`merge_small_files`,
    which may run beside the stream.
    """
    prepare(spark)
    messages = source.read(spark).withColumn(DAY, F.to_date("timestamp")).select(*COLUMNS)
    if table.file_format == "delta":
        return append_to_table(messages, table.name, table.path, checkpoint, "delta", partition_by=(DAY,), trigger=trigger)
    if storage.is_within(spark, checkpoint, table.path) or storage.is_within(spark, table.path, checkpoint):
        raise ValueError("the checkpoint and the table must be separate folders")
    folders = table.folders(spark)
    folders.refresh()
    if folders.spans() and not storage.has_entries(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise ValueError(f"{table.path} holds rows of another checkpoint; go on with that one")

    def add(batch: DataFrame, batch_id: int) -> None:
        folders.add(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            folders.merge()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def merge_small_files(spark: SparkSession, table: ArchiveTable) -> None:
    """Merge the small files within each day; no row changes.

    For formats other than Delta, run it while no stream adds to the table.
    """
    if table.file_format == "delta":
        spark.sql(f"OPTIMIZE {table.name}")
    else:
        table.folders(spark).merge()


def archive_by_day(spark: SparkSession, source: MessageSource | TopicSource, table: ArchiveTable, checkpoint: str) -> DataFrame:
    """Archive what the source holds, merge small files and return the table, read by its name."""
    run_until_idle(start_archive(spark, source, table, checkpoint))
    merge_small_files(spark, table)
    return spark.table(table.name).select(*COLUMNS)


def delta_message_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the trip_messages table of ``tables_dir`` in a new Delta table, or in Parquet where Delta is missing."""
    out = Output.fresh(spark, "delta_message_archive")
    table = ArchiveTable(f"message_archive_{uuid.uuid4().hex[:12]}", out.path, "delta" if delta_installed(spark) else "parquet")
    return archive_by_day(spark, table_source(spark, tables_dir), table, out.checkpoint)
