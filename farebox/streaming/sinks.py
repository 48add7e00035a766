"""Streaming sinks: an append-only table, and live results readable after every batch.

Every sink takes an explicit checkpoint folder. Restarting a query with the
same checkpoint resumes exactly where it stopped: committed batches are not
written again and uncommitted ones are redone, so no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.streaming import storage
from farebox.streaming.change_log import BATCH_ID, add_changes

VERSION = "version"
KEPT_VERSIONS = 5


class CheckpointMismatch(RuntimeError):
    """A new checkpoint was aimed at a table that already holds rows."""


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start streaming queries inside this block with ``n`` state partitions.

    A stateful query fixes its number of state partitions (Spark's shuffle
    partitions) when its checkpoint is created, and adaptive execution does
    not coalesce them, so every micro-batch runs that many state tasks. The
    setting is read when a query starts; the session's value is restored on
    leaving. A query resumed from a checkpoint keeps the checkpoint's number.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _trigger(writer, trigger: dict | None):
    trigger = {"availableNow": True} if trigger is None else trigger
    return writer.trigger(**trigger)


def append_to_table(
    df: DataFrame,
    table: str,
    path: str,
    checkpoint: str,
    file_format: str = "parquet",
    partition_by: tuple[str, ...] = (),
    trigger: dict | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to the named table stored at ``path``; rows are never rewritten.

    The checkpoint must live outside the table folder. Starting with a fresh
    checkpoint on a table that already holds rows raises
    :class:`CheckpointMismatch` before anything is written: the file sink
    would otherwise silently skip the new query's first batches. The default
    trigger consumes what is available and stops; pass e.g.
    ``{"processingTime": "1 minute"}`` to keep running. ``partitions`` sets
    the state partitions of a new checkpoint (see :func:`state_partitions`).
    """
    spark = df.sparkSession
    if storage.is_within(spark, checkpoint, path) or storage.is_within(spark, path, checkpoint):
        raise ValueError("the checkpoint and the table must be separate folders")
    resuming = storage.has_entries(spark, f"{checkpoint.rstrip('/')}/offsets")
    if not resuming and storage.has_data_files(spark, path):
        raise CheckpointMismatch(
            f"table folder {path} already holds rows but checkpoint {checkpoint} is new; "
            "resume with the table's own checkpoint"
        )
    writer = (
        df.writeStream.format(file_format)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    with state_partitions(spark, partitions):
        return _trigger(writer, trigger).toTable(table)


def materialize(
    df: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "append",
    finish: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
    keys: tuple[str, ...] | None = None,
) -> StreamingQuery:
    """Keep a streaming query's current result readable as Parquet at ``path``.

    - ``append``: new final rows are added with the file sink; read ``path``.
    - ``complete``: the whole result, after ``finish`` (a batch transformation
      such as percentages or a sort), is written after each batch to a folder
      of its own, ``path/version=N``; :func:`current` reads the newest complete
      one. A few older ones stay for readers that have opened them.
    - ``update``: each batch's changed rows are written under
      ``path/batch_id=N``; :func:`latest` folds them into the current result.
      With ``keys``, which name one row of the result each, the changes are
      merged on the way (see :mod:`farebox.streaming.change_log`), and
      :func:`~farebox.streaming.change_log.newest_rows` reads the result.

    Rewrites and change-log writes are idempotent per batch id, so a batch
    redone after a failure leaves the same files. ``partitions`` sets the
    state partitions of a new checkpoint (see :func:`state_partitions`).
    """
    spark = df.sparkSession
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if mode == "append":
        writer = writer.format("parquet").outputMode("append").option("path", path)
        with state_partitions(spark, partitions):
            return _trigger(writer, trigger).start()

    written: list[str] = []

    def write_complete(batch: DataFrame, batch_id: int) -> None:
        version = f"{path.rstrip('/')}/{VERSION}={batch_id}"
        if storage.exists(spark, f"{version}/_SUCCESS"):  # written before a restart, perhaps being read
            return
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(version)
        written.append(version)
        if len(written) > KEPT_VERSIONS:
            storage.remove(spark, written.pop(0))

    def write_update(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        if keys:
            add_changes(out, path, batch_id, keys)
        else:
            out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_ID}={batch_id}")

    if mode == "complete":
        writer = writer.outputMode("complete").foreachBatch(write_complete)
    elif mode == "update":
        writer = writer.outputMode("update").foreachBatch(write_update)
    else:
        raise ValueError(f"unknown output mode {mode!r}")
    with state_partitions(spark, partitions):
        return _trigger(writer, trigger).start()


def current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result that a ``complete`` mode stream keeps at ``path``."""
    versions = [int(name.partition("=")[2]) for name in storage.names(spark, path) if name.startswith(f"{VERSION}=")]
    for version in sorted(versions, reverse=True):
        folder = f"{path.rstrip('/')}/{VERSION}={version}"
        if storage.exists(spark, f"{folder}/_SUCCESS"):
            return spark.read.parquet(folder)
    raise FileNotFoundError(f"no complete result at {path} yet")


def run_until_idle(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query with an ``availableNow`` trigger to consume its input and stop.

    Waits as long as that takes, unless ``timeout_s`` limits it: a query still
    running then is stopped and a timeout error raised. A failed query raises
    its own error.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query
