"""Trip topics: a broker subscription, or envelope files in the broker's schema.

Both give the seven envelope columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so the rest of the
pipeline does not care where messages come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA

DEFAULT_TOPIC = "taxi-trips"


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    jaas: str | None = None,
    streaming: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to one Kafka topic; with ``jaas``, over SASL_SSL with the PLAIN mechanism.

    Needs Spark's Kafka connector on the classpath. Extra ``options`` pass
    through unchanged (for example ``startingOffsets`` or
    ``maxOffsetsPerTrigger``). Credentials are only taken from the caller.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if jaas is not None:
        reader = (
            reader.option("kafka.security.protocol", "SASL_SSL")
            .option("kafka.sasl.mechanism", "PLAIN")
            .option("kafka.sasl.jaas.config", jaas)
        )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_envelopes(
    spark: SparkSession,
    path: str,
    topic: str | None = DEFAULT_TOPIC,
    streaming: bool = False,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read messages stored as envelope files, keeping only ``topic`` (all topics if None).

    ``path`` is a file or directory for a batch read and a directory for a
    stream; ``file_glob`` narrows the files a directory contributes. A stream
    takes files oldest first, ``max_files_per_trigger`` at a time. The topic
    filter reaches the Parquet scan as a pushed filter.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(file_format).schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path).select(*ENVELOPE_COLUMNS)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def store_as_topic(messages: DataFrame, topic: str, path: str) -> None:
    """Store ``key`` and ``value`` of new messages in a broker's envelope, each task's as a partition of its own.

    The files stand in for a topic where no broker can be reached; ``path``
    takes one call's messages, as partitions and offsets start from 0.
    """
    position = F.monotonically_increasing_id()  # the task's number above the lower 33 bits
    envelope = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.shiftright(position, 33).cast("int").alias("partition"),
        position.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("append").parquet(path)


def publish(
    messages: DataFrame,
    topic: str,
    path: str | None = None,
    servers: str | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    **options: str,
):
    """Publish ``key``/``value`` messages to ``topic``, at least once.

    With ``servers`` the messages go to that Kafka cluster (Spark's Kafka sink);
    otherwise they are appended as envelope files (``key``, ``value``,
    ``topic``) under ``path``. A streaming input needs a ``checkpoint`` and
    returns the running query (``trigger`` as for ``DataStreamWriter.trigger``,
    default: publish what is available and stop); a batch input is written at once.
    """
    out = messages.select("key", "value", F.lit(topic).alias("topic"))
    if messages.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint folder")
        writer = out.writeStream.option("checkpointLocation", checkpoint).trigger(
            **(trigger or {"availableNow": True})
        )
    else:
        writer = out.write.mode("append")
    if servers is not None:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    else:
        if path is None:
            raise ValueError("publish needs a path when no servers are given")
        writer = writer.format("parquet").option("path", path)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer.start() if messages.isStreaming else writer.save()
