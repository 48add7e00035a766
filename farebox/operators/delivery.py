"""How messages arrived: lateness against their event time, and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.conversions import parse_utc_timestamp, utf8_text
from farebox.schemas import EVENT_TIME, RECORD_SCHEMA


def arrival_lateness(messages: DataFrame) -> DataFrame:
    """Messages per one-minute bin of broker time minus simulated pickup time.

    ``lateness_min`` is ``k`` for lateness in ``[k, k + 1)`` minutes (negative
    when the broker time comes first); messages without a readable event time
    form one NULL bin. Only the event-time field is parsed. The bins show how
    much lateness allowance a watermark needs.
    """
    event_only = T.StructType([RECORD_SCHEMA[EVENT_TIME]])
    text = F.from_json(utf8_text("value"), event_only).getField(EVENT_TIME)
    timed = messages.select("timestamp", parse_utc_timestamp(text).alias("event_time"))
    micros = F.unix_micros("timestamp") - F.unix_micros("event_time")
    minutes = F.floor(micros / F.lit(60_000_000)).cast("double")
    return timed.groupBy(minutes.alias("lateness_min")).agg(F.count(F.lit(1)).alias("messages"))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct offsets and redelivered copies.

    A redelivered copy repeats a (topic, partition, offset) already seen;
    ``redelivered = messages - distinct_offsets``. Two aggregations, both
    combined map-side: per offset first, then per partition.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("messages"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_offsets"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
    )
