"""How well each message field converted: present values and failed conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.records import RECORD, record_text
from farebox.schemas import RECORD_FIELDS, TYPED_FIELDS


def field_validity(checked: DataFrame, fields=TYPED_FIELDS) -> DataFrame:
    """Per typed field, how many rows carried text and how many of those failed to convert.

    ``checked`` is the output of
    :func:`farebox.operators.records.typed_trips_with_text`. Text counts as
    present when it is non-NULL and not empty after trimming spaces. A last row,
    ``taxiTripRecord``, counts non-empty payloads and those whose record has
    every field NULL. Everything is one aggregation with a constant-size buffer.
    """
    aggs = []
    for f in fields:
        present = F.length(F.trim(record_text(f))) > 0
        aggs.append(F.count_if(present).alias(f"p_{f}"))
        aggs.append(F.count_if(present & F.col(f).isNull()).alias(f"i_{f}"))
    has_payload = F.col("payload").isNotNull() & (F.length("payload") > 0)
    all_null = F.lit(True)
    for f in RECORD_FIELDS:
        all_null = all_null & record_text(f).isNull()
    empty_record = F.col(RECORD).isNull() | all_null
    aggs.append(F.count_if(has_payload).alias(f"p_{RECORD}"))
    aggs.append(F.count_if(has_payload & empty_record).alias(f"i_{RECORD}"))
    one = checked.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"p_{f}").cast("bigint").alias("present"),
            F.col(f"i_{f}").cast("bigint").alias("invalid"),
        )
        for f in (*fields, RECORD)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
