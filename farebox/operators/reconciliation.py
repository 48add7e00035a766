"""Comparing the trips of landed files with the messages that should carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import TRIP_FIELDS


def whole_trip() -> Column:
    """All 18 fields of a trip as one value to compare by, an empty flag as NULL; NULL if no field has a value.

    Spark takes such values as equal if all fields are, NULL being equal to
    NULL, NaN to NaN and -0 to 0.
    """
    fields = [F.nullif(f, F.lit("")).alias(f) if f == "store_and_fwd_flag" else F.col(f) for f in TRIP_FIELDS]
    filled = F.coalesce(*(F.col(f).cast("string") if f != "store_and_fwd_flag" else F.nullif(f, F.lit("")) for f in TRIP_FIELDS))
    return F.when(filled.isNotNull(), F.struct(*fields))


def reconcile(files: DataFrame, file_trips: DataFrame, messages: DataFrame) -> DataFrame:
    """Per file of ``files`` (``path``): its distinct trips, how many of them were published, and by how many messages.

    ``file_trips`` holds ``file_path`` and the typed trip fields, ``messages``
    ``partition``, ``offset`` and the same fields; a message delivered twice is
    one. A last row, with a NULL path, counts the messages without a trip or
    with a trip of no file. A trip found in several files counts in each.

    Messages are counted by trip before they meet the files, so a trip
    published a million times is one row there.
    """
    landed = file_trips.select(F.col("file_path").alias("path"), whole_trip().alias("trip")).where("trip IS NOT NULL").distinct()
    once = messages.select("partition", "offset", whole_trip().alias("trip")).dropDuplicates(["partition", "offset"])
    carried = once.groupBy("trip").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        landed.join(carried, "trip", "full")
        .groupBy("path")
        .agg(F.count("path").alias("trips"), F.count(F.when(F.col("path").isNotNull(), F.col("n"))).alias("published"), F.sum("n").alias("messages"))
    )
    of_none = files.sparkSession.sql("SELECT CAST(NULL AS STRING) AS path")
    listed = files.select(F.col("path").alias("of")).union(of_none)
    joined = listed.join(counts, F.col("of").eqNullSafe(F.col("path")), "left")
    return joined.select(F.col("of").alias("path"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("trips", "published", "messages")))
