"""How many rides are under way at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.lookups import with_zone_names


def rides_under_way(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides under way per pickup borough, one row for each moment at which their number changes.

    A ride counts from its simulated pickup up to, but not including, its
    simulated drop-off; one that lacks either or ends no later than it starts
    never counts. Rides without a known zone form the NULL borough. Columns:
    ``borough``, ``changed_at`` and ``rides``, the number from that moment on.

    Starts and ends are summed per zone and second before anything is joined.
    A borough's running sum is then taken day by day: each day starts from the
    sum of the days before it, so a task holds at most one day of a borough.
    """
    timed = trips.where("simulated_dropoff_datetime > simulated_pickup_timestamp")
    start = F.struct(F.col("simulated_pickup_timestamp").alias("at"), F.lit(1).alias("by"))
    end = F.struct(F.col("simulated_dropoff_datetime").alias("at"), F.lit(-1).alias("by"))
    steps = timed.select("PULocationID", F.inline(F.array(start, end)))
    per_zone = steps.groupBy("PULocationID", "at").agg(F.sum("by").alias("by"))
    changes = (
        with_zone_names(per_zone, zones, "PULocationID", "pickup")
        .groupBy(F.col("pickup_borough").alias("borough"), F.col("at").alias("changed_at"))
        .agg(F.sum("by").alias("by"))
        .withColumn("day", F.to_date("changed_at"))
        # The join below needs days; asked for here, both its sides read the same changes, computed once.
        .where("by <> 0 AND day IS NOT NULL")
    )
    before = Window.partitionBy("borough").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("borough", "day").agg(F.sum("by").alias("by"))
    days = days.select(F.col("borough").alias("of"), F.col("day").alias("on"), F.coalesce(F.sum("by").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("borough", "day").orderBy("changed_at")
    summed = changes.withColumn("so_far", F.sum("by").over(within))
    same_day = summed["borough"].eqNullSafe(days["of"]) & (summed["day"] == days["on"])
    return summed.join(days, same_day).select("borough", "changed_at", (F.col("carried") + F.col("so_far")).alias("rides"))
