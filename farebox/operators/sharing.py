"""How many taxis a route could save if rides that start together shared one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.lookups import with_zone_names

ROUTE = ("PULocationID", "DOLocationID")


def _runs(spans: DataFrame, keys: tuple[str, ...], wait_minutes: int) -> DataFrame:
    """Spans ``first, last, rides`` joined wherever the next one begins within the waiting time."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    latest = F.lag("last").over(in_order) + F.make_dt_interval(mins=F.lit(wait_minutes))
    begins = spans.withColumn("begins", F.coalesce(F.col("first") > latest, F.lit(True)).cast("int"))
    numbered = begins.withColumn("run", F.sum("begins").over(in_order))
    merged = numbered.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rides").alias("rides"))
    return merged.drop("run")


def shareable_rides(rides: DataFrame, zones: DataFrame, wait_minutes: int = 5) -> DataFrame:
    """Per pair of pickup and drop-off zone its rides and the most pairs of rides that could share a taxi.

    Two rides can share if they start at most ``wait_minutes`` apart, and each
    shares with one other at most. In a run of rides that each start within
    that time of the one before, neighbours can share, so half of a run's
    rides, rounded down, need no taxi of their own; no pairing saves more.

    Rides are counted per moment, then joined into runs day by day, and last
    across midnight, so no task sorts the whole history of a busy route.
    """
    started = F.col("simulated_pickup_timestamp")
    known = rides.dropna(subset=[*ROUTE, "simulated_pickup_timestamp"])
    moments = known.groupBy(*ROUTE, started.alias("first")).agg(F.count(F.lit(1)).alias("rides"))
    moments = moments.withColumns({"last": F.col("first"), "day": F.to_date("first")})
    runs = _runs(_runs(moments, (*ROUTE, "day"), wait_minutes), ROUTE, wait_minutes)
    saved = runs.groupBy(*ROUTE).agg(F.sum("rides").alias("rides"), F.sum(F.expr("rides div 2")).alias("taxis_saved"))
    named = with_zone_names(with_zone_names(saved, zones, "PULocationID", "pickup"), zones, "DOLocationID", "dropoff")
    return named.select(*ROUTE, "pickup_zone", "dropoff_zone", "rides", "taxis_saved")
