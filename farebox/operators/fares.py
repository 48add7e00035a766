"""Finding fares that are far from what similar trips cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.distributions import is_finite
from farebox.operators.recorded_trips import distinct_trips

TRIP = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "RatecodeID",
    "trip_distance",
    "fare_amount",
)
# Every double from here on is a whole number.
WHOLE = 2.0**53


def priced_trips(trips: DataFrame) -> DataFrame:
    """Each recorded trip of finite distance and positive, finite fare once, with its whole ``mile`` and ``cents``."""
    priced = trips.where(is_finite("trip_distance") & is_finite("fare_amount") & (F.col("fare_amount") > 0))
    distance = F.col("trip_distance")
    mile = F.when(F.abs(distance) < WHOLE, F.floor(distance).cast("double")).otherwise(distance)
    # Adding zero turns -0 into 0.
    once = distinct_trips(priced).select(*TRIP).withColumn("trip_distance", distance + F.lit(0.0))
    return once.withColumns({"mile": mile, "cents": F.round(F.round("fare_amount", 2) * 100)})


def unusual_fares(priced: DataFrame, times: int = 5) -> DataFrame:
    """Trips whose fare is more than ``times`` the usual gap away from the usual fare of alike trips.

    Trips are alike if they have the same rate code and whole mile. Their usual
    fare is the median, the usual gap the median distance from it; both are
    exact, in cents. ``priced``, made by :func:`priced_trips`, is read twice,
    so it should be a stored table.

    Fares are counted by value first: a common kind of trip sends its
    different prices, not its trips, to the task that finds the median.
    """
    alike = ("RatecodeID", "mile")
    fares = priced.groupBy(*alike, "cents").agg(F.count(F.lit(1)).alias("n"))
    usual = fares.groupBy(*alike).agg(F.percentile("cents", 0.5, F.col("n")).alias("usual"), F.collect_list(F.struct("cents", "n")).alias("fares"))
    apart = usual.select(*alike, "usual", F.inline("fares")).withColumn("gap", F.abs(F.col("cents") - F.col("usual")))
    limits = apart.groupBy(*alike).agg(F.first("usual").alias("usual"), F.percentile("gap", 0.5, F.col("n")).alias("gap"))
    limits = limits.withColumnsRenamed({"RatecodeID": "rate", "mile": "miles"})
    same = priced["RatecodeID"].eqNullSafe(limits["rate"]) & (priced["mile"] == limits["miles"])
    far = priced.join(limits, same).where(F.abs(F.col("cents") - F.col("usual")) > times * F.col("gap"))
    return far.select(*TRIP, (F.col("usual") / 100).alias("usual_fare"), (F.col("gap") / 100).alias("usual_gap"))
