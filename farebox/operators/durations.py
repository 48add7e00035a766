"""Estimating how long a ride takes from what is known when it starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.distributions import finite_or_null, is_finite

FOLDS = 5

# Groups of similar rides, the closest first, and how many rides a group must
# hold for its median to count. Distances grow by about a tenth from one step
# to the next, and double from one octave to the next.
SIMILAR = (
    (("from_zone", "to_zone", "step"), 25),
    (("hour", "step"), 25),
    (("step",), 25),
    (("octave",), 1),
    ((), 1),
)


def _features() -> dict[str, Column]:
    doublings = F.log2(F.greatest("trip_distance", F.lit(0.0)) + 1)
    return {
        "from_zone": F.coalesce("PULocationID", F.lit(-1)),
        "to_zone": F.coalesce("DOLocationID", F.lit(-1)),
        "hour": F.coalesce(F.hour("tpep_pickup_datetime"), F.lit(-1)),
        "step": F.floor(doublings * 7).cast("int"),
        "octave": F.floor(doublings).cast("int"),
        # Equal rides share a fold, whichever files they are in.
        "fold": F.pmod(F.xxhash64("tpep_pickup_datetime", "PULocationID", "DOLocationID", F.col("trip_distance") + 0.0), F.lit(FOLDS)).cast("int"),
    }


def median_durations(rides: DataFrame, keys: tuple[str, ...], least: int) -> DataFrame:
    """For each fold and group of similar rides, the median duration over the other folds: ``fold, *keys, median``.

    Rides are counted by duration first, so a busy group costs a row per
    duration and not one per ride.
    """
    counted = rides.where(is_finite("duration_mins")).groupBy("fold", *keys, "duration_mins").agg(F.count(F.lit(1)).alias("n"))
    every = F.sequence(F.lit(0), F.lit(FOLDS - 1))
    taught = counted.select(*keys, "duration_mins", "n", F.explode(F.filter(every, lambda fold: fold != F.col("fold"))).alias("fold"))
    medians = taught.groupBy("fold", *keys).agg(F.percentile("duration_mins", 0.5, F.col("n")).alias("median"), F.sum("n").alias("rides"))
    return medians.where(F.col("rides") >= least).drop("rides")


def estimate_durations(trips: DataFrame) -> DataFrame:
    """Every trip of finite distance with ``estimated_mins``, learned from other trips.

    The estimate is the median duration of the most similar rides of which
    there are enough: same zones and distance, same hour and distance, or same
    distance. Trips fall into five folds by what is known at their start, and a
    trip is estimated from the other four, so neither it nor a copy of it
    teaches its own estimate. Without any ride to learn from it is 0.

    ``trips`` is read once for each kind of group and once more, so it should
    be a stored table.
    """
    rides = trips.where(finite_or_null("trip_distance").isNotNull()).withColumns(_features())
    out, known = rides, []
    for k, (keys, least) in enumerate(SIMILAR):
        out = out.join(median_durations(rides, keys, least).withColumnRenamed("median", f"median_{k}"), ["fold", *keys], "left")
        known.append(f"median_{k}")
    return out.select(*trips.columns, F.coalesce(*known, F.lit(0.0)).alias("estimated_mins"))
