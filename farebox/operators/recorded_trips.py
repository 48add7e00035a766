"""Reports over the recorded trips of the landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.distributions import finite_or_null
from farebox.operators.lookups import with_zone_names
from farebox.schemas import TRIP_FIELDS

# Amounts up to this size are added as decimals, without any rounding error.
LARGEST_EXACT_AMOUNT = 1e13


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each recorded trip once: rows equal in all 18 fields are one trip, in whatever file (NULL equals NULL)."""
    return trips.select(*TRIP_FIELDS).distinct()


def route_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides, median duration and median distance per pair of pickup and drop-off zone.

    Medians are exact and taken over finite values; NULL without any. Every
    task counts how often a route has each duration and distance, so a busy
    route sends its different values, not its rides, to the task that finds
    the middle one.
    """
    measures = ("duration_mins", "trip_distance")
    counted = F.array(*(F.struct(F.lit(m).alias("measure"), finite_or_null(m).alias("value")) for m in measures))
    route = ("PULocationID", "DOLocationID")
    values = trips.select(*route, F.inline(counted)).groupBy(*route, "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    of = lambda measure, column: F.when(F.col("measure") == measure, F.col(column))
    medians = values.groupBy(*route).agg(
        F.sum(of("duration_mins", "n")).alias("rides"),
        F.percentile(of("duration_mins", "value"), 0.5, F.col("n")).alias("median_duration_mins"),
        F.percentile(of("trip_distance", "value"), 0.5, F.col("n")).alias("median_distance"),
    )
    named = with_zone_names(with_zone_names(medians, zones, "PULocationID", "pickup"), zones, "DOLocationID", "dropoff")
    return named.select(*route, "pickup_zone", "dropoff_zone", "rides", "median_duration_mins", "median_distance")


def _cents(amount: str) -> Column:
    """The sum of an amount rounded to cents; NULL without any finite amount."""
    value = finite_or_null(amount)
    small = F.abs(value) < LARGEST_EXACT_AMOUNT
    exact = F.sum(F.when(small, value.cast("decimal(20,6)")))
    rest = F.sum(F.when(~small, value))
    whole = F.round(exact, 2).cast("double")
    # Adding zero turns -0 into 0.
    return F.when(rest.isNull(), whole).otherwise(F.coalesce(whole, F.lit(0.0)) + rest) + F.lit(0.0)


def daily_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """What passengers were charged per pickup day (UTC) and borough, each recorded trip counted once.

    Columns: ``pickup_date``, ``borough``, ``rides`` and the sums ``fares``,
    ``tips``, ``tolls`` and ``charged`` to the cent. Refunds lower a sum;
    missing and non-finite amounts are left out.
    """
    amounts = {"fares": "fare_amount", "tips": "tip_amount", "tolls": "tolls_amount", "charged": "total_amount"}
    with_borough = with_zone_names(distinct_trips(trips), zones, "PULocationID", "pickup")
    return with_borough.groupBy(
        F.to_date("tpep_pickup_datetime").alias("pickup_date"), F.col("pickup_borough").alias("borough")
    ).agg(F.count(F.lit(1)).alias("rides"), *(_cents(amount).alias(name) for name, amount in amounts.items()))
