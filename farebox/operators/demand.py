"""Forecasting how many rides start in each zone and hour of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ZONE = "PULocationID"
HOURS = 24


def hourly_starts(rides: DataFrame) -> DataFrame:
    """Rides per ``ride_date``, ``hour`` and pickup zone; those without zone or start are left out."""
    started = F.col("simulated_pickup_timestamp")
    known = rides.dropna(subset=[ZONE, "simulated_pickup_timestamp"])
    return known.groupBy(F.to_date(started).alias("ride_date"), F.hour(started).alias("hour"), ZONE).agg(F.count(F.lit(1)).alias("rides"))


def forecast_demand(starts: DataFrame, weight: float = 4.0) -> DataFrame:
    """Every zone and hour of each date with a ride, and of the day after the last, with its forecast.

    The forecast is the mean of the earlier dates for that zone and hour, drawn
    towards what the zone's daily rides and the city's hours let one expect, as
    if that had been seen on ``weight`` further dates. Only earlier dates
    count; the first date has no forecast and the day to come no ``rides``.

    ``starts``, made by :func:`hourly_starts`, is read several times, so it
    should be a stored table. No window holds more than one zone or hour.
    """
    dates = starts.agg(F.sort_array(F.collect_set("ride_date")).alias("dates"))
    dates = dates.select(F.concat("dates", F.array(F.date_add(F.array_max("dates"), 1)))).scalar()
    slots = (
        starts.select(ZONE)
        .distinct()
        .withColumn("dates", dates)
        .select(ZONE, F.array_max("dates").alias("to_come"), F.explode("dates").alias("ride_date"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"))
    )
    counted = slots.join(starts, ["ride_date", "hour", ZONE], "left")
    rides = F.when(F.col("ride_date") < F.col("to_come"), F.coalesce("rides", F.lit(0)))
    counted = counted.select("ride_date", "hour", ZONE, rides.alias("rides"), F.unix_date("ride_date").alias("day"))

    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    city = counted.groupBy("ride_date", "day", "hour").agg(F.sum("rides").alias("rides"))
    city = city.select("ride_date", "hour", F.sum("rides").over(earlier("hour")).alias("in_hour"))
    share = F.try_divide("in_hour", F.sum("in_hour").over(Window.partitionBy("ride_date")))
    known = counted.withColumns(
        {
            "seen": F.sum("rides").over(earlier(ZONE, "hour")),
            "dates": F.count("rides").over(earlier(ZONE, "hour")),
            "in_zone": F.sum("rides").over(earlier(ZONE)),
        }
    ).join(city.select("ride_date", "hour", share.alias("share")), ["ride_date", "hour"])
    expected = F.try_divide(F.col("in_zone") * F.col("share"), F.col("dates"))
    forecast = (F.col("seen") + weight * expected) / (F.col("dates") + weight)
    return known.select("ride_date", "hour", ZONE, "rides", forecast.alias("forecast"))
