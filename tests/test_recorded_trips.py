"""Travel times, revenue and rides under way against plain Python over trips made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.occupancy import rides_under_way
from farebox.operators.recorded_trips import daily_revenue, route_travel_times
from farebox.schemas import TRIP_FIELDS, field_type

SCHEMA = T.StructType([T.StructField(f, field_type(f)) for f in TRIP_FIELDS] + [T.StructField("duration_mins", T.DoubleType())])
UTC = dt.timezone.utc
ZONES = {1: ("East", "Pier"), 2: ("East", "Mill"), 3: ("West", "Dock"), 265: (None, "Outside")}


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(k, b, z) for k, (b, z) in ZONES.items()], "location_id int, borough string, zone string")


def made_up_trips(n=3000):
    """Trips of which most run between zones 1 and 2, with missing and non-finite values."""
    rng = random.Random(11)
    rows = []
    for _ in range(n):
        row = dict.fromkeys(SCHEMA.names)
        row["PULocationID"] = rng.choice([1] * 9 + [2, 3, 265, 999, None])
        row["DOLocationID"] = 2 if rng.random() < 0.8 else rng.choice([1, 3, None])
        row["tpep_pickup_datetime"] = rng.choice([None, dt.datetime(2025, 3, 1 + rng.randrange(4), rng.randrange(24), tzinfo=UTC)])
        row["duration_mins"] = rng.choice([None, float("nan"), *map(float, range(-3, 40))])
        row["trip_distance"] = rng.choice([None, float("inf"), *(k / 100 for k in range(0, 900, 7))])
        for amount in ("fare_amount", "tip_amount", "total_amount"):
            row[amount] = rng.choice([None, float("nan"), -0.0, -5.25, 0.1, 0.2, 17.33, 1e15])
        rows.append(row)
    return [tuple(row[name] for name in SCHEMA.names) for row in rows + rows[:500]]


def finite(value):
    return value is not None and abs(value) < float("inf")


def test_route_travel_times(spark, zones):
    trips = made_up_trips()
    routes = defaultdict(list)
    for trip in trips:
        row = dict(zip(SCHEMA.names, trip, strict=True))
        routes[row["PULocationID"], row["DOLocationID"]].append(row)
    middle = lambda rows, m: statistics.median(x) if (x := [r[m] for r in rows if finite(r[m])]) else None
    expected = {
        (*route, ZONES.get(route[0], (0, None))[1], ZONES.get(route[1], (0, None))[1], len(rows))
        + (middle(rows, "duration_mins"), middle(rows, "trip_distance"))
        for route, rows in routes.items()
    }
    got = [tuple(r) for r in route_travel_times(spark.createDataFrame(trips, SCHEMA), zones).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_revenue_counts_each_trip_once(spark, zones):
    trips = made_up_trips()
    groups = defaultdict(dict)
    for trip in trips:
        row = dict(zip(SCHEMA.names, trip, strict=True))
        key = tuple("nan" if x != x else x for x in trip[:-1])
        pickup = row["tpep_pickup_datetime"]
        groups[pickup and pickup.date(), ZONES.get(row["PULocationID"], (None, 0))[0]][key] = row
    expected = {}
    for group, rows in groups.items():
        sums = []
        for amount in ("fare_amount", "tip_amount", "tolls_amount", "total_amount"):
            values = [Fraction(str(r[amount])) for r in rows.values() if finite(r[amount])]
            sums.append(round(float(sum(values)), 2) if values else None)
        expected[group] = (len(rows), *sums)
    once = spark.createDataFrame(trips, SCHEMA)
    for table in (once, once.union(once)):
        got = {(r.pickup_date, r.borough): tuple(r)[2:] for r in daily_revenue(table, zones).collect()}
        assert got == expected
        assert not any(str(x) == "-0.0" for row in got.values() for x in row)


def test_rides_under_way_over_several_days(spark, zones):
    rng = random.Random(2)
    start = dt.datetime(2026, 2, 1, 22, tzinfo=UTC)
    rides = [(None, start, start + dt.timedelta(days=3)), (1, start, None), (1, None, start), (1, start, start), (2, start, start - dt.timedelta(hours=1))]
    for _ in range(800):
        pickup = start + dt.timedelta(minutes=rng.randrange(4000))
        rides.append((rng.choice([1, 1, 1, 2, 3, 999]), pickup, pickup + dt.timedelta(minutes=rng.choice([5, 30, 2000]))))
    steps = defaultdict(Counter)
    for zone, pickup, dropoff in rides:
        if pickup and dropoff and dropoff > pickup:
            steps[ZONES.get(zone, (None, 0))[0]].update({pickup: 1})
            steps[ZONES.get(zone, (None, 0))[0]].subtract({dropoff: 1})
    expected = set()
    for borough, changes in steps.items():
        under_way = 0
        for moment in sorted(m for m, by in changes.items() if by):
            under_way += changes[moment]
            expected.add((borough, moment, under_way))
    schema = "PULocationID int, simulated_pickup_timestamp timestamp, simulated_dropoff_datetime timestamp"
    rows = rides_under_way(spark.createDataFrame(rides, schema), zones).select("borough", F.unix_seconds("changed_at"), "rides").collect()
    got = {(r[0], dt.datetime.fromtimestamp(r[1], UTC), r[2]) for r in rows}
    assert got == expected and len(rows) == len(expected)
