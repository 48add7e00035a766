"""Shared rides, demand forecasts and unusual fares against plain Python over rides made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from farebox.operators.demand import forecast_demand, hourly_starts
from farebox.operators.fares import priced_trips, unusual_fares
from farebox.operators.records import rides
from farebox.operators.sharing import shareable_rides
from farebox.schemas import ENVELOPE_SCHEMA, TRIP_FIELDS, field_type
from tests.helpers import envelope_rows

UTC = dt.timezone.utc
START = dt.datetime(2026, 2, 2, 23, 0, tzinfo=UTC)
RIDES = "PULocationID int, DOLocationID int, simulated_pickup_timestamp timestamp"


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(1, "East", "Pier"), (2, None, "Mill")], "location_id int, borough string, zone string")


def most_pairs(times):
    """The largest number of pairs at most five minutes apart, by trying every way."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    best = most_pairs(rest)
    for k, other in enumerate(rest):
        if abs(other - first) <= dt.timedelta(minutes=5):
            best = max(best, 1 + most_pairs(rest[:k] + rest[k + 1 :]))
    return best


def test_shareable_rides_save_the_most_taxis(spark, zones):
    rng = random.Random(5)
    rows = [(None, 1, START), (1, None, START), (1, 1, None)]
    for route in [(a, b) for a in (1, 2, 9) for b in range(8)]:
        moments = [START + dt.timedelta(seconds=rng.randrange(0, 7200, 100)) for _ in range(rng.randrange(9))]
        rows += [(*route, at) for at in moments + moments[:1]]
    routes = defaultdict(list)
    for a, b, at in rows[3:]:
        routes[a, b].append(at)
    names = {1: "Pier", 2: "Mill"}
    expected = {(a, b, names.get(a), names.get(b), len(t), most_pairs(t)) for (a, b), t in routes.items()}
    found = [tuple(r) for r in shareable_rides(spark.createDataFrame(rows, RIDES), zones).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(START.date() != max(t).date() for t in routes.values())  # some runs go on past midnight


def test_rides_count_messages_delivered_again_once(spark):
    sent = envelope_rows([{"PULocationID": "1"}, {"PULocationID": "1"}, "no trip"])
    again = spark.createDataFrame(sent + sent[:2], ENVELOPE_SCHEMA)
    assert sorted(r[0] or 0 for r in rides(again, ["PULocationID"]).collect()) == [0, 1, 1]


def made_up_demand(spark, days, seed=2):
    rng = random.Random(seed)
    rows = [(None, 1, START), (1, 1, None)]
    for day in days:
        for zone, busy in ((1, 30), (2, 8), (3, 2)):
            for hour in range(24):
                n = sum(rng.random() < (0.1 + 0.8 * (8 < hour < 20)) * 0.5 for _ in range(busy))
                rows += [(zone, 1, dt.datetime(2026, 3, day, hour, rng.randrange(60), tzinfo=UTC)) for _ in range(n)]
    return rows


def forecasts(spark, rows):
    found = forecast_demand(hourly_starts(spark.createDataFrame(rows, RIDES))).collect()
    out = {(r.ride_date.day, r.hour, r.PULocationID): (r.rides, r.forecast) for r in found}
    assert len(out) == len(found)
    return out


def test_forecast_beats_the_day_before_and_uses_earlier_dates_only(spark):
    days = [1, 2, 3, 5, 6, 7, 9, 10]
    rows = made_up_demand(spark, days)
    found = forecasts(spark, rows)
    assert set(found) == {(d, h, z) for d in [*days, 11] for h in range(24) for z in (1, 2, 3)}
    counts = Counter((at.day, at.hour, z) for z, _, at in rows[2:])
    own = before = 0.0
    for (day, hour, zone), (n, forecast) in found.items():
        assert n == (None if day == 11 else counts[day, hour, zone])
        assert (forecast is None) == (day == 1) and (forecast is None or 0 <= forecast < 100)
        if day not in (1, 11):
            own += (n - forecast) ** 2
            before += (n - counts[days[days.index(day) - 1], hour, zone]) ** 2
    assert own < 0.8 * before
    later = [r for r in rows if r[2] and r[2].day < 7] + [(2, 1, dt.datetime(2026, 3, 7, 4, tzinfo=UTC))] * 50
    changed = forecasts(spark, later)
    same = [key for key in found if key[0] <= 7]
    assert [changed[k][1] for k in same] == [found[k][1] for k in same]


def test_empty_tables(spark, zones):
    none = spark.createDataFrame([], RIDES)
    assert shareable_rides(none, zones).collect() == [] and forecast_demand(hourly_starts(none)).collect() == []


def test_unusual_fares(spark):
    rng = random.Random(9)
    schema = T.StructType([T.StructField(f, field_type(f)) for f in TRIP_FIELDS])
    trips = []
    for k in range(3000):
        trip = dict.fromkeys(TRIP_FIELDS)
        trip |= {"VendorID": k, "RatecodeID": rng.choice([1, 1, 1, 2, None])}
        trip["trip_distance"] = rng.choice([None, float("nan"), -0.0, -0.5, 1e300, 1.0, 1.99, *(rng.random() * 4 for _ in range(9))])
        trip["fare_amount"] = rng.choice([None, float("inf"), 0.0, -3.0, 500.0, *(round(rng.gauss(12, 1), 2) for _ in range(40))])
        trips.append(trip)
    groups = defaultdict(list)
    for trip in trips:
        distance, fare = trip["trip_distance"], trip["fare_amount"]
        if distance is not None and distance == distance and fare is not None and 0 < fare < float("inf"):
            groups[trip["RatecodeID"], distance // 1].append((trip["VendorID"], round(fare * 100)))
    expected = {}
    for alike in groups.values():
        usual = statistics.median(f for _, f in alike)
        gap = statistics.median(abs(f - usual) for _, f in alike)
        expected |= {k: (usual / 100, gap / 100) for k, f in alike if abs(f - usual) > 5 * gap}
    rows = [tuple(t.values()) for t in trips]
    found = unusual_fares(priced_trips(spark.createDataFrame(rows + rows[:900], schema))).collect()
    assert len(found) == len(expected) > 20
    assert {r.VendorID: (r.usual_fare, r.usual_gap) for r in found} == expected
    assert "-0.0" not in {str(r.trip_distance) for r in found}
