"""Duration estimates and file reconciliation on trips made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.durations import estimate_durations
from farebox.operators.reconciliation import reconcile
from farebox.schemas import TRIP_FIELDS, field_type

RIDES = "file_path string, tpep_pickup_datetime timestamp, PULocationID int, DOLocationID int, trip_distance double, duration_mins double"


def made_up_rides(n=4000):
    """Rides at 10 to 30 miles an hour, slower from zone 1 to zone 2."""
    rng = random.Random(3)
    rows = []
    for k in range(n):
        miles = round(rng.lognormvariate(0.7, 0.9), 2)
        route = (1, 2) if k % 3 else (rng.randrange(3, 40), rng.choice([None, *range(3, 40)]))
        minutes = miles * rng.uniform(2, 6) * (2 if route == (1, 2) else 1)
        at = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rng.randrange(10**7))
        rows.append(("a.csv", at, *route, miles, float(round(minutes))))
    return rows


def test_estimates_beat_the_median_per_mile(spark):
    rows = made_up_rides()
    got = estimate_durations(spark.createDataFrame(rows, RIDES)).collect()
    assert len(got) == len(rows)
    per_mile = {}
    for row in rows:
        per_mile.setdefault(int(row[4]), []).append(row[5])
    plain = statistics.mean(abs(row[5] - statistics.median(per_mile[int(row[4])])) for row in rows)
    assert statistics.mean(abs(r.estimated_mins - r.duration_mins) for r in got) < plain


def test_a_ride_and_its_copies_do_not_teach_their_own_estimate(spark):
    """One ride, many times over in several files, gets other durations: no estimate of it may change."""
    rows = made_up_rides(600)
    at = dt.datetime(2025, 5, 5, 5, 5)
    estimates = []
    for minutes in (3.0, 900.0):
        copies = [(f"{k}.csv", at, 1, 2, 2.5, minutes) for k in range(300)]
        table = estimate_durations(spark.createDataFrame(rows + copies, RIDES))
        found = {r.estimated_mins for r in table.where(F.col("file_path") != "a.csv").collect()}
        assert len(found) == 1
        estimates.append(found)
    assert estimates[0] == estimates[1]


def test_odd_rides_get_finite_estimates(spark):
    odd = [("x", None, None, None, d, m) for d, m in [(-3.0, None), (0.0, 5.0), (-0.0, None), (1e300, 7.0), (float("nan"), 1.0), (None, 1.0)]]
    for rows in (odd, [odd[0]], []):
        got = estimate_durations(spark.createDataFrame(rows, RIDES)).collect()
        assert len(got) == sum(row[4] is not None and abs(row[4]) < 2e300 for row in rows)
        assert all(abs(r.estimated_mins) < float("inf") for r in got)


def test_reconciliation(spark):
    fields = [T.StructField(f, field_type(f)) for f in TRIP_FIELDS]
    trip = lambda **given: tuple(given.get(f) for f in TRIP_FIELDS)
    a, b, nan = trip(VendorID=1, trip_distance=0.0), trip(VendorID=2, store_and_fwd_flag=None), trip(trip_distance=float("nan"))
    unseen, empty = trip(VendorID=9), trip()
    in_files = [("f1", a), ("f1", a), ("f1", b), ("f2", a), ("f2", nan), ("f2", unseen), ("f2", empty), ("f3", empty)]
    carried = [(0, 1, trip(VendorID=1, trip_distance=-0.0)), (0, 1, trip(VendorID=1, trip_distance=-0.0)), (0, 2, a), (1, 1, nan)]
    carried += [(1, 2, trip(VendorID=2, store_and_fwd_flag="")), (1, 3, empty), (1, 3, empty), (1, 4, trip(VendorID=7)), (1, 5, trip(store_and_fwd_flag=""))]
    file_trips = spark.createDataFrame([(f, *t) for f, t in in_files], T.StructType([T.StructField("file_path", T.StringType()), *fields]))
    keys = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    messages = spark.createDataFrame([(p, o, *t) for p, o, t in carried], T.StructType(keys + fields))
    files = spark.createDataFrame([("f1", 1), ("f2", 1), ("f3", 1), ("f4", 0)], "path string, length bigint")
    got = {r.path: tuple(r)[1:] for r in reconcile(files, file_trips, messages).collect()}
    assert got == {"f1": (2, 2, 3), "f2": (3, 2, 3), "f3": (0, 0, 0), "f4": (0, 0, 0), None: (0, 0, 3)}
    got = reconcile(files.limit(0), file_trips.limit(0), messages.limit(0)).collect()
    assert [tuple(r) for r in got] == [(None, 0, 0, 0)]
