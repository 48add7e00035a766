"""Histograms, shares, summaries and quantiles against brute force over made-up values."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from farebox.operators import distributions as D

NAN, INF = float("nan"), float("inf")


def _values(spark, xs, name="x"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} double")


def test_histogram_bins_include_negative_huge_and_null(spark):
    xs = [0.0, 0.99, 1.0, -0.5, -5.0, 4.999, 5.0, 1e300, -1e300, None, NAN, INF, -INF]
    got = {r.bin_start: r.rides_count for r in D.histogram(_values(spark, xs), "x", 5.0).collect()}
    assert got == {0.0: 4, -5.0: 2, 5.0: 1, 1e300: 1, -1e300: 1, None: 4}
    assert sum(got.values()) == len(xs)


def test_rides_by_passenger_count_orders_null_first(spark):
    df = spark.createDataFrame([(v,) for v in [2, None, 1, 1, 0, None, 1]], "passenger_count int")
    rows = [tuple(r) for r in D.rides_by_passenger_count(df).collect()]
    assert rows == [(None, 2), (0, 1), (1, 3), (2, 1)]


def test_share_sums_to_one_hundred_with_null_group(spark):
    df = spark.createDataFrame([(v,) for v in ["Cash", None, "Cash", "Unknown"]], "payment string")
    rows = {r.payment: (r.rides_count, r.pct) for r in D.share(df, "payment").collect()}
    assert rows == {"Cash": (2, 50.0), None: (1, 25.0), "Unknown": (1, 25.0)}


def _pop_skew(xs):
    n = len(xs)
    mu = sum(xs) / n
    m2 = sum((x - mu) ** 2 for x in xs) / n
    m3 = sum((x - mu) ** 3 for x in xs) / n
    return None if m2 == 0 else m3 / m2**1.5


def test_summary_matches_brute_force(spark):
    rng = random.Random(7)
    dist = [rng.expovariate(0.4) for _ in range(500)] + [NAN, None, INF]
    dur = [float(round(rng.gauss(14, 6))) for _ in range(500)] + [None]
    amt = [7.0] * 3
    rows = []
    for i in range(max(len(dist), len(dur))):
        rows.append((dist[i] if i < len(dist) else None, dur[i] if i < len(dur) else None, amt[i] if i < 3 else None))
    df = spark.createDataFrame(rows, "trip_distance double, duration_mins double, total_amount double")
    got = {r.measure: r for r in D.summarize(df).collect()}
    for name, xs, width, threshold in [
        ("trip_distance", dist, 1.0, 3.0),
        ("duration_mins", dur, 5.0, 20.0),
        ("total_amount", amt, 5.0, None),
    ]:
        finite = [x for x in xs if x is not None and math.isfinite(x)]
        r = got[name]
        assert r.n == len(finite)
        want_skew = _pop_skew(finite)
        assert (r.skewness is None) == (want_skew is None)
        if want_skew is not None:
            assert math.isclose(r.skewness, want_skew, rel_tol=1e-9)
        assert r.threshold == threshold
        if threshold is None:
            assert r.share_below is None
        else:
            assert math.isclose(r.share_below, sum(1 for x in finite if x < threshold) / len(finite))
        counts = {}
        for x in finite:
            b = math.floor(x / width) * width
            counts[b] = counts.get(b, 0) + 1
        best = min(counts, key=lambda b: (-counts[b], b))
        assert r.busiest_bin_start == best


def test_summary_with_no_values_has_three_null_rows(spark):
    df = spark.createDataFrame([(None, None, None)], "trip_distance double, duration_mins double, total_amount double")
    rows = D.summarize(df).collect()
    assert len(rows) == 3
    assert all(r.n == 0 and r.skewness is None and r.busiest_bin_start is None for r in rows)


def test_quantiles_are_values_within_rank_error(spark):
    rng = random.Random(3)
    xs = [round(rng.lognormvariate(1, 0.8), 2) for _ in range(20000)] + [NAN, None]
    df = spark.createDataFrame(
        [(x, x, x) for x in xs], "trip_distance double, duration_mins double, total_amount double"
    )
    finite = sorted(x for x in xs if x is not None and math.isfinite(x))
    n = len(finite)
    rows = D.approx_quantiles(df).collect()
    assert len(rows) == 15
    for r in rows:
        assert r.n == n
        first = finite.index(r.value) + 1
        last = n - finite[::-1].index(r.value)
        target = r.q * n
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_no_python_in_aggregation_plans(spark):
    df = _values(spark, [1.0, 2.0], "trip_distance").withColumn("duration_mins", F.lit(1.0)).withColumn(
        "total_amount", F.lit(2.0)
    )
    for out in [D.summarize(df), D.approx_quantiles(df), D.histogram(df, "trip_distance", 1.0)]:
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_charges_too_large_for_cents_have_no_gap(spark):
    from farebox.operators.distributions import FARE_COMPONENTS, fare_component_gaps

    rows = [(10.0, 10.0), (1e18, 10.0), (10.0, 1e18), (9e16, -9e16)]
    charges = spark.createDataFrame(rows, "total_amount double, fare_amount double")
    for name in FARE_COMPONENTS[1:]:
        charges = charges.selectExpr("*", f"cast(null as double) as {name}")
    got = {r.gap_cents: r.rides_count for r in fare_component_gaps(charges).collect()}
    assert got == {0: 1, None: 3}
