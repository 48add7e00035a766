"""Estimated percentiles on the test tables hold their rank-error promise."""

from __future__ import annotations

import bisect
import math

import pytest

from farebox.plans import batch
from farebox.plans.expected_sql import _expand
from tests.compare import duckdb_rows


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_quantiles_within_one_percent_of_n(spark, request, which):
    tables = request.getfixturevalue(which)
    sql = _expand("-- uses: typed_trips\nSELECT trip_distance, duration_mins, total_amount FROM trips")
    _, rows = duckdb_rows(tables, sql)
    values = {}
    for i, m in enumerate(["trip_distance", "duration_mins", "total_amount"]):
        values[m] = sorted(r[i] for r in rows if r[i] is not None and math.isfinite(r[i]))
    got = batch.approx_trip_quantiles(spark, tables).collect()
    assert len(got) == 15
    for r in got:
        xs = values[r.measure]
        n = len(xs)
        assert r.n == n
        first = bisect.bisect_left(xs, r.value) + 1
        last = bisect.bisect_right(xs, r.value)
        assert last >= first, "value must be one of the measure's values"
        assert first - 0.01 * n <= r.q * n <= last + 0.01 * n
