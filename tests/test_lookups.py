"""Code and zone lookups keep every trip and label unknown codes NULL."""

from __future__ import annotations

from farebox.operators.lookups import enrich, with_zone_names, with_zones
from farebox.operators.records import typed_trips
from farebox.schemas import ENRICHED_TRIP_COLUMNS
from tests.helpers import envelopes


def _trips(spark):
    payloads = [
        {"VendorID": "1", "RatecodeID": "2", "payment_type": "5", "PULocationID": "161", "DOLocationID": "264"},
        {"VendorID": "6", "RatecodeID": "99", "payment_type": "0", "PULocationID": "999"},
        {"VendorID": "2", "RatecodeID": "6", "payment_type": "6", "PULocationID": "161"},
        {},
    ]
    return typed_trips(envelopes(spark, payloads))


def test_enrich_labels_and_keeps_rows(spark):
    out = enrich(_trips(spark))
    assert tuple(out.columns) == ENRICHED_TRIP_COLUMNS
    rows = out.collect()
    assert len(rows) == 4
    got = sorted((r.vendor_name or "", r.rate_type or "", r.payment or "", -1 if r.payment_type is None else r.payment_type) for r in rows)
    assert got == sorted(
        [
            ("Creative Mobile Technologies", "JFK", "Unknown", 5),
            ("", "", "", 0),
            ("VeriFone Inc", "Group ride", "Voided trip", 6),
            ("", "", "", -1),
        ]
    )


def test_code_lookups_are_broadcast(spark):
    plan = enrich(_trips(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def _zones(spark):
    # Made-up zone rows; one name carries stray spaces, one borough is null.
    return spark.createDataFrame(
        [(161, "Manhattan", " Midtown Center ", "Core"), (264, "Unknown", "N/A", None), (265, None, "Outside", None)],
        "location_id int, borough string, zone string, service_zone string",
    )


def test_zone_names_broadcast_and_salted_paths_agree(spark):
    trips = enrich(_trips(spark))
    small = with_zones(trips, _zones(spark))
    salted = with_zone_names(
        with_zone_names(trips, _zones(spark), "PULocationID", "pickup", max_broadcast_rows=0),
        _zones(spark),
        "DOLocationID",
        "dropoff",
        max_broadcast_rows=0,
    )
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(key, small.collect())) == sorted(map(key, salted.collect()))
    rows = small.collect()
    assert len(rows) == 4
    midtown = [r for r in rows if r.PULocationID == 161]
    assert all(r.pickup_zone == " Midtown Center " for r in midtown)
    assert [r.pickup_zone for r in rows if r.PULocationID == 999] == [None]
