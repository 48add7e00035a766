"""Physical plans of the batch jobs: pushdown, pruning, broadcast joins, no Python."""

from __future__ import annotations

import re

import pytest

from farebox.plans import batch

JOBS = [
    "parse_trip_messages",
    "enrich_trip_messages",
    "trip_zone_labels",
    "rides_by_passenger_count",
    "distance_distribution",
    "duration_distribution",
    "amount_distribution",
    "payment_distribution",
    "vendor_share",
    "rate_type_share",
    "distribution_summary",
    "approx_trip_quantiles",
    "rides_by_pickup_zone",
    "sliding_window_counts",
    "tumbling_window_counts",
    "windowed_rides_by_pickup_zone",
    "trip_field_validity",
    "arrival_lateness_distribution",
    "hourly_rides_by_borough",
    "fare_component_gaps",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_only_and_pushes_the_topic_filter(spark, tables_small, name):
    plan = _plan(getattr(batch, name)(spark, tables_small))
    for bad in ("Python", "CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert bad not in plan, bad
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,taxi-trips\)", plan)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    message_scans = [s for s in schemas if "value:binary" in s]
    assert message_scans
    for s in message_scans:
        assert "key:" not in s and "offset:" not in s and "partition:" not in s


def test_single_field_jobs_parse_one_field(spark, tables_small):
    plan = _plan(batch.rides_by_passenger_count(spark, tables_small))
    parses = re.findall(r"from_json\(((?:StructField\([^)]*\),? ?)+)", plan)
    assert parses and all(p.count("StructField") == 1 for p in parses)


def test_redelivery_report_reads_only_envelope_keys(spark, tables_small):
    plan = _plan(batch.redelivery_report(spark, tables_small))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert "value" not in schema and "partition:int" in schema and "offset:bigint" in schema


@pytest.mark.parametrize(
    "name",
    ["sliding_window_counts", "tumbling_window_counts", "windowed_rides_by_pickup_zone", "hourly_rides_by_borough"],
)
def test_window_counts_parse_each_payload_once(spark, tables_small, name):
    assert _plan(getattr(batch, name)(spark, tables_small)).count("from_json(") == 1


def test_rides_under_way_reuses_its_changes(spark, tables_small):
    result = batch.rides_under_way(spark, tables_small)
    result.collect()
    final = _plan(result).partition("Initial Plan")[0]
    assert final.count("from_json(") == 1 and "ReusedExchange" in final
