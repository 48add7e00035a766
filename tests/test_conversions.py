"""Text conversions: exactly one accepted spelling per type, NULL for the rest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.conversions import duration_minutes, parse_utc_timestamp, to_double, to_int


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integers(spark):
    values = ["1", " 2 ", "+3", "1.0", "1.5", "-1.9", "1.", "-0.5", "00012", "2147483647.9"]
    assert _one(spark, to_int, values) == [1, 2, 3, 1, 1, -1, 1, 0, 12, 2147483647]


@pytest.mark.parametrize("text", ["", "abc", "1e2", "3000000000", ".5", "-2147483649", "1,5", "0x10", "5\n", "5\r", None])
def test_bad_integers_are_null(spark, text):
    assert _one(spark, to_int, [text]) == [None]


def test_doubles(spark):
    got = _one(spark, to_double, [".5", "1e2", " 12.5 ", "-0", "1.", "+Infinity", "-Infinity", "2.5E-3"])
    assert got == [0.5, 100.0, 12.5, -0.0, 1.0, float("inf"), float("-inf"), 0.0025]
    assert str(_one(spark, to_double, ["NaN"])[0]) == "nan"


@pytest.mark.parametrize("text", ["", "abc", "1.5d", "0x1p3", "inf", "nan", "1e", "--1", None])
def test_bad_doubles_are_null(spark, text):
    assert _one(spark, to_double, [text]) == [None]


def test_timestamps_are_utc_and_strict(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, lambda c: F.unix_seconds(parse_utc_timestamp(c)), ["2025-01-01 00:41:35"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [int(dt.datetime(2025, 1, 1, 0, 41, 35, tzinfo=dt.timezone.utc).timestamp())]


@pytest.mark.parametrize(
    "text",
    [
        "2024-01-01T01:02:03",
        "2024-01-01 01:02:03.5",
        "2024-02-30 00:00:00",
        "2024-1-1 1:2:3",
        " 2024-01-01 01:02:03",
        "01/10/2025 18:58:21",
        "2024-01-01 24:00:00",
        "+12024-01-01 00:00:00",
        "-2024-01-01 00:00:00",
        "-202-01-01 00:00:00",
        "+2024-01-01 00:00:00",
        "",
        None,
    ],
)
def test_bad_timestamps_are_null(spark, text):
    assert _one(spark, parse_utc_timestamp, [text]) == [None]


def test_duration_rounds_half_away_from_zero(spark):
    secs = [29, 30, 89, 90, 150, -20, -30, -90, 0]
    df = spark.createDataFrame([(s,) for s in secs], "s long").select(
        F.timestamp_seconds(F.lit(1_000_000)).alias("a"),
        F.timestamp_seconds(F.lit(1_000_000) + F.col("s")).alias("b"),
    )
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    assert got == [0.0, 1.0, 1.0, 2.0, 3.0, 0.0, -1.0, -2.0, 0.0]
    assert all(str(x) != "-0.0" for x in got)


@pytest.mark.parametrize("text", ["5\n", "1.5\r", "NaN\n"])
def test_a_line_break_is_not_part_of_a_double(spark, text):
    assert _one(spark, to_double, [text]) == [None]
