"""Encoding rows as messages and parsing them back."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from farebox.operators.records import typed_trips
from farebox.schemas import ENVELOPE_SCHEMA, TRIP_FIELDS
from farebox.sources.trip_files import row_messages


def _csv_rows(spark):
    # Made-up CSV-like rows: clean, dirty and empty cells.
    rows = [
        ["2", "2025-01-01 00:41:35", "2025-01-01 00:54:05", "1.0", "0.82", "1", "N", "161", "92", "4",
         "-11.3", "0", "-0.5", "0", "0", "1", "-12.8", "2.5"],
        ["7", "01/10/2025 18:58:21", "2025-01-10 19:06:12", "", "1e2", "99", "", "", "7", "0",
         "9.6", "0", "0.5", "1.44", "0", "1", "NaN", ""],
    ]
    rows = [("a.csv", list(TRIP_FIELDS), cells) for cells in rows]
    return spark.createDataFrame(rows, "file_path string, names array<string>, cells array<string>")


def test_encode_then_parse_round_trips(spark):
    at = F.lit(dt.datetime(2026, 2, 2, 10, 0, 0, tzinfo=dt.timezone.utc)).cast("timestamp")
    msgs = row_messages(_csv_rows(spark), at=at).select(
        "key",
        "value",
        "topic",
        F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"),
        at.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    assert [(f.name, f.dataType) for f in msgs.schema] == [(f.name, f.dataType) for f in ENVELOPE_SCHEMA]
    back = typed_trips(msgs).collect()
    assert len(back) == 2
    first = [r for r in back if r.VendorID == 2][0]
    assert (first.passenger_count, first.fare_amount, first.duration_mins) == (1, -11.3, 13.0)
    assert first.simulated_pickup_timestamp.strftime("%Y-%m-%d %H:%M:%S") == "2026-02-02 10:00:00"
    second = [r for r in back if r.VendorID == 7][0]
    assert second.tpep_pickup_datetime is None and second.trip_distance == 100.0
    assert second.store_and_fwd_flag == "" and second.PULocationID is None
    assert math.isnan(second.total_amount) and second.congestion_surcharge is None


def test_default_stamps_are_repeatable_and_in_range(spark):
    at = F.lit(dt.datetime(2026, 2, 2, 10, 0, 0, tzinfo=dt.timezone.utc)).cast("timestamp")
    one = row_messages(_csv_rows(spark), at=at).collect()
    assert one == row_messages(_csv_rows(spark), at=at).collect()
    for r in one:
        message = json.loads(bytes(r.value))
        pickup, dropoff = (
            dt.datetime.strptime(message[f], "%Y-%m-%d %H:%M:%S") for f in ("simulated_pickup_timestamp", "simulated_dropoff_datetime")
        )
        assert 15 <= (dropoff - pickup).total_seconds() / 60 <= 60
