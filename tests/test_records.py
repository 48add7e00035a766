"""Envelope decoding and permissive JSON parsing of trip messages."""

from __future__ import annotations

from farebox.operators.records import decode_envelope, typed_trips
from farebox.schemas import TYPED_TRIP_COLUMNS
from tests.helpers import envelopes


def test_decode_replaces_invalid_bytes_and_formats_time(spark):
    # Made-up payload bytes with an invalid UTF-8 pair in the middle.
    df = decode_envelope(envelopes(spark, [b'{"a": "x\xff\xfey"}', b"", None]))
    rows = df.collect()
    assert rows[0].value == '{"a": "x��y"}'
    assert rows[1].value == "" and rows[2].value is None
    assert rows[0].key is None
    assert rows[0].timestamp == "2026-02-02 00:00:00" and rows[1].timestamp == "2026-02-02 00:00:01"


def test_parse_keeps_every_row(spark):
    payloads = [
        {"VendorID": "2", "passenger_count": 1, "trip_distance": 1.50, "extra_field": "x"},
        {"vendorid": "2", "passenger_count": "3"},
        {"﻿VendorID": "1", "RatecodeID": "1.0"},
        '{"VendorID": "2", "passenger_co',
        '[{"VendorID": "2"}]',
        "",
        None,
        '{\n "VendorID": "1",\n "payment_type": " 2 "\n}',
    ]
    trips = typed_trips(envelopes(spark, payloads))
    assert tuple(trips.columns) == TYPED_TRIP_COLUMNS
    rows = trips.collect()
    assert len(rows) == len(payloads)
    assert (rows[0].VendorID, rows[0].passenger_count, rows[0].trip_distance) == (2, 1, 1.5)
    assert rows[1].VendorID is None and rows[1].passenger_count == 3
    assert rows[2].VendorID is None and rows[2].RatecodeID == 1
    for r in rows[3:7]:
        assert all(v is None for v in r)
    assert rows[7].VendorID == 1 and rows[7].payment_type == 2


def test_duration_uses_recorded_times_only(spark):
    payload = {
        "tpep_pickup_datetime": "2025-01-01 10:00:00",
        "tpep_dropoff_datetime": "2025-01-01 10:12:30",
        "simulated_pickup_timestamp": "2026-02-02 08:07:00",
        "simulated_dropoff_datetime": "2026-02-02 08:40:00",
    }
    row = typed_trips(envelopes(spark, [payload])).collect()[0]
    assert row.duration_mins == 13.0
