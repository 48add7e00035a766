"""Landing-area CSV jobs over small made-up files with every kind of dirt."""

from __future__ import annotations

import json
import os

import pytest

from farebox.plans import landing
from farebox.schemas import TRIP_FIELDS

STD = ",".join(TRIP_FIELDS)
REORDERED = ",".join(TRIP_FIELDS[1:] + TRIP_FIELDS[:1])


def _row(**cells):
    return ",".join(cells.get(f, "") for f in TRIP_FIELDS)


# Made-up landing files: a standard one, one with a byte-order mark and CRLF
# line ends, one with reordered columns plus airport_fee, one quoting every
# cell, and files another prefix must not pick up.
FILES = {
    "tripdata/yellow/2025-01/a.csv": [STD, _row(VendorID="1", passenger_count="1.0"), "", _row(VendorID="2"), _row(VendorID="2")],
    "tripdata/yellow/2025-01/b.csv": ["﻿" + STD + "\r", _row(VendorID="7", payment_type="0") + "\r", "\r", "1,2\r"],
    "tripdata/yellow/backfill/2025-02/c.txt": [
        REORDERED + ",airport_fee",
        ",".join(["x"] * 17 + ["2", "1.75"]),
        ",".join(["x"] * 17 + ["1", "0", "extra"]),
    ],
    "tripdata/yellow/2025-03/q.csv": [STD, ",".join('"' + v + '"' for v in ["1", 'a""b', "c,d"] + [""] * 15)],
    "tripdata/green/g.csv": ["VendorID,lpep_pickup_datetime", "2,2025-01-01 00:00:00"],
    "tripdata/yellowish.csv": [STD, _row(VendorID="9")],
}


@pytest.fixture()
def root(scratch):
    base = os.path.join(scratch, "landing")
    for rel, lines in FILES.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    return base


def test_file_discovery_prefix_semantics(spark, root):
    got = {r.path: r.length for r in landing.file_discovery(spark, root).collect()}
    assert set(got) == {
        "tripdata/yellow/2025-01/a.csv",
        "tripdata/yellow/2025-01/b.csv",
        "tripdata/yellow/backfill/2025-02/c.txt",
        "tripdata/yellow/2025-03/q.csv",
    }
    assert got["tripdata/yellow/2025-01/a.csv"] == len(("\n".join(FILES["tripdata/yellow/2025-01/a.csv"]) + "\n").encode())
    loose = {r.path for r in landing.file_discovery(spark, root, prefix="tripdata/yellow").collect()}
    assert "tripdata/yellowish.csv" in loose and len(loose) == 5
    assert landing.file_discovery(spark, root, prefix="nothing/here/").count() == 0


def test_csv_scan_matches_cells_by_header(spark, root):
    rows = landing.csv_scan(spark, root).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path, []).append(r)
    a = by_file["tripdata/yellow/2025-01/a.csv"]
    assert len(a) == 3 and sorted(r.VendorID for r in a) == ["1", "2", "2"]
    assert [r.passenger_count for r in a if r.VendorID == "1"] == ["1.0"]
    b = by_file["tripdata/yellow/2025-01/b.csv"]
    assert sorted((r.VendorID, r.tpep_pickup_datetime) for r in b) == [("1", "2"), ("7", None)]
    c = by_file["tripdata/yellow/backfill/2025-02/c.txt"]
    assert sorted(r.VendorID for r in c) == ["1", "2"]
    assert all(r.tpep_pickup_datetime == "x" for r in c)
    q = by_file["tripdata/yellow/2025-03/q.csv"]
    assert (q[0].VendorID, q[0].tpep_pickup_datetime, q[0].tpep_dropoff_datetime, q[0].passenger_count) == (
        "1", 'a"b', "c,d", None)


def test_header_report(spark, root):
    got = {r.path: r for r in landing.csv_header_report(spark, root).collect()}
    a, b, c = (got[f"tripdata/yellow/{p}"] for p in ("2025-01/a.csv", "2025-01/b.csv", "backfill/2025-02/c.txt"))
    assert (a.missing_fields, a.extra_fields, a.reordered, a.data_rows, a.short_rows, a.long_rows) == ([], [], False, 3, 0, 0)
    assert (b.missing_fields, b.extra_fields, b.reordered, b.data_rows, b.short_rows) == ([], [], False, 2, 1)
    assert (c.extra_fields, c.reordered, c.data_rows, c.short_rows, c.long_rows) == (["airport_fee"], True, 2, 0, 1)
    assert got["tripdata/yellow/2025-03/q.csv"].short_rows == 0


def test_typed_trips_table(spark, root, scratch):
    rows = landing.csv_files_to_typed_trips(spark, root, "typed_landing_test", os.path.join(scratch, "typed")).collect()
    assert len(rows) == 8
    one = [r for r in rows if r.VendorID == 1 and r.file_path.endswith("a.csv")][0]
    assert one.passenger_count == 1
    assert [r.payment_type for r in rows if r.VendorID == 7] == [0]


def test_publish_trip_files(spark, root, scratch):
    rows = landing.publish_trip_files(spark, root, os.path.join(scratch, "topic")).collect()
    assert len(rows) == 8
    msgs = [json.loads(bytes(r.value)) for r in rows]
    assert all(r.key is None and r.topic == "taxi-trips" for r in rows)
    short = [m for m in msgs if m.get("VendorID") == "1" and m.get("tpep_pickup_datetime") == "2"][0]
    assert "passenger_count" not in short or short["passenger_count"] is None
    full = [m for m in msgs if m.get("VendorID") == "7"][0]
    assert full["passenger_count"] == "" and full["payment_type"] == "0"
    fee = [m for m in msgs if m.get("airport_fee") == "1.75"]
    assert len(fee) == 1 and "extra" in fee[0]
    assert all("simulated_pickup_timestamp" in m and "simulated_dropoff_datetime" in m for m in msgs)


def test_unusual_names_headers_and_cells(spark, scratch):
    base = os.path.join(scratch, "odd")
    # Made-up files: names that Spark's readers skip or take as patterns, and odd headers and cells.
    names = ["_b.csv", ".c.csv", "_old/d.csv", "jan 2025.csv", "a[1].csv", "50%.csv", "1+1%20é.csv", "x{2}*?/e.csv"]
    for k, name in enumerate(names):
        _write(base, f"tripdata/yellow/{name}", [STD, _row(VendorID=str(k)), STD])
    _write(base, "tripdata/yellow/alike.csv", ["VendorID,vendorid,fee,fee", "1,2,3,4", '5" rain,6" snow,,"a,""b"""', "   ", ""])
    open(os.path.join(base, "tripdata/yellow/empty.csv"), "w").close()

    assert {r.path for r in landing.file_discovery(spark, base).collect()} == {
        f"tripdata/yellow/{n}" for n in [*names, "alike.csv", "empty.csv"]
    }
    rows = landing.csv_scan(spark, base).collect()
    # A data line that repeats the header is a row like any other.
    expected = [(f"tripdata/yellow/{n}", v) for k, n in enumerate(names) for v in (str(k), "VendorID")]
    expected += [("tripdata/yellow/alike.csv", v) for v in ("1", '5" rain', "   ")]
    assert sorted((r.file_path, r.VendorID) for r in rows) == sorted(expected)

    report = {r.path.rsplit("/")[-1]: r for r in landing.csv_header_report(spark, base).collect()}
    alike, empty = report["alike.csv"], report["empty.csv"]
    assert (alike.extra_fields, alike.data_rows, alike.short_rows, alike.long_rows) == (["vendorid", "fee", "fee"], 3, 1, 0)
    assert (empty.missing_fields, empty.extra_fields, empty.data_rows) == (list(TRIP_FIELDS), [], 0)
    assert report["_b.csv"].data_rows == 2 and len(report) == len(names) + 2

    published = landing.publish_trip_files(spark, base, os.path.join(scratch, "odd_topic")).collect()
    messages = [json.loads(bytes(r.value)) for r in published]
    fees = [{k: v for k, v in m.items() if not k.startswith("simulated")} for m in messages if "vendorid" in m or m["VendorID"] == "   "]
    assert len(messages) == len(rows) and sorted(fees, key=str) == sorted(
        [{"VendorID": "1", "vendorid": "2", "fee": "3"}, {"VendorID": '5" rain', "vendorid": '6" snow', "fee": ""}, {"VendorID": "   "}], key=str
    )


def _write(base, rel, lines):
    path = os.path.join(base, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_streaming_scan_and_publish_take_new_files_once(spark, scratch):
    from farebox.sources.landing import read_trip_csv_stream
    from farebox.streaming.sinks import materialize, run_until_idle

    base = os.path.join(scratch, "live")
    _write(base, "tripdata/yellow/d1/a.csv", [STD, _row(VendorID="1"), _row(VendorID="2")])
    topic_dir = os.path.join(scratch, "live_topic")
    ckpt = os.path.join(scratch, "live_ckpt")
    run_until_idle(landing.publish_landing_stream(spark, base, topic_dir, ckpt))
    assert landing.read_published(spark, topic_dir).count() == 2
    _write(base, "tripdata/yellow/d2/b.csv", [STD, _row(VendorID="2", passenger_count="3")])
    run_until_idle(landing.publish_landing_stream(spark, base, topic_dir, ckpt))
    msgs = [json.loads(bytes(r.value)) for r in landing.read_published(spark, topic_dir).collect()]
    assert sorted(m["VendorID"] for m in msgs) == ["1", "2", "2"]
    assert all(m["RatecodeID"] == "" for m in msgs)

    out = os.path.join(scratch, "live_scan")
    rows = read_trip_csv_stream(spark, base)
    run_until_idle(materialize(rows, out, os.path.join(scratch, "live_scan_ckpt")))
    got = sorted((r.file_path, r.VendorID, r.passenger_count) for r in spark.read.parquet(out).collect())
    assert got == [
        ("tripdata/yellow/d1/a.csv", "1", None),
        ("tripdata/yellow/d1/a.csv", "2", None),
        ("tripdata/yellow/d2/b.csv", "2", "3"),
    ]


def test_streaming_scan_refuses_a_file_with_another_header(spark, scratch):
    from farebox.sources.landing import read_trip_csv_stream
    from farebox.streaming.sinks import materialize, run_until_idle

    base = os.path.join(scratch, "live2")
    _write(base, "tripdata/yellow/r.csv", [REORDERED, ",".join(["x"] * 18)])
    rows = read_trip_csv_stream(spark, base)
    with pytest.raises(Exception):
        run_until_idle(materialize(rows, os.path.join(scratch, "o"), os.path.join(scratch, "c")))
