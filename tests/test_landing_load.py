"""Files of different layouts that land one after another, loaded once each over stops and restarts."""

from __future__ import annotations

import os
import uuid

import pytest

from farebox.plans import landing_load
from farebox.plans.landing import csv_files_to_typed_trips
from farebox.plans.landing_load import LoadTables, load_files_as_they_land
from farebox.plans.streams import Output
from farebox.streaming.sinks import run_until_idle

# Files made up for the test; two are alike, one is empty, one has only a header.
FILES = {
    "a.csv": "VendorID,trip_distance\n1,2.5\n2,x\n",
    "deep/b b+%é.csv": "﻿trip_distance,VendorID,extra column\r\n7,1,z\r\n\r\n",
    "copy of a.csv": "VendorID,trip_distance\n1,2.5\n2,x\n",
    "empty.csv": "",
    "header.txt": "VendorID\n",
    "quoted.csv": 'store_and_fwd_flag,PULocationID\n"a,""b""",4\n',
}


def land(root, names):
    for name in names:
        path = os.path.join(root, "tripdata/yellow", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path + ".part", "w", encoding="utf-8", newline="") as file:
            file.write(FILES[name])
        os.rename(path + ".part", path)


@pytest.mark.parametrize("at_once", [1, None])
def test_each_file_once(spark, scratch, monkeypatch, at_once):
    root, run = f"{scratch}/landing", uuid.uuid4().hex[:8]
    tables, out = LoadTables(f"landed_{run}", f"load_log_{run}"), Output(f"{scratch}/tables", f"{scratch}/checkpoint")
    load = lambda: run_until_idle(load_files_as_they_land(spark, root, tables, out, max_files_per_trigger=at_once))
    names = list(FILES)
    land(root, names[:2])
    os.makedirs(f"{root}/tripdata/green")
    load()
    land(root, names[2:])

    write, stops = landing_load._write, [tables.log]

    def stops_once(rows, table, columns, batch_id):
        if table in stops:
            stops.remove(table)
            raise RuntimeError("stopped before the log was written")
        write(rows, table, columns, batch_id)

    monkeypatch.setattr(landing_load, "_write", stops_once)
    with pytest.raises(Exception, match="stopped before"):
        load()
    load()
    load()
    got = spark.table(tables.trips).drop("batch")
    expected = csv_files_to_typed_trips(spark, root, f"typed_{run}", f"{scratch}/typed")
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())) and got.count() == 6
    log = {r.path.removeprefix("tripdata/yellow/"): r.rows for r in spark.table(tables.log).collect()}
    assert log == {"a.csv": 2, "deep/b b+%é.csv": 1, "copy of a.csv": 2, "empty.csv": 0, "header.txt": 0, "quoted.csv": 1}
    assert spark.table(tables.log).count() == len(FILES)


def test_folder_is_listed_once_for_all_batches(spark, scratch, monkeypatch):
    root, run, listings = f"{scratch}/landing", uuid.uuid4().hex[:8], []
    tables, out = LoadTables(f"landed_{run}", f"load_log_{run}"), Output(f"{scratch}/tables", f"{scratch}/checkpoint")
    list_files = landing_load.list_files
    monkeypatch.setattr(landing_load, "list_files", lambda *args: listings.append(args) or list_files(*args))
    land(root, FILES)
    run_until_idle(load_files_as_they_land(spark, root, tables, out, max_files_per_trigger=1))
    assert spark.table(tables.log).count() == len(FILES) and len(listings) == 1
