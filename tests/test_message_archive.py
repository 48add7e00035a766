"""The daily archive over messages made up for the test: merges, stops and repeats change no row."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from farebox.plans.message_archive import ArchiveTable, archive_by_day, delta_message_archive, merge_small_files, start_archive
from farebox.plans.streams import MessageSource
from farebox.streaming.sinks import run_until_idle
from tests.helpers import write_batches

PAYLOADS = [None, b"", b"\xff\xfe", "no json", {"VendorID": "1"}]


def rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())


def expected(spark, source):
    sent = spark.read.parquet(source)
    return Counter({(*row, row[5].date()): n for row, n in rows(sent).items()})


def data_files(path):
    return [os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")]


def test_goes_on_after_merges_and_stops(spark, scratch):
    source, checkpoint = f"{scratch}/topic", f"{scratch}/checkpoint"
    table = ArchiveTable("archive_for_merges", f"{scratch}/table", "parquet")
    read = MessageSource(source, max_files_per_trigger=1)
    for part in range(3):
        write_batches(spark, source, [PAYLOADS * 2] * 5, first_index=5 * part)
        run_until_idle(start_archive(spark, read, table, checkpoint, merge_every=4))
        assert rows(spark.table(table.name)) == expected(spark, source)
        merge_small_files(spark, table)
        assert rows(spark.table(table.name)) == expected(spark, source)
        assert len(table.folders(spark).spans()) <= 2
    assert rows(archive_by_day(spark, read, table, checkpoint)) == expected(spark, source)
    with pytest.raises(ValueError, match="another checkpoint"):
        start_archive(spark, read, table, f"{scratch}/other")
    with pytest.raises(ValueError, match="separate folders"):
        start_archive(spark, read, table, f"{scratch}/table/checkpoint")


def test_a_batch_redone_replaces_its_first_attempt(spark, scratch):
    write_batches(spark, f"{scratch}/topic", [PAYLOADS] * 2)
    table = ArchiveTable("archive_for_repeats", f"{scratch}/table", "parquet")
    archive_by_day(spark, MessageSource(f"{scratch}/topic", max_files_per_trigger=1), table, f"{scratch}/checkpoint")
    before = rows(spark.table(table.name))
    folders = table.folders(spark)
    assert folders.spans() == [(0, 1)]
    some = spark.table(table.name).where("offset < 1000")
    folders.add(some, 1)  # held by the merge already
    assert rows(spark.table(table.name)) == before
    for _ in range(2):
        folders.add(some, 2)
    assert rows(spark.table(table.name)) == before + rows(some)


def test_a_day_has_few_files_after_a_merge(spark, scratch):
    write_batches(spark, f"{scratch}/topic", [PAYLOADS] * 6)
    table = ArchiveTable("archive_by_day", f"{scratch}/table", "parquet")
    archive_by_day(spark, MessageSource(f"{scratch}/topic", max_files_per_trigger=1), table, f"{scratch}/checkpoint")
    merged = spark.table(table.name)
    assert len(merged.inputFiles()) == 1 < len(data_files(table.path))
    assert merged.schema["archive_date"].dataType.simpleString() == "date"
    assert merged.first().archive_date == dt.date(2026, 2, 2)
