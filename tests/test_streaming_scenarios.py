"""Streams over several micro-batches: late data per output mode, restarts and misuse."""

from __future__ import annotations

import os
import threading
import time

import pytest

from farebox.plans import streams as S
from farebox.plans.streams import MessageSource, Output
from farebox.streaming.sinks import CheckpointMismatch
from tests.helpers import write_batches

# Event times of five micro-batches, all on 2024-01-01: on time; a jump that
# moves the watermark to 11:00; a spacer; three late rows (too late for all,
# two and none of their windows); and a last jump.
LATE_BATCHES = [["10:00", "10:05"], ["12:00"], ["12:01"], ["10:06", "10:45", "11:30"], ["15:00"]]


def _payload(t):
    return {"passenger_count": "1", "simulated_pickup_timestamp": f"2024-01-01 {t}:00"}


@pytest.fixture()
def late_source(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_batches(spark, folder, [[_payload(t) for t in b] for b in LATE_BATCHES])
    return MessageSource(folder, file_glob="batch_*.parquet", max_files_per_trigger=1)


def _counts(df):
    return {r.window_start.strftime("%H:%M"): r["count"] for r in df.collect()}


def _out(scratch, name):
    return Output(os.path.join(scratch, name, "result"), os.path.join(scratch, name, "checkpoint"))


def test_append_mode_drops_late_rows_and_withholds_open_windows(spark, late_source, scratch):
    got = _counts(S.watermarked_window_counts_from(spark, late_source, _out(scratch, "a")))
    assert got == {
        "09:40": 2, "09:50": 2, "10:00": 2, "10:40": 1,
        "11:10": 1, "11:20": 1, "11:30": 1, "11:40": 2, "11:50": 2, "12:00": 2,
    }


def test_update_mode_keeps_latest_counts(spark, late_source, scratch):
    got = _counts(S.sliding_window_counts_update_from(spark, late_source, _out(scratch, "u")))
    assert got == {
        "09:40": 2, "09:50": 2, "10:00": 2, "10:40": 1, "11:10": 1, "11:20": 1,
        "11:30": 1, "11:40": 2, "11:50": 2, "12:00": 2, "14:40": 1, "14:50": 1, "15:00": 1,
    }


def test_complete_mode_drops_nothing(spark, late_source, scratch):
    got = _counts(S.sliding_window_counts_complete_from(spark, late_source, _out(scratch, "c")))
    assert got == {
        "09:40": 3, "09:50": 3, "10:00": 3, "10:20": 1, "10:30": 1, "10:40": 1, "11:10": 1,
        "11:20": 1, "11:30": 1, "11:40": 2, "11:50": 2, "12:00": 2, "14:40": 1, "14:50": 1, "15:00": 1,
    }


def test_drop_report_counts_what_the_window_stream_drops(spark, late_source, scratch):
    rows = S.watermark_drop_report_from(spark, late_source, _out(scratch, "r")).collect()
    assert [(r.batch_id, r.input_rows, r.late_row_windows) for r in rows] == [
        (0, 2, 0), (1, 1, 0), (2, 1, 0), (3, 3, 5), (4, 1, 0),
    ]
    assert [r.watermark and r.watermark.strftime("%H:%M") for r in rows] == [None, "09:05", "11:00", "11:01", "11:01"]
    everything = S.sliding_window_counts_complete_from(spark, late_source, _out(scratch, "all"))
    in_time = S.sliding_window_counts_update_from(spark, late_source, _out(scratch, "in_time"))
    assert sum(_counts(everything).values()) - sum(_counts(in_time).values()) == 5


def test_drop_report_goes_on_after_restarts(spark, scratch):
    folder, out = os.path.join(scratch, "steps"), _out(scratch, "resumed")
    source = MessageSource(folder, file_glob="batch_*.parquet", max_files_per_trigger=1)
    for k, times in enumerate(LATE_BATCHES):
        write_batches(spark, folder, [[_payload(t) for t in times] * 8], first_index=k)
        report = S.watermark_drop_report_from(spark, source, out).collect()
        assert len(report) == k + 1
    assert [r.input_rows for r in report] == [8 * len(times) for times in LATE_BATCHES]
    assert [r.late_row_windows for r in report] == [0, 0, 0, 40, 0]


def test_jobs_take_a_topic_and_keep_running_until_stopped(spark, late_source, scratch, monkeypatch):
    asked = {}

    # No broker is at hand: the files stand in for what the topic would deliver.
    def read_topic(spark, servers, topic, **options):
        asked.update(options, servers=servers, topic=topic)
        return late_source.read(spark)

    monkeypatch.setattr(S, "read_topic", read_topic)
    source = S.TopicSource("broker:9093", jaas="made up", options={"startingOffsets": "earliest"})
    out = _out(scratch, "live")
    out = Output(out.path, out.checkpoint, trigger={"processingTime": "100 milliseconds"})
    results = []
    job = threading.Thread(target=lambda: results.append(S.running_ride_counts_from(spark, source, out).collect()))
    job.start()
    while job.is_alive() and not results:
        for query in spark.streams.active:
            if any(p["batchId"] == len(LATE_BATCHES) - 1 for p in query.recentProgress):
                query.stop()
        time.sleep(0.1)
    job.join()
    assert [tuple(r) for r in results[0]] == [(1, 8)]
    assert asked == {"servers": "broker:9093", "topic": "taxi-trips", "jaas": "made up", "startingOffsets": "earliest"}
    assert "made up" not in repr(source)


def test_running_counts_equal_batch_counts(spark, late_source, scratch):
    rows = S.running_ride_counts_from(spark, late_source, _out(scratch, "rc")).collect()
    assert [tuple(r) for r in rows] == [(1, 8)]


def test_archive_resumes_and_refuses_a_new_checkpoint(spark, scratch):
    folder = os.path.join(scratch, "arch_in")
    source = MessageSource(folder, file_glob="batch_*.parquet", max_files_per_trigger=1)
    out = _out(scratch, "arch")
    write_batches(spark, folder, [[_payload(t) for t in b] for b in LATE_BATCHES])
    first = S.archive_raw_messages_from(spark, source, out, "archive_resume_test").count()
    again = S.archive_raw_messages_from(spark, source, out, "archive_resume_test").count()
    assert first == again == 8
    write_batches(spark, folder, [[_payload("16:00")]], first_index=len(LATE_BATCHES))
    assert S.archive_raw_messages_from(spark, source, out, "archive_resume_test").count() == 9
    before = spark.read.parquet(out.path).count()
    with pytest.raises(CheckpointMismatch):
        S.archive_raw_messages_from(
            spark, source, Output(out.path, os.path.join(scratch, "other_ckpt")), "archive_resume_test"
        )
    assert spark.read.parquet(out.path).count() == before


def test_checkpoint_inside_table_is_refused(spark, scratch):
    folder = os.path.join(scratch, "in2")
    write_batches(spark, folder, [[_payload("10:00")]])
    source = MessageSource(folder, file_glob="batch_*.parquet")
    table_dir = os.path.join(scratch, "t")
    with pytest.raises(ValueError):
        S.archive_raw_messages_from(spark, source, Output(table_dir, os.path.join(table_dir, "ckpt")), "inside_t")


def test_new_checkpoints_take_the_session_number_of_state_partitions(spark, late_source, scratch):
    import json

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "5")
    try:
        out = _out(scratch, "parts")
        S.running_ride_counts_from(spark, late_source, out)
        assert spark.conf.get(key) == "5"
    finally:
        spark.conf.set(key, before)
    with open(os.path.join(out.checkpoint, "offsets", "0")) as f:
        meta = json.loads(f.read().splitlines()[1])
    assert meta["conf"][key] == "5"


def test_a_table_of_many_files_streams_like_one_of_a_single_file(spark, tables_small, scratch):
    messages = spark.read.parquet(os.path.join(tables_small, "trip_messages.parquet"))
    messages.repartition(4).write.parquet(os.path.join(scratch, "trip_messages.parquet"))
    for job in (S.running_ride_counts, S.watermarked_window_counts, S.raw_codes_view):
        whole, parts = (sorted(map(str, job(spark, folder).collect())) for folder in (tables_small, scratch))
        assert whole and whole == parts


def test_complete_results_stay_readable_between_batches(spark, scratch):
    from farebox.operators.distributions import counts_by
    from farebox.operators.records import typed_trips
    from farebox.streaming.sinks import current, materialize

    folder = os.path.join(scratch, "in")
    write_batches(spark, folder, [[{"passenger_count": "1"}]] * 12)
    source = MessageSource(folder, file_glob="batch_*.parquet", max_files_per_trigger=1)
    stream = counts_by(typed_trips(source.read(spark), ["passenger_count"]), "passenger_count")
    out = os.path.join(scratch, "out")
    query, seen = materialize(stream, out, os.path.join(scratch, "ckpt"), mode="complete"), []
    while query.isActive:
        try:
            result = current(spark, out)
        except FileNotFoundError:
            assert not seen
            continue
        (row,) = result.collect()
        seen.append(row[1])
    (row,) = current(spark, out).collect()
    assert seen == sorted(seen) and row[1] == 12


def test_archives_keep_the_format_asked_for(spark, late_source, scratch):
    out = _out(scratch, "orc")
    out = Output(out.path, out.checkpoint, file_format="orc")
    assert S.archive_raw_messages_from(spark, late_source, out, "archive_as_orc").count() == 8
    assert spark.read.orc(out.path).columns[:3] == ["key", "value", "topic"]
