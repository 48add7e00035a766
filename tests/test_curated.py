"""The trip table: each message once, in one of two tables, also over stops and late redelivery."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from farebox.operators.lookups import with_zones
from farebox.plans import batch, curated
from farebox.plans.curated import TRIP_COLUMNS, TripTables, curated_trip_table, curated_trip_table_from
from farebox.plans.streams import MessageSource, Output
from farebox.streaming import storage
from tests.compare import normalized, spark_rows
from tests.helpers import write_batches


def fresh_tables():
    run = uuid.uuid4().hex[:8]
    return TripTables(f"trips_{run}", f"rejects_{run}")


@pytest.fixture()
def zones(spark, tables_small):
    return batch.zones(spark, tables_small)


def test_equals_the_labelled_trips_of_distinct_messages(spark, tables_odd):
    messages = batch.messages(spark, tables_odd).dropDuplicates(["partition", "offset"])
    labelled = with_zones(curated.enrich(curated.with_duration(curated.type_fields(curated.with_record(messages)))), batch.zones(spark, tables_odd))
    got = curated_trip_table(spark, tables_odd)
    assert got.columns == list(TRIP_COLUMNS)
    assert normalized(spark_rows(got)) == normalized(spark_rows(labelled.where("reason IS NULL").select(*TRIP_COLUMNS)))
    # Against the plain report: rows without any converted value may be messages without a trip.
    report = batch.trip_zone_labels(spark, tables_odd).distinct().where("duration_mins IS NOT NULL")
    assert normalized(spark_rows(got.select(*report.columns).distinct().where("duration_mins IS NOT NULL"))) == normalized(spark_rows(report))


# Payloads made up for the test: two trips and one of each kind without a trip.
PAYLOADS = [{"VendorID": "1", "PULocationID": "4"}, {"trip_distance": "far"}, None, " ", "[1]", '{"VendorID": "1"', {"vendorid": "1"}, {"VendorID": None}]


def test_each_message_once_over_batches_and_restarts(spark, scratch, zones, monkeypatch):
    monkeypatch.setattr(curated, "OFFSETS_PER_RANGE", 3)
    tables, out = fresh_tables(), Output(f"{scratch}/tables", f"{scratch}/checkpoint")
    source = MessageSource(f"{scratch}/in", max_files_per_trigger=1)
    write_batches(spark, f"{scratch}/in", [PAYLOADS * 2, [{"VendorID": "2"}]])
    trips = curated_trip_table_from(spark, source, zones, tables, out)
    assert (trips.count(), spark.table(tables.rejects).count()) == (5, 12)

    # A later batch brings all messages so far again, twice, beside seven new ones, and the job stops between its two writes.
    append, calls = curated._append, []

    def stops_once(rows, table, columns):
        calls.append(table)
        if calls == [tables.trips, tables.rejects]:
            raise RuntimeError("stopped between the two writes")
        append(rows, table, columns)

    monkeypatch.setattr(curated, "_append", stops_once)
    again = f"{scratch}/again"
    write_batches(spark, again, [PAYLOADS * 2 + PAYLOADS])
    spark.read.parquet(again).union(spark.read.parquet(again)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(Exception, match="stopped between"):
        curated_trip_table_from(spark, source, zones, tables, out)
    assert len(calls) == 2
    for _ in range(2):
        trips = curated_trip_table_from(spark, source, zones, tables, out)
        rejects = spark.table(tables.rejects)
        assert (trips.count(), rejects.count()) == (6, 18)
        both = trips.select("partition", "offset").union(rejects.select("partition", "offset"))
        assert both.count() == both.distinct().count() == 24
    reasons = {r.reason: r.n for r in rejects.groupBy("reason").agg({"*": "count"}).toDF("reason", "n").collect()}
    assert reasons == {"no payload": 3, "empty payload": 3, "not a JSON object": 6, "no trip field": 6}
    assert storage.has_data_files(spark, f"{out.path}/trips")


def test_values_that_fail_to_convert_keep_their_row(spark, scratch, zones):
    write_batches(spark, f"{scratch}/in", [PAYLOADS])
    out = Output(f"{scratch}/tables", f"{scratch}/checkpoint")
    rows = curated_trip_table_from(spark, MessageSource(f"{scratch}/in"), zones, fresh_tables(), out).collect()
    assert sorted((r.offset, r.vendor_name, r.trip_distance) for r in rows) == [(0, "Creative Mobile Technologies", None), (1, None, None)]


class CountedSource:
    """Passes on the messages of another source and counts them, each time they are read."""

    def __init__(self, spark, source):
        self.source, self.seen = source, spark.sparkContext.accumulator(0)

    def read(self, spark):
        seen = self.seen

        def count(batches):
            for part in batches:
                seen.add(len(part))
                yield part

        stream = self.source.read(spark)
        return stream.mapInArrow(count, stream.schema)


def test_a_batch_is_read_once(spark, scratch, zones):
    """Also with messages that came before, where both tables are asked what they hold."""
    write_batches(spark, f"{scratch}/in", [PAYLOADS, PAYLOADS])
    spark.read.parquet(f"{scratch}/in").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    source, tables = CountedSource(spark, MessageSource(f"{scratch}/in", max_files_per_trigger=1)), fresh_tables()
    trips = curated_trip_table_from(spark, source, zones, tables, Output(f"{scratch}/tables", f"{scratch}/checkpoint"))
    assert source.seen.value == 4 * len(PAYLOADS)
    assert (trips.count(), spark.table(tables.rejects).count()) == (4, 12)


def test_other_copies_and_missing_offsets(spark, scratch, zones):
    """A message counts by its first copy, whatever a later one holds; one without an offset is never known from before."""
    write_batches(spark, f"{scratch}/in", [[{"VendorID": "1"}, None], [None]])
    later = spark.read.parquet(f"{scratch}/in").where("offset < 2")
    swapped = later.withColumn("value", F.when(F.col("value").isNull(), F.lit(b'{"VendorID": "2"}')))
    lost = later.withColumn("offset", F.lit(None).cast("bigint")).where("value IS NULL")
    swapped.union(lost).union(lost).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    lost.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    source, tables = MessageSource(f"{scratch}/in", max_files_per_trigger=1), fresh_tables()
    trips = curated_trip_table_from(spark, source, zones, tables, Output(f"{scratch}/tables", f"{scratch}/checkpoint"))
    assert [(r.offset, r.vendor_name) for r in trips.collect()] == [(0, "Creative Mobile Technologies")]
    rejects = spark.table(tables.rejects).collect()
    assert sorted((r.offset is None, r.offset or 0, r.value) for r in rejects) == [(False, 1, None), (False, 2, None), (True, 0, None), (True, 0, None)]
