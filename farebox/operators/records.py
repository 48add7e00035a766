"""From message envelopes to typed trips, and the fixed views over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.conversions import duration_minutes, typed, utf8_text
from farebox.schemas import RECORD_FIELDS, RECORD_SCHEMA

RECORD = "taxiTripRecord"


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Key, broker time and payload of each message, all three as text.

    Key and payload are decoded as UTF-8 with invalid bytes replaced by U+FFFD.
    The broker time becomes ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text in the
    session time zone, trailing zeros of the fraction dropped.
    """
    return messages.select(
        utf8_text("key").alias("key"),
        F.col("timestamp").cast("string").alias("timestamp"),
        utf8_text("value").alias("value"),
    )


def parse_records(decoded: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Parse each payload against ``schema`` into the struct column ``taxiTripRecord``.

    Parsing is permissive: a malformed, truncated or non-object payload yields
    a record whose fields are all NULL, and an empty or NULL payload a NULL
    record; the row is kept either way. Field names match exactly, so keys in
    another case or with a stray byte-order mark leave their field NULL. A
    narrower schema lets Spark skip unneeded fields.
    """
    return decoded.select("key", "timestamp", F.from_json("value", schema).alias(RECORD))


def flatten_record(parsed: DataFrame) -> DataFrame:
    """Expand the record struct into one text column per field."""
    return parsed.select(f"{RECORD}.*")


def record_text(field: str) -> Column:
    """The text of one field of the parsed record."""
    return F.col(RECORD).getField(field)


def type_fields(records: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Convert the text fields to ints, doubles and UTC timestamps in one projection.

    Conversions follow :mod:`farebox.functions.conversions`: bad text becomes
    NULL and the row is kept.
    """
    converted = {f: typed(f, F.col(f)) for f in fields if f in records.columns}
    return records.withColumns(converted)


def with_duration(trips: DataFrame) -> DataFrame:
    """Append ``duration_mins``, the recorded ride time in whole minutes."""
    return trips.withColumn(
        "duration_mins", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


def record_schema(columns=None) -> T.StructType:
    """The message schema narrowed to what ``columns`` of typed trips need.

    ``duration_mins`` needs both recorded times. ``None`` means every field.
    """
    if columns is None:
        return RECORD_SCHEMA
    wanted = set(columns)
    if "duration_mins" in wanted:
        wanted |= {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
    return T.StructType([f for f in RECORD_SCHEMA.fields if f.name in wanted])


def typed_trips(messages: DataFrame, columns=None) -> DataFrame:
    """Typed trips from message envelopes: decode, parse, flatten, type, add the duration.

    With ``columns``, only those typed-trip columns are returned and only the
    message fields they need are parsed; JSON parsing dominates the cost of
    every job, so narrow jobs ask for narrow trips.
    """
    record = F.from_json(utf8_text("value"), record_schema(columns))
    # Expanded by inline, a filter on a field stays above the parsing; on a
    # plain projection Spark would push it below and parse every payload twice.
    records = messages.select(F.inline(F.array(record)))
    trips = type_fields(records)
    if columns is None or "duration_mins" in columns:
        trips = with_duration(trips)
    if columns is not None:
        trips = trips.select(*columns)
    return trips


def typed_messages(messages: DataFrame, columns=None) -> DataFrame:
    """Every message with its ``partition`` and ``offset`` and the typed fields, all 20 or those in ``columns``."""
    record = F.from_json(utf8_text("value"), record_schema(columns))
    return type_fields(messages.select("partition", "offset", F.inline(F.array(record))))


def rides(messages: DataFrame, columns) -> DataFrame:
    """The fields in ``columns`` of every message, a message delivered more than once counting once."""
    return typed_messages(messages, columns).dropDuplicates(["partition", "offset"]).select(*columns)


def typed_trips_with_text(messages: DataFrame) -> DataFrame:
    """The parsed record next to its typed fields, for checking how conversion went.

    Columns: ``payload`` (the decoded text), ``taxiTripRecord`` (the text
    struct) and the 20 typed fields.
    """
    decoded = decode_envelope(messages)
    parsed = decoded.select(
        F.col("value").alias("payload"), F.from_json("value", RECORD_SCHEMA).alias(RECORD)
    )
    return parsed.select(
        "payload", RECORD, *[typed(f, record_text(f)).alias(f) for f in RECORD_FIELDS]
    )


def raw_codes(trips: DataFrame) -> DataFrame:
    """The raw vendor, rate and payment codes beside the recorded drop-off and pickup times."""
    return trips.select(
        "VendorID", "RatecodeID", "payment_type", "tpep_dropoff_datetime", "tpep_pickup_datetime"
    )


def event_times(trips: DataFrame) -> DataFrame:
    """The simulated pickup and drop-off times beside the recorded ride duration."""
    return trips.select("simulated_pickup_timestamp", "simulated_dropoff_datetime", "duration_mins")


def cleaned(enriched: DataFrame) -> DataFrame:
    """Labelled trips in cleaned form: names, payment code, recorded times and duration."""
    return enriched.select(
        "vendor_name",
        "rate_type",
        "payment_type",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "duration_mins",
    )
