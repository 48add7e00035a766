"""Field names and schemas of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of a yellow-taxi trip record, in the standard header order.
TRIP_FIELDS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# The two event-time fields the producer adds to every message.
EVENT_TIME_FIELDS = ("simulated_pickup_timestamp", "simulated_dropoff_datetime")

# All 20 fields of a trip message, in message order.
RECORD_FIELDS = TRIP_FIELDS + EVENT_TIME_FIELDS

INT_FIELDS = (
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
)
DOUBLE_FIELDS = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
RECORDED_TIME_FIELDS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
TIMESTAMP_FIELDS = RECORDED_TIME_FIELDS + EVENT_TIME_FIELDS
TEXT_FIELDS = ("store_and_fwd_flag",)

# The fields that are converted to a type other than text.
TYPED_FIELDS = tuple(f for f in RECORD_FIELDS if f not in TEXT_FIELDS)

EVENT_TIME = "simulated_pickup_timestamp"

# Every message field arrives as nullable text and is typed afterwards.
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

# The record envelope of a message broker topic (Kafka's source schema).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# Raw landing-area CSV lines, one row per line of a file.
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def field_type(name: str) -> T.DataType:
    """The Spark type a record field has once typed."""
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    if name in TIMESTAMP_FIELDS:
        return T.TimestampType()
    return T.StringType()


# Typed trips: the 20 record fields, typed, then the derived ride duration.
TYPED_TRIP_COLUMNS = RECORD_FIELDS + ("duration_mins",)

# Labelled trips: vendor and rate codes replaced by names, payment label added.
ENRICHED_TRIP_COLUMNS = tuple(c for c in TYPED_TRIP_COLUMNS if c not in ("VendorID", "RatecodeID")) + (
    "vendor_name",
    "rate_type",
    "payment",
)
