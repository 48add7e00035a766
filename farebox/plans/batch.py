"""Batch jobs over the trip message table.

Each job takes a session and a tables folder, reads ``trip_messages`` (topic
``taxi-trips``) and, where needed, ``taxi_zones``, and returns a lazy
DataFrame. Only the columns a job uses are parsed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import distributions as D
from farebox.operators import demand, occupancy, sharing
from farebox.operators.delivery import arrival_lateness, redeliveries
from farebox.operators.lookups import enrich, with_payment, with_rate, with_vendor, with_zone_names, with_zones
from farebox.operators.records import rides, typed_trips, typed_trips_with_text
from farebox.operators.validity import field_validity
from farebox.operators.windows import window_counts
from farebox.schemas import EVENT_TIME
from farebox.session import prepare, run_dir, table_path
from farebox.sources.topic import DEFAULT_TOPIC, read_envelopes


def messages(spark: SparkSession, tables_dir: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """The message envelopes of one topic (every topic for ``None``)."""
    return read_envelopes(spark, table_path(tables_dir, "trip_messages"), topic=topic)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxi zone dimension."""
    return spark.read.parquet(table_path(tables_dir, "taxi_zones"))


def parse_trip_messages(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Typed trips: every message parsed, its fields converted, its ride duration derived.

    ``columns`` narrows the result, and the parse, to what a job needs.
    """
    prepare(spark)
    return typed_trips(messages(spark, tables_dir), columns)


def enrich_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with vendor, rate and payment labels; one row per message."""
    return enrich(parse_trip_messages(spark, tables_dir))


def trip_zone_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled trips with pickup and drop-off borough and zone names."""
    return with_zones(enrich_trip_messages(spark, tables_dir), zones(spark, tables_dir))


def rides_by_passenger_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per passenger count, ordered with the NULL group first."""
    return D.rides_by_passenger_count(parse_trip_messages(spark, tables_dir, ["passenger_count"]))


def distance_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per one-mile bin of trip distance."""
    return D.histogram(parse_trip_messages(spark, tables_dir, ["trip_distance"]), "trip_distance", 1.0)


def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per five-minute bin of ride duration."""
    return D.histogram(parse_trip_messages(spark, tables_dir, ["duration_mins"]), "duration_mins", 5.0)


def amount_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per five-dollar bin of the total amount charged."""
    return D.histogram(parse_trip_messages(spark, tables_dir, ["total_amount"]), "total_amount", 5.0)


# The share jobs join only the dictionary they report on: every lookup keeps
# each row exactly once, so the other labels cannot change the counts, and
# Spark does not remove an unused outer join by itself.


def payment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and their percentage per payment label."""
    trips = parse_trip_messages(spark, tables_dir, ["payment_type"])
    return D.share(with_payment(trips), "payment")


def vendor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and their percentage per vendor name."""
    return D.share(with_vendor(parse_trip_messages(spark, tables_dir, ["VendorID"])), "vendor_name")


def rate_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and their percentage per rate type."""
    return D.share(with_rate(parse_trip_messages(spark, tables_dir, ["RatecodeID"])), "rate_type")


def distribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness, share below a threshold and busiest bin of distance, duration and amount."""
    return D.summarize(parse_trip_messages(spark, tables_dir, [m for m, _, _ in D.MEASURES]))


def approx_trip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated percentiles of distance, duration and amount, within 1% of n in rank."""
    return D.approx_quantiles(parse_trip_messages(spark, tables_dir, [m for m, _, _ in D.MEASURES]))


def rides_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per pickup zone id with the zone's borough and name.

    Counting happens before the zone names are joined, so the join sees one
    row per id however skewed the pickups are.
    """
    counts = D.counts_by(parse_trip_messages(spark, tables_dir, ["PULocationID"]), "PULocationID")
    named = with_zones_pickup_only(counts, zones(spark, tables_dir))
    return named.select("PULocationID", "borough", "zone", "rides_count")


def with_zones_pickup_only(counts: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Borough and zone names for the ``PULocationID`` of each row."""
    named = with_zone_names(counts, zone_table, "PULocationID", "pickup")
    return named.withColumnRenamed("pickup_borough", "borough").withColumnRenamed("pickup_zone", "zone")


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per passenger count in 30-minute windows sliding every 10 minutes."""
    return window_counts(parse_trip_messages(spark, tables_dir, ["passenger_count", EVENT_TIME]))


def tumbling_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per passenger count in fixed 30-minute windows."""
    return window_counts(parse_trip_messages(spark, tables_dir, ["passenger_count", EVENT_TIME]), slide=None)


def windowed_rides_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per pickup zone in 30-minute windows sliding every 10 minutes."""
    trips = parse_trip_messages(spark, tables_dir, ["PULocationID", EVENT_TIME])
    return window_counts(trips, keys=("PULocationID",))


def trip_field_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field: messages that carried text for it, and how many of those failed to convert."""
    prepare(spark)
    return field_validity(typed_trips_with_text(messages(spark, tables_dir)))


def arrival_lateness_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of topic taxi-trips per minute of lateness (broker time minus event time)."""
    prepare(spark)
    return arrival_lateness(messages(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, all topics: messages, distinct offsets and redelivered copies."""
    prepare(spark)
    return redeliveries(messages(spark, tables_dir, topic=None))


def hourly_rides_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per pickup borough and hour of event time.

    Rides are counted per pickup zone and hour first, so a hot zone costs one
    row per task; zone names are joined to those counts and summed per
    borough. Unknown or NULL zones count under a NULL borough.
    """
    trips = parse_trip_messages(spark, tables_dir, ["PULocationID", EVENT_TIME])
    per_zone = window_counts(trips, keys=("PULocationID",), size="1 hour", slide=None)
    named = with_zones_pickup_only(per_zone, zones(spark, tables_dir))
    return named.groupBy("borough", "window_start", "window_end").agg(
        F.sum("count").cast("bigint").alias("rides_count")
    )


def fare_component_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per cent of difference between the total charged and the sum of its components."""
    trips = parse_trip_messages(spark, tables_dir, ["total_amount", *D.FARE_COMPONENTS])
    return D.fare_component_gaps(trips)


def rides_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides under way per pickup borough, one row for each moment at which their number changes."""
    columns = ["PULocationID", "simulated_pickup_timestamp", "simulated_dropoff_datetime"]
    return occupancy.rides_under_way(parse_trip_messages(spark, tables_dir, columns), zones(spark, tables_dir))


def shareable_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, its rides and how many taxis they could save by sharing."""
    prepare(spark)
    started = rides(messages(spark, tables_dir), ["PULocationID", "DOLocationID", EVENT_TIME])
    return sharing.shareable_rides(started, zones(spark, tables_dir))


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per pickup zone, date and hour beside the forecast made from earlier dates.

    The hourly counts are stored in the session's shared folder first.
    """
    prepare(spark)
    counts = f"{run_dir(spark, 'forecast_zone_demand')}/hourly_starts"
    demand.hourly_starts(rides(messages(spark, tables_dir), ["PULocationID", EVENT_TIME])).write.parquet(counts)
    return demand.forecast_demand(spark.read.parquet(counts))
