"""The jobs that follow a live topic side by side, each with its own checkpoint."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.distributions import counts_by, order_counts
from farebox.operators.lookups import enrich
from farebox.operators.records import typed_trips
from farebox.plans.streams import MessageSource, TopicSource
from farebox.session import prepare
from farebox.streaming.sinks import append_to_table, current, materialize

EVERY_SECOND = {"processingTime": "1 second"}


@dataclass(frozen=True)
class LiveTrips:
    """Where the live jobs keep their results and checkpoints, and the names of their two tables."""

    path: str
    checkpoints: str
    archive: str
    trips: str


def start_live_jobs(
    spark: SparkSession, source: MessageSource | TopicSource, live: LiveTrips, trigger: dict = EVERY_SECOND
) -> list[StreamingQuery]:
    """Start archiving the topic's messages, storing its labelled trips and counting rides per passenger count.

    Returns the three queries, which run until they are stopped. Started again
    with the same ``live``, each goes on from where it stopped, whatever the
    others have done meanwhile.
    """
    prepare(spark)
    place = lambda job: (f"{live.path}/{job}", f"{live.checkpoints}/{job}")
    trips = enrich(typed_trips(source.read(spark)))
    counts = counts_by(typed_trips(source.read(spark), ["passenger_count"]), "passenger_count")
    return [
        append_to_table(source.read(spark), live.archive, *place("archive"), trigger=trigger),
        append_to_table(trips, live.trips, *place("trips"), trigger=trigger),
        materialize(counts, *place("ride_counts"), mode="complete", trigger=trigger),
    ]


def archived_messages(spark: SparkSession, live: LiveTrips) -> DataFrame:
    """The messages archived so far, with their full envelope."""
    return spark.read.parquet(f"{live.path}/archive")


def stored_trips(spark: SparkSession, live: LiveTrips) -> DataFrame:
    """The labelled trips stored so far."""
    return spark.read.parquet(f"{live.path}/trips")


def ride_counts(spark: SparkSession, live: LiveTrips) -> DataFrame:
    """Rides per passenger count over all messages counted so far, NULL first."""
    return order_counts(current(spark, f"{live.path}/ride_counts"), "passenger_count")
