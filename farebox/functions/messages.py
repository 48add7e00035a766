"""Building trip messages: event-time stamps and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How the producer writes its two event times: UTC, whole seconds.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The simulated ride lasts between these many whole minutes, inclusive.
MIN_RIDE_MINUTES = 15
MAX_RIDE_MINUTES = 60


def ride_minutes(*seed_cols: Column | str) -> Column:
    """A whole number of minutes in [15, 60], drawn from a hash of the given columns.

    A hash instead of a random draw keeps a retried task's output identical to
    the first attempt's, so a lost executor never changes published messages.
    """
    span = MAX_RIDE_MINUTES - MIN_RIDE_MINUTES + 1
    return F.lit(MIN_RIDE_MINUTES) + F.pmod(F.xxhash64(*seed_cols), F.lit(span)).cast("int")


def simulated_times(at: Column, minutes: Column) -> tuple[Column, Column]:
    """The simulated pickup time ``at`` and the drop-off ``minutes`` later, as UTC text.

    ``at`` is truncated to whole seconds. Text is formatted from the UTC wall
    time, independent of the session time zone.
    """
    pickup = F.date_trunc("second", at)
    dropoff = F.timestamp_add("MINUTE", minutes, pickup)

    def utc_text(ts: Column) -> Column:
        wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
        return F.date_format(wall, EVENT_TIME_FORMAT)

    return utc_text(pickup), utc_text(dropoff)


def encode_record(members: Column) -> Column:
    """UTF-8 JSON bytes of a map or struct column, one member per entry."""
    return F.encode(F.to_json(members), "UTF-8")
