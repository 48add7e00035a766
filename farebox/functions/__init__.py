"""Column-level functions: text conversions, durations and message encoding."""

from farebox.functions.conversions import (
    duration_minutes,
    duration_seconds,
    parse_utc_timestamp,
    to_double,
    to_int,
    utf8_text,
)
from farebox.functions.messages import encode_record, simulated_times

__all__ = [
    "duration_minutes",
    "duration_seconds",
    "encode_record",
    "parse_utc_timestamp",
    "simulated_times",
    "to_double",
    "to_int",
    "utf8_text",
]
