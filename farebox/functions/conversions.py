"""Text-to-type conversions that never fail on bad input.

Message and CSV values are free text. Each conversion accepts exactly one
spelling of its type and yields NULL for anything else, so a dirty cell nulls
one value instead of failing the job, whatever ``spark.sql.ansi.enabled`` says.
All of them are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schemas import DOUBLE_FIELDS, INT_FIELDS, TIMESTAMP_FIELDS

# An integer field: optional sign, digits, optionally a dot and more digits.
# Group 1 is the integer part that becomes the value. (``\z`` is the very end;
# ``$`` would also accept a line break there.)
INT_TEXT = r"^([+-]?[0-9]+)(?:[.][0-9]*)?\z"

# A double field: decimal or exponent notation, or NaN or Infinity.
DOUBLE_TEXT = r"^(?:[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"

# The one accepted timestamp layout; values are wall-clock times in UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Integer part of trimmed integer or decimal text; NULL outside 32 bits or for other text."""
    digits = F.regexp_extract(F.trim(_col(c)), INT_TEXT, 1)
    return digits.try_cast("int")


def to_double(c: Column | str) -> Column:
    """Trimmed decimal, exponent, NaN or Infinity text as a double; NULL for other text."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real UTC time; NULL for any other text.

    The offset is appended and parsed explicitly, so the result does not depend
    on the session time zone. The parser also takes signed years, which have
    another character than the dash in fifth place.
    """
    plain = F.when(F.substring(_col(c), 5, 1) == "-", F.concat(_col(c), F.lit(" +0000")))
    return F.try_to_timestamp(plain, F.lit(TIMESTAMP_FORMAT + " Z"))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``; negative when ``end`` comes first."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded half away from zero, as a double.

    The round trip through ``bigint`` turns a negative zero into zero.
    """
    return F.round(duration_seconds(start, end) / F.lit(60.0)).cast("bigint").cast("double")


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def typed(name: str, text: Column) -> Column:
    """Convert one record field's text to its column type."""
    if name in INT_FIELDS:
        return to_int(text)
    if name in DOUBLE_FIELDS:
        return to_double(text)
    if name in TIMESTAMP_FIELDS:
        return parse_utc_timestamp(text)
    return text
