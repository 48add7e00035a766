"""Labelling trips from static lookup tables.

Every lookup is a left equi-join, so a trip whose code is NULL or unknown
keeps its row with a NULL label. The code dictionaries are tiny literals and
are always broadcast. The zone table is broadcast only after its row count is
checked; a larger table is joined with a salted shuffle join instead, so a hot
pickup zone cannot pile its rows onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.sources.dictionaries import dictionary

# A lookup table with at most this many rows is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000

# Salt buckets for the shuffle join used when a lookup table is too big to broadcast.
JOIN_SALT_BUCKETS = 32


def lookup(
    df: DataFrame,
    key: str,
    dim: DataFrame,
    dim_key: str,
    keep_key: bool = False,
    broadcast: bool = True,
) -> DataFrame:
    """Left-join ``dim`` on ``df[key] == dim[dim_key]`` and drop the dimension key.

    ``df[key]`` is dropped too unless ``keep_key``. With ``broadcast`` the
    dimension is hinted for a broadcast hash join; callers pass ``False`` only
    for a table of unchecked size.
    """
    right = F.broadcast(dim) if broadcast else dim
    joined = df.join(right, df[key] == right[dim_key], "left").drop(right[dim_key])
    return joined if keep_key else joined.drop(df[key])


def with_vendor(trips: DataFrame) -> DataFrame:
    """Replace ``VendorID`` by ``vendor_name``."""
    return lookup(trips, "VendorID", dictionary(trips.sparkSession, "vendor"), "vendor_id")


def with_rate(trips: DataFrame) -> DataFrame:
    """Replace ``RatecodeID`` by ``rate_type``."""
    return lookup(trips, "RatecodeID", dictionary(trips.sparkSession, "rate"), "rate_code_id")


def with_payment(trips: DataFrame) -> DataFrame:
    """Keep ``payment_type`` and add its label ``payment``."""
    return lookup(
        trips, "payment_type", dictionary(trips.sparkSession, "payment"), "payment_id", keep_key=True
    )


def enrich(trips: DataFrame) -> DataFrame:
    """Label vendor, rate and payment codes; the row count never changes."""
    return trips.transform(with_vendor).transform(with_rate).transform(with_payment)


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a static lookup table is small enough to broadcast, by counting it."""
    return dim.limit(max_rows + 1).count() <= max_rows


def _salted_left_join(df: DataFrame, dim: DataFrame, on: Column, salt_of_row: Column, buckets: int):
    """Left join with the dimension replicated over ``buckets`` salt values.

    Each fact row picks one bucket from a hash of its own values, so rows of a
    single hot key spread over ``buckets`` tasks instead of one.
    """
    wide_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    salted = df.withColumn("_salt", F.pmod(salt_of_row, F.lit(buckets)).cast("int"))
    cond = on & (salted["_salt"] == wide_dim["_salt"])
    return salted.join(wide_dim, cond, "left").drop(salted["_salt"]).drop(wide_dim["_salt"])


def with_zone_names(
    trips: DataFrame,
    zones: DataFrame,
    id_col: str,
    prefix: str,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Append ``{prefix}_borough`` and ``{prefix}_zone`` for the location in ``id_col``.

    ``zones`` has one row per ``location_id``. Names are copied as stored; a
    NULL or unmatched id gives NULL names and keeps its row.
    """
    dim = zones.select(
        F.col("location_id").alias(f"_{prefix}_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )
    if fits_broadcast(dim, max_broadcast_rows):
        return lookup(trips, id_col, dim, f"_{prefix}_id", keep_key=True)
    row_hash = F.xxhash64(*[F.col(c) for c in trips.columns])
    joined = _salted_left_join(
        trips, dim, trips[id_col] == dim[f"_{prefix}_id"], row_hash, JOIN_SALT_BUCKETS
    )
    return joined.drop(f"_{prefix}_id")


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and drop-off borough and zone names for labelled trips."""
    return with_zone_names(
        with_zone_names(trips, zones, "PULocationID", "pickup"), zones, "DOLocationID", "dropoff"
    )
