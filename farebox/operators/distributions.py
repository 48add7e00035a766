"""Ride counts, histograms, shares, summaries and quantiles of trips.

All aggregations are partial-then-final: each task combines its own rows
before the shuffle, so a hot key (one passenger, one busy pickup zone) costs a
single row per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Doubles at or beyond 2^52 in magnitude are already whole numbers.
_WHOLE_DOUBLE = float(2**52)

# The measures the distribution reports cover: (column, bin width, threshold).
MEASURES = (
    ("trip_distance", 1.0, 3.0),
    ("duration_mins", 5.0, 20.0),
    ("total_amount", 5.0, None),
)

# Percentiles estimated per measure.
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)

# Largest allowed rank error of an estimated percentile, as a fraction of n.
QUANTILE_RANK_ERROR = 0.01


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column | str) -> Column:
    """True for a value that is not NULL, NaN or infinite."""
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: Column | str) -> Column:
    """The value when it is finite, else NULL."""
    return F.when(is_finite(x), _col(x))


def bin_start(x: Column | str, width: float | Column) -> Column:
    """Start ``width * k`` of the half-open bin ``[width*k, width*(k+1))`` holding ``x``.

    NULL for NULL, NaN and infinite values. Exact for magnitudes beyond the
    range of ``bigint``, where ``floor`` alone would overflow.
    """
    w = width if isinstance(width, Column) else F.lit(float(width))
    q = _col(x) / w
    k = F.when(F.abs(q) < F.lit(_WHOLE_DOUBLE), F.floor(q).cast("double")).otherwise(q)
    return F.when(is_finite(x), k * w)


def rides_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Rides per passenger count, NULL a group of its own, ordered with NULL first."""
    counts = trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("rides_count"))
    return order_counts(counts, "passenger_count")


def order_counts(counts: DataFrame, key: str) -> DataFrame:
    """Sort a count table by its key, ascending with NULL first."""
    return counts.orderBy(F.col(key).asc_nulls_first())


def histogram(trips: DataFrame, col: str, width: float) -> DataFrame:
    """Rides per half-open bin of ``col``; NULL and non-finite values share a NULL bin.

    Empty bins are absent, and the counts add up to the row count.
    """
    return trips.groupBy(bin_start(col, width).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("rides_count")
    )


def counts_by(trips: DataFrame, key: str) -> DataFrame:
    """Rides per value of ``key``, NULL included, without percentages."""
    return trips.groupBy(key).agg(F.count(F.lit(1)).alias("rides_count"))


def with_percentages(counts: DataFrame) -> DataFrame:
    """Add ``pct``, each group's share of all counted rides, in percent.

    Meant for a table of few rows, such as the output of :func:`counts_by`:
    the total is taken over the whole table.
    """
    total = F.sum("rides_count").over(Window.partitionBy())
    return counts.withColumn("pct", F.lit(100.0) * F.col("rides_count") / total)


def share(trips: DataFrame, key: str) -> DataFrame:
    """Rides and their percentage per value of ``key``; NULL labels form one group."""
    return with_percentages(counts_by(trips, key))


def _measure_rows(trips: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per trip and measure: (measure, x, width, threshold), x NULL when not finite."""
    items = [
        F.struct(
            F.lit(name).alias("measure"),
            finite_or_null(name).alias("x"),
            F.lit(float(width)).alias("width"),
            F.lit(None if threshold is None else float(threshold)).cast("double").alias("threshold"),
        )
        for name, width, threshold in measures
    ]
    return trips.select(F.explode(F.array(*items)).alias("m")).select("m.*")


def _measure_table(spark, measures=MEASURES) -> DataFrame:
    rows = ", ".join(
        f"('{name}', CAST({'NULL' if t is None else t} AS DOUBLE))" for name, _, t in measures
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(measure, threshold)")


def summarize(trips: DataFrame, measures=MEASURES) -> DataFrame:
    """Skewness, share below a threshold and busiest bin of each measure, in one scan.

    Only finite, non-NULL values count. ``skewness`` is the population form and
    NULL when there are no values or no spread; ``share_below`` is NULL without
    a threshold; ``busiest_bin_start`` takes the smallest start on a tie. One
    grouping-sets aggregation yields both the per-measure moments and the
    per-bin counts, so the input is read once.
    """
    rows = _measure_rows(trips, measures).withColumn("bin", bin_start("x", F.col("width")))
    grouped = rows.groupingSets([["measure"], ["measure", "bin"]], "measure", "bin").agg(
        F.grouping("bin").alias("per_measure"),
        F.count("x").alias("n"),
        F.skewness("x").alias("skew"),
        F.var_pop("x").alias("m2"),
        F.count_if(F.col("x") < F.col("threshold")).alias("below"),
    )
    whole = F.col("per_measure") == 1
    in_bin = (F.col("per_measure") == 0) & F.col("bin").isNotNull()
    per_measure = grouped.groupBy("measure").agg(
        F.max(F.when(whole, F.col("n"))).alias("n"),
        F.max(F.when(whole & (F.col("m2") > 0), F.col("skew"))).alias("skewness"),
        F.max(F.when(whole, F.col("below"))).alias("below"),
        F.max_by(F.col("bin"), F.when(in_bin, F.struct(F.col("n"), -F.col("bin")))).alias(
            "busiest_bin_start"
        ),
    )
    measures_df = _measure_table(trips.sparkSession, measures)
    joined = measures_df.join(F.broadcast(per_measure), "measure", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "measure",
        n.alias("n"),
        F.when(n > 0, F.col("skewness")).alias("skewness"),
        "threshold",
        F.when((n > 0) & F.col("threshold").isNotNull(), F.col("below") / n).alias("share_below"),
        F.when(n > 0, F.col("busiest_bin_start")).alias("busiest_bin_start"),
    )


# Groups in which the tasks' sketches are merged before the last merge.
SKETCH_GROUPS = 256


def approx_quantiles(
    trips: DataFrame,
    measures=tuple(m for m, _, _ in MEASURES),
    quantiles=QUANTILES,
    rank_error: float = QUANTILE_RANK_ERROR,
) -> DataFrame:
    """Estimated percentiles of each measure, each an actual value within ``rank_error * n`` ranks.

    Each task builds small sketches; these are merged in ``SKETCH_GROUPS``
    groups of tasks first and then across groups, so no task merges one sketch
    per input split. A sketch's size is set so that its rank error is a
    fraction of ``rank_error``.
    """
    size = min(65535, max(200, int(4.0 / rank_error)))
    by_group = trips.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("tasks")).agg(
        *[F.count(finite_or_null(m)).alias(f"n_{m}") for m in measures],
        *[F.kll_sketch_agg_double(finite_or_null(m), size).alias(f"s_{m}") for m in measures],
    )
    merged = by_group.agg(
        *[F.coalesce(F.sum(f"n_{m}"), F.lit(0)).alias(f"n_{m}") for m in measures],
        *[F.kll_merge_agg_double(F.when(F.col(f"n_{m}") > 0, F.col(f"s_{m}")), size).alias(f"s_{m}") for m in measures],
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    one = merged.select(
        *[f"n_{m}" for m in measures],
        *[
            F.when(F.col(f"n_{m}") > 0, F.kll_sketch_get_quantile_double(f"s_{m}", qs)).alias(f"v_{m}")
            for m in measures
        ],
    )
    items = []
    for m in measures:
        for i, q in enumerate(quantiles):
            items.append(
                F.struct(
                    F.lit(m).alias("measure"),
                    F.lit(float(q)).alias("q"),
                    F.col(f"n_{m}").alias("n"),
                    F.col(f"v_{m}").getItem(i).alias("value"),
                )
            )
    return one.select(F.explode(F.array(*items)).alias("r")).select("r.*")


# The charges that make up total_amount in the trip record.
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def fare_component_gaps(trips: DataFrame) -> DataFrame:
    """Rides per gap, in whole cents, between ``total_amount`` and the sum of its components.

    ``gap_cents`` is ``round(100 * total) - sum(round(100 * component))``, with
    missing components counted as zero; it is NULL when the total or any
    component is not finite or too large for whole cents, or the total is missing. A gap of 0 is a
    consistent charge; a steady gap such as 175 points at a fee the record
    does not carry.
    """
    def cents(c: str) -> Column:
        return F.round(F.col(c) * F.lit(100.0)).try_cast("bigint")

    parts = [F.when(F.col(c).isNotNull(), cents(c)).otherwise(0) for c in FARE_COMPONENTS]
    total = parts[0]
    for p in parts[1:]:
        total = F.try_add(total, p)
    finite = is_finite("total_amount")
    for c in FARE_COMPONENTS:
        finite = finite & (F.col(c).isNull() | is_finite(c))
    gap = F.when(finite, F.try_subtract(cents("total_amount"), total))
    return trips.groupBy(gap.alias("gap_cents")).agg(F.count(F.lit(1)).alias("rides_count"))
