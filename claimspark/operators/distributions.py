"""Exact summary statistics, quartiles, histograms and density curves for numeric columns.

All are derived from `numeric_value_counts`, which counts each distinct value in a single scan.
A series is one column within one group, keyed by every column of the value counts except ``value``
and ``weight``. No step collects an entire series into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions.values import log_amount, coalesce_zero
from claimspark.operators.columns import columns_of_kind, melt
from claimspark.operators.joins import broadcast_if_small, join_lookup
from claimspark.operators.ordering import with_running_total
from claimspark.sources.workspace import checkpoint

TRANSFORMS = ("raw", "log1p")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
EDGE_TOLERANCE = 1e-9
NEGLIGIBLE_DENSITY = 1e-12

# Distance, in bandwidths, at which a Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39


def melt_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), logged: bool = False
) -> DataFrame:
    """Unpivot ``columns`` into non-null doubles, converting dates to days since 1970-01-01.

    If ``logged`` is set, emit each value once per ``transform``: raw, and log1p where defined.
    Rows with a null grouping key in ``by`` are dropped.
    """
    date_cols = [name for name in columns_of_kind(df, "date") if name in columns]
    numeric_df = df.withColumns({name: F.unix_date(name) for name in date_cols})
    long_df = melt(numeric_df, columns, by, "double")
    if logged:
        raw, log1p = map(F.lit, TRANSFORMS)
        stack_expr = F.stack(F.lit(2), raw, "value", log1p, log_amount("value"))
        long_df = long_df.select(
            *by, "column_name", stack_expr.alias("transform", "value")
        )
    return long_df.dropna()


def numeric_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), logged: bool = False
) -> DataFrame:
    """Count each distinct ``value`` from `melt_numeric` as ``weight`` and checkpoint the result."""
    long_df = melt_numeric(df, columns, by, logged)
    return checkpoint(
        long_df.groupBy(long_df.columns).agg(F.count("*").alias("weight"))
    )


def series_keys(counts_df: DataFrame) -> list[str]:
    """Return the key columns that identify a series."""
    return [name for name in counts_df.columns if name not in ("value", "weight")]


def summarize_series(counts_df: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, ``min`` and ``max`` for each series."""
    n = F.sum("weight")
    low = F.min("value")
    high = F.max("value")
    mean = F.when(low == high, low).otherwise(
        F.sum(F.col("value") * F.col("weight")) / n
    )
    agg_exprs = (n.alias("n"), mean.alias("mean"), low.alias("min"), high.alias("max"))
    return counts_df.groupBy(series_keys(counts_df)).agg(*agg_exprs)


def moments(counts_df: DataFrame) -> DataFrame:
    """Extend `summarize_series` with the sample ``stddev``, which is null when ``n`` is 1."""
    keys = series_keys(counts_df)
    sum_squares = F.sum(F.col("weight") * F.pow(F.col("value") - F.col("mean"), 2))
    stddev = F.sqrt(F.try_divide(sum_squares, F.col("n") - 1))
    joined_df = join_lookup(counts_df, summarize_series(counts_df), keys)
    return joined_df.groupBy(*keys, "n", "mean", "min", "max").agg(
        stddev.alias("stddev")
    )


def quartiles(counts_df: DataFrame) -> DataFrame:
    """Compute exact ``q1``, ``median`` and ``q3``, interpolating at 0-based index p * (n - 1)."""
    keys = series_keys(counts_df)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running_total") > index, F.col("value")))

    def quantile(p: float) -> Column:
        position = p * (F.col("group_total") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    ranked_df = with_running_total(counts_df, "weight", ["value"], keys)
    return ranked_df.groupBy(keys).agg(
        *(quantile(p).alias(name) for name, p in QUARTILES.items())
    )


def describe(counts_df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, quartiles and max of each series."""
    keys = series_keys(counts_df)
    summary = moments(counts_df).join(quartiles(counts_df), keys)
    return summary.select(*keys, "n", "mean", "stddev", "min", *QUARTILES, "max")


def box_stats(counts_df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute box plot quartiles, whiskers and the number of ``outliers`` for each series.

    An outlier lies strictly more than ``iqr_multiplier`` interquartile ranges outside the
    quartiles. The whiskers end at the most extreme non-outlier values.
    """
    keys = series_keys(counts_df)
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    grouped = join_lookup(counts_df, quartiles(counts_df), keys).groupBy(
        *keys, *QUARTILES
    )
    stats_df = grouped.agg(
        F.sum("weight").alias("n"),
        F.min(F.when(is_inlier, value)).alias("whisker_low"),
        F.max(F.when(is_inlier, value)).alias("whisker_high"),
        coalesce_zero(F.sum(F.when(~is_inlier, F.col("weight")))).alias("outliers"),
    )
    return stats_df.select(
        *keys, "n", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def histogram(
    counts_df: DataFrame,
    bins: int | Column = 10,
    edge_tolerance: float = EDGE_TOLERANCE,
) -> DataFrame:
    """Compute an equal-width histogram over each series' range, including empty bins.

    The last bin includes its upper edge. ``bins`` may be an expression over the series keys.
    ``edge_tolerance`` assigns values just below an edge due to rounding error to the next bin.
    A constant series uses a range of width 1.
    """
    keys = series_keys(counts_df)
    padding = F.when(F.col("min") == F.col("max"), 0.5).otherwise(0.0)
    ranges = summarize_series(counts_df).select(
        *keys,
        F.lit(bins).alias("bins"),
        (F.col("min") - padding).alias("low"),
        (F.col("max") - F.col("min") + 2 * padding).alias("span"),
    )
    ranges = broadcast_if_small(ranges)
    num_bins, low, span, bin_index = map(F.col, ("bins", "low", "span", "bin"))
    raw_index = F.floor(num_bins * (F.col("value") - low) / span + edge_tolerance)
    bin_counts = (
        counts_df.join(ranges, keys)
        .groupBy(*keys, F.least(raw_index, num_bins - 1).cast("int").alias("bin"))
        .agg(F.sum("weight").alias("frequency"))
    )
    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), num_bins - 1)))
    return all_bins.join(bin_counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (low + span * bin_index / num_bins).alias("bin_low"),
        (low + span * (bin_index + 1) / num_bins).alias("bin_high"),
        coalesce_zero(F.col("frequency")).alias("frequency"),
    )


def density(
    counts_df: DataFrame, num_points: int = 200, margin: float = 0.0
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` of each series at evenly spaced points ``x``.

    The bandwidth follows Scott's rule, s * n^(-1/5), and the grid extends ``margin`` bandwidths
    beyond the data. ``n`` and the grid's ``span`` are returned so that a curve can be scaled to a
    histogram. Series with fewer than two distinct values are omitted.
    """
    keys = series_keys(counts_df)
    bandwidth = F.col("stddev") * F.pow("n", -0.2)
    non_constant_df = moments(counts_df).where(
        (F.col("min") < F.col("max")) & (bandwidth > 0)
    )
    grids = non_constant_df.select(
        *keys,
        "n",
        bandwidth.alias("h"),
        (F.col("min") - margin * bandwidth).alias("start"),
        (F.col("max") - F.col("min") + 2 * margin * bandwidth).alias("span"),
    )
    grids = broadcast_if_small(grids)
    value = F.col("value")
    h = F.col("h")
    start = F.col("start")
    step = F.col("span") / (num_points - 1)
    x = start + F.col("point") * step

    first_point = F.greatest(
        F.floor((value - _KERNEL_CUTOFF * h - start) / step), F.lit(0)
    )
    last_point = F.least(
        F.ceil((value + _KERNEL_CUTOFF * h - start) / step), F.lit(num_points - 1)
    )
    kernel_sums = (
        counts_df.join(grids, keys)
        .withColumn(
            "point",
            F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy(*keys, "point")
        .agg(
            F.sum(F.col("weight") * F.exp(-0.5 * F.pow((x - value) / h, 2))).alias(
                "mass"
            )
        )
    )
    estimate = F.col("mass") / (F.col("n") * h * math.sqrt(2 * math.pi))
    all_points = grids.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    return all_points.join(kernel_sums, [*keys, "point"], "left").select(
        *keys,
        "point",
        x.alias("x"),
        F.when(estimate >= NEGLIGIBLE_DENSITY, estimate)
        .otherwise(0.0)
        .alias("density"),
        "n",
        "span",
    )


def skewness(long_df: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Compute population ``skewness`` per series from `melt_numeric`; null for constant series."""
    has_variance = F.min("value") < F.max("value")
    stats_df = long_df.groupBy(series_keys(long_df)).agg(
        F.count("*").alias("n"),
        F.when(has_variance, F.skewness("value")).alias("skewness"),
    )
    return stats_df.withColumn(
        "highly_skewed", coalesce_zero(F.abs("skewness")) > threshold
    )
