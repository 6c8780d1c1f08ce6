"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw values.

Sketches are merged in two levels, first by input shard, so that no single task has to merge the
sketches of a million input splits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.functions.values import literal_array
from claimspark.operators.columns import melt
from claimspark.operators.distributions import QUARTILES, melt_numeric
from claimspark.operators.rows import expand_cohort_scopes

QUANTILE_ACCURACY = 10_000

_SKETCH_POINTS = 2000


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], precision_bits: int = 14
) -> DataFrame:
    """Return each column's exact ``non_null`` and ``distinct_estimate``, per cohort and combined.

    The estimate is exact up to 2^precision_bits values. Beyond that its standard error is
    2^(-precision_bits / 2), or 0.8% by default. Cohort sketches are merged, not rebuilt.
    """
    values = melt(df, columns, ["cohort"], "string").dropna()
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = _group_by_shard(values, ["cohort", "column_name"]).agg(
        F.count("*").alias("non_null"),
        F.theta_sketch_agg(F.xxhash64("value"), precision_bits).alias("sketch"),
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", precision_bits))
    per_scope = expand_cohort_scopes(sketches).groupBy("scope", "column_name")
    return per_scope.agg(
        F.sum("non_null").alias("non_null"), estimate.alias("distinct_estimate")
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact ``n``, ``min`` and ``max``, and quartiles within a rank error of 0.001."""
    keys = [*by, "column_name"]
    min_max_aggs = F.min("value").alias("min"), F.max("value").alias("max")
    points = _weighted_quantiles(
        melt_numeric(df, columns, by), "value", keys, *min_max_aggs
    )
    window = Window.partitionBy(*keys)
    cumulative_share = F.sum("rows").over(window.orderBy("point")) / F.sum("rows").over(
        window
    )
    candidates = {
        name: F.when(F.col("share") >= quantile, F.col("point"))
        for name, quantile in QUARTILES.items()
    }
    grouped = points.withColumn("share", cumulative_share).groupBy(*keys)
    return grouped.agg(
        F.expr(f"sum(rows) div {_SKETCH_POINTS}").alias("n"),
        F.min("min").alias("min"),
        *(F.min(point).alias(name) for name, point in candidates.items()),
        F.max("max").alias("max"),
    )


def estimate_frequent(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return a column's frequent values with a count ``estimate`` and the non-null ``total``.

    Includes every value whose share of the non-null rows is at least ``min_support``, and none
    below half that threshold. Tasks shuffle fixed-size sketches regardless of cardinality.
    """
    # A sketch with m counters is off by at most 3.5 / m of the total, here under min_support / 5.
    num_counters = math.ceil(20 / min_support)
    sketch = F.expr(f"approx_top_k(`{column}`, {num_counters}, {num_counters})").alias(
        "top"
    )
    shards = _group_by_shard(df.dropna(subset=column), []).agg(
        sketch, F.count("*").alias("rows")
    )
    with_total = shards.withColumn("total", F.sum("rows").over(Window.partitionBy()))
    per_value = with_total.select(
        F.inline("top").alias(column, "uses"), "total"
    ).groupBy(column)
    estimates = per_value.agg(
        F.sum("uses").alias("estimate"), F.max("total").alias("total")
    )
    return estimates.where(F.col("estimate") >= 0.75 * min_support * F.col("total"))


def estimate_roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return exact class counts and a ``roc_auc_estimate`` within 0.001, without sorting the input.

    A quantile sketch reduces each class to equally weighted points. Sketch error is in rank, not
    in value, so probabilities clustered near 0 or 1 do not reduce accuracy.
    """
    label = F.col("label")
    weight = F.col("rows") / _SKETCH_POINTS
    points = _weighted_quantiles(scored, "probability", [*by, "label"])
    negative_weight = F.sum((1 - label) * weight)
    cumulative_negatives = negative_weight.over(
        Window.partitionBy(*by).orderBy("point")
    )
    negatives_outranked = (
        cumulative_negatives
        - negative_weight.over(Window.partitionBy(*by, "point")) / 2
    )
    grouped = points.withColumn("beaten", negatives_outranked).groupBy(*by)
    totals = grouped.agg(
        F.expr(f"sum(rows * label) div {_SKETCH_POINTS}").alias("positives"),
        F.expr(f"sum(rows * (1 - label)) div {_SKETCH_POINTS}").alias("negatives"),
        F.sum(F.col("beaten") * label * weight).alias("ordered_pairs"),
    )
    auc = F.try_divide(
        "ordered_pairs", F.col("positives").cast("double") * F.col("negatives")
    )
    clipped_auc = F.when(auc > 1, 1.0).otherwise(auc)
    return totals.withColumn("roc_auc_estimate", clipped_auc).drop("ordered_pairs")


def _group_by_shard(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    shard = F.floor(
        F.spark_partition_id() / settings.SKETCHES_PER_MERGE.get(df.sparkSession)
    )
    return df.withColumn("_shard", shard).groupBy("_shard", *keys)


def _weighted_quantiles(
    df: DataFrame, value_col: str, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return evenly spaced quantiles (``point``) and the row count (``rows``) per shard and group."""
    midpoints = literal_array(
        (index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)
    )
    points = F.percentile_approx(value_col, midpoints, QUANTILE_ACCURACY).alias("point")
    sketches = _group_by_shard(df, keys).agg(
        F.count(value_col).alias("rows"), points, *extra_aggs
    )
    return sketches.withColumn("point", F.explode("point"))
