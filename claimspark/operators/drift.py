"""Per-column distribution drift between the two cohorts, without binning or sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.columns import melt
from claimspark.operators.joins import join_lookup
from claimspark.operators.ordering import with_running_total
from claimspark.schema import COHORTS


def value_counts_by_cohort(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows in each ``cohort`` per ``column_name`` and numeric ``value``, including nulls."""
    grouped = melt(rows, columns, ["cohort"], "double").groupBy("column_name", "value")
    return grouped.agg(
        *(F.count_if(F.col("cohort") == name).alias(name) for name in COHORTS)
    )


def compute_drift_distances(counts_df: DataFrame) -> DataFrame:
    """Compute two distances in [0, 1] between the cohorts' distributions of non-null values.

    ``cumulative`` is the Kolmogorov-Smirnov statistic. ``variation`` is the total variation
    distance, suited to unordered codes. Both are null if either cohort has no non-null values.
    """
    non_null_df = counts_df.dropna(subset="value")
    totals = non_null_df.groupBy("column_name").agg(
        *(F.sum(c).alias(f"all_{c}") for c in COHORTS)
    )
    pmf_a, pmf_b = (F.try_divide(name, f"all_{name}") for name in COHORTS)
    diffs_df = join_lookup(non_null_df, totals, ["column_name"]).withColumn(
        "gap", pmf_a - pmf_b
    )
    grouped = with_running_total(diffs_df, "gap", ["value"], ["column_name"]).groupBy(
        "column_name"
    )
    metrics = {
        "cumulative": F.max(F.abs("running_total")),
        "variation": F.sum(F.abs("gap")) / 2,
    }
    return grouped.agg(
        *(F.when(d > 1, 1.0).otherwise(d).alias(name) for name, d in metrics.items())
    )
