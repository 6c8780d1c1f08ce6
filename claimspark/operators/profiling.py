"""Table profiles in long format: ``column_name``, ``statistic``, ``item`` and ``result``.

``item`` identifies the value or bin that a statistic refers to, and is an empty string otherwise.
Table-level statistics have an empty ``column_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.values import coalesce_zero
from claimspark.operators.columns import columns_of_kind
from claimspark.operators.completeness import distinct_by_scope, filled_counts
from claimspark.operators.distributions import (
    QUARTILES,
    box_stats,
    histogram,
    moments,
    numeric_value_counts,
)
from claimspark.operators.frequencies import top_values, value_counts
from claimspark.operators.rows import (
    fill_missing_combinations,
    expand_cohort_scopes,
    tag_rows,
    union_all,
)
from claimspark.schema import APPENDED, SCOPES

MOMENTS = ("mean", "stddev", "min", "max")


def stats_to_profile_rows(
    report: DataFrame, statistics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the ``statistics`` columns of a report into profile rows."""
    if "column_name" not in report.columns:
        report = report.withColumn("column_name", F.lit(""))
    unpivoted = report.unpivot(
        [*by, "column_name"], list(statistics), "statistic", "result"
    )
    return unpivoted.select(
        *by,
        "column_name",
        "statistic",
        F.lit("").alias("item"),
        F.col("result").cast("double"),
    )


def counts_to_profile_rows(
    report: DataFrame, statistic: str, item_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert the ``frequency`` of each ``item_col`` value in a report to a profile row."""
    return report.select(
        *by,
        "column_name",
        F.lit(statistic).alias("statistic"),
        F.col(item_col).cast("string").alias("item"),
        F.col("frequency").cast("double").alias("result"),
    )


def profile_table(df: DataFrame, top_n: int = 15, bins: int = 30) -> DataFrame:
    """Profile any table.

    Reports duplicate rows, missing values, the most frequent values of categorical columns, and
    summary statistics, outliers and histograms of numeric columns. The number of scans does not
    depend on the number of columns.
    """
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    total_rows = coalesce_zero(F.sum("_copies"))
    duplicate_stats = row_counts.agg(
        total_rows.alias("rows"), (total_rows - F.count("*")).alias("duplicate_rows")
    )
    scoped = tag_rows(df, "scope", APPENDED)
    profiles = [
        stats_to_profile_rows(duplicate_stats, duplicate_stats.columns),
        stats_to_profile_rows(filled_counts(df), ["non_null", "missing"]),
        *_text_profile(scoped, [APPENDED], top_n),
        *_numeric_profile(scoped, bins),
    ]
    return union_all(profiles).drop("scope")


def profile_cohorts(df: DataFrame, top_n: int = 15, bins: int = 30) -> DataFrame:
    """Compute the `profile_table` statistics per ``cohort`` and combined, using shared scans."""
    by = ["scope"]
    columns = [name for name in df.columns if name != "cohort"]
    duplicate_stats = distinct_by_scope(df, columns).withColumns(
        {
            "rows": F.col("row_count"),
            "duplicate_rows": F.col("row_count") - F.col("distinct_count"),
        }
    )
    null_stats = (
        expand_cohort_scopes(filled_counts(df, ["cohort"]))
        .groupBy("scope", "column_name")
        .agg(F.sum("non_null").alias("non_null"), F.sum("missing").alias("missing"))
    )
    null_stats = fill_missing_combinations(
        null_stats,
        {"scope": SCOPES, "column_name": columns},
        zero=["non_null", "missing"],
    )
    return union_all(
        [
            stats_to_profile_rows(duplicate_stats, ["rows", "duplicate_rows"], by),
            stats_to_profile_rows(null_stats, ["non_null", "missing"], by),
            *_text_profile(expand_cohort_scopes(df), SCOPES, top_n),
            *_numeric_profile(expand_cohort_scopes(df), bins),
        ]
    )


def _text_profile(
    scoped: DataFrame, scopes: Sequence[str], top_n: int
) -> list[DataFrame]:
    by = ["scope"]
    columns = columns_of_kind(scoped, "categorical", exclude=by)
    if not columns:
        return []
    counts = value_counts(scoped, columns, by)
    # Referencing `frequency` lets both consumers of the counts reuse the same shuffle.
    distinct_counts = counts.groupBy("scope", "column_name").agg(
        F.count_if(F.col("frequency") > 0).alias("distinct")
    )
    distinct_counts = fill_missing_combinations(
        distinct_counts, {"scope": scopes, "column_name": columns}, zero=["distinct"]
    )
    most_frequent = top_values(counts, top_n)
    return [
        stats_to_profile_rows(distinct_counts, ["distinct"], by),
        counts_to_profile_rows(most_frequent, "top", "value", by),
    ]


def _numeric_profile(scoped: DataFrame, bins: int) -> list[DataFrame]:
    by = ["scope"]
    columns = columns_of_kind(scoped, "numeric")
    if not columns:
        return []
    counts = numeric_value_counts(scoped, columns, by)
    return [
        stats_to_profile_rows(moments(counts), MOMENTS, by),
        stats_to_profile_rows(
            box_stats(counts),
            [*QUARTILES, "outliers", "whisker_low", "whisker_high"],
            by,
        ),
        counts_to_profile_rows(
            histogram(counts, bins, edge_tolerance=0.0), "bin", "bin", by
        ),
    ]
