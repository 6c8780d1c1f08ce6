"""Distinct values and exact frequency counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.operators.columns import melt
from claimspark.operators.imputation import mode_from_counts
from claimspark.operators.ordering import top_per_group


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``frequency`` of each non-null ``value`` per column, casting values to strings."""
    melted = melt(df, columns, by, "string").dropna()
    return melted.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("frequency")
    )


def top_values(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` values per column from `value_counts`, breaking ties by code point."""
    keys = _group_columns(counts)
    top = top_per_group(counts, [F.desc("frequency"), "value"], keys, k)
    return top.select(*keys, "rank", "value", "frequency")


def summarize_values(counts: DataFrame) -> DataFrame:
    """Return the non-null count, distinct count and mode of each column in `value_counts`."""
    return counts.groupBy(_group_columns(counts)).agg(
        F.sum("frequency").alias("non_null"),
        F.count("*").alias("distinct_values"),
        mode_from_counts("value", "frequency").alias("top_value"),
        F.max("frequency").alias("top_frequency"),
    )


def distinct_values(
    df: DataFrame, column: str, where: Column | None = None
) -> DataFrame:
    """Return a column's distinct values, including null, among the rows matching ``where``."""
    return (df if where is None else df.where(where)).select(column).distinct()


def distinct_per_group(
    df: DataFrame, key: str, column: str, output_col: str
) -> DataFrame:
    """Collect the distinct values of ``column`` into a sorted array for each non-null ``key``."""
    grouped = df.where(F.isnotnull(key)).groupBy(key)
    return grouped.agg(F.sort_array(F.collect_set(column)).alias(output_col))


def percent_of_total(df: DataFrame, column: str) -> Column:
    """Return ``column`` as a percentage of its sum over ``df``, or null if that sum is 0."""
    return F.try_divide(100.0 * F.col(column), df.agg(F.sum(column)).scalar())


def _group_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in ("value", "frequency")]
