"""Impute missing values with constants, group modes or column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.operators.columns import columns_of_kind, melt
from claimspark.operators.distributions import (
    summarize_series,
    quartiles,
    numeric_value_counts,
)
from claimspark.operators.joins import join_lookup

Strategy = Literal["mean", "median", "mode", "constant"]
STRATEGIES = ("mean", "median", "mode", "constant")

# Fill values that reflect what a null means in each column.
CONSTANT_FILLS = {
    "deductible_amt_paid": 0.0,
    "operating_physician": "None",
    "other_physician": "None",
    "clm_admit_diagnosis_code": "Not Applicable",
}
# Fill values for text columns, matched by column name prefix.
PREFIX_FILLS = {
    "clm_diagnosis_code": "No Diagnosis",
    "clm_procedure_code": "No Procedure",
    "primary_procedure": "No Procedure",
}


def fill_constants(
    df: DataFrame,
    fills: Mapping[str, str | float] = CONSTANT_FILLS,
    prefix_fills: Mapping[str, str] = PREFIX_FILLS,
) -> DataFrame:
    """Fill nulls in columns matched by name or prefix, ignoring columns absent from ``df``."""
    fill_values = {
        name: value
        for name in columns_of_kind(df, "categorical")
        for prefix, value in prefix_fills.items()
        if name.startswith(prefix)
    }
    fill_values |= {name: fills[name] for name in df.columns if name in fills}
    return df.fillna(fill_values) if fill_values else df


def group_modes(
    df: DataFrame, column: str, by: Sequence[str], mode_col: str = "mode"
) -> DataFrame:
    """Return the non-null mode of ``column`` per group, choosing the smallest value on ties."""
    counts = df.where(F.isnotnull(column)).groupBy(*by, column).count()
    return counts.groupBy(*by).agg(mode_from_counts(column, "count").alias(mode_col))


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the value with the highest count, choosing the smallest on ties."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def fill_group_mode(
    df: DataFrame, column: str, by: Sequence[str], default: object
) -> DataFrame:
    """Fill nulls in ``column`` with the group mode, falling back to ``default``."""
    filled = F.coalesce(column, "_mode", F.lit(default))
    # Join only the rows that need imputation.
    nulls = join_lookup(
        df.where(F.isnull(column)), group_modes(df, column, by, "_mode"), by
    )
    return df.where(F.isnotnull(column)).unionByName(
        nulls.withColumn(column, filled).drop("_mode")
    )


def fit_imputation_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``mean``, exact ``median`` and ``mode`` per numeric column with non-null values."""
    counts = numeric_value_counts(df, columns)
    modes = counts.groupBy("column_name").agg(
        mode_from_counts("value", "weight").alias("mode")
    )
    stats = (
        summarize_series(counts)
        .join(quartiles(counts), "column_name")
        .join(modes, "column_name")
    )
    return stats.select("column_name", "mean", "median", "mode")


def impute_column(
    df: DataFrame, column: str, strategy: Strategy, constant: float = 0
) -> DataFrame:
    """Impute nulls in a numeric column using ``strategy`` and truncate all values to integers."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "constant":
        fill_value = F.lit(constant)
    else:
        fill_value = fit_imputation_stats(df, [column]).select(strategy).scalar()
    return df.withColumn(column, _fill_as_bigint(column, fill_value))


def compare_imputation_strategies(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str], constant: float = 0
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with the result of each imputation strategy."""
    melted = join_lookup(
        melt(df, columns, id_cols, "double"),
        fit_imputation_stats(df, columns),
        ["column_name"],
    )
    return melted.withColumn("constant", F.lit(constant)).select(
        *id_cols,
        "column_name",
        F.isnull("value").alias("was_missing"),
        *(
            _fill_as_bigint("value", F.col(name)).alias(f"by_{name}")
            for name in STRATEGIES
        ),
    )


def _fill_as_bigint(column: str, fill_value: Column) -> Column:
    return F.coalesce(column, fill_value).try_cast("bigint")
