"""Data quality checks that fail a job before it publishes invalid data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimspark.operators.rows import union_tagged


class DataQualityError(ValueError):
    """Raised when a job's input or output violates a data quality rule."""


def require_no_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise with ``message`` and an example row if ``invalid_df`` is not empty."""
    example = invalid_df.first()
    if example is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def require_same_row_count(stages: Mapping[str, DataFrame]) -> None:
    """Raise if the named DataFrames have different row counts."""
    count_dfs = {name: df.groupBy().count() for name, df in stages.items()}
    row_counts = dict(union_tagged("stage", count_dfs).collect())
    if len(set(row_counts.values())) > 1:
        raise DataQualityError(f"row counts differ: {row_counts}")


def require_same_columns(left: DataFrame, right: DataFrame) -> None:
    """Raise if the DataFrames have different column names, ignoring order."""
    mismatched_cols = set(left.columns) ^ set(right.columns)
    if mismatched_cols:
        raise DataQualityError(
            f"columns in only one of the tables: {sorted(mismatched_cols)}"
        )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if ``df`` contains duplicate ``keys``."""
    duplicates_df = df.groupBy(*keys).count().where(F.col("count") > 1)
    require_no_rows(duplicates_df, f"{', '.join(keys)} is not unique")


def write_and_validate[T](
    df: DataFrame,
    write_fn: Callable[[DataFrame], T],
    rows: int,
    non_null_cols: Sequence[str] = (),
) -> T:
    """Call ``write_fn`` and verify that it wrote ``rows`` rows with no nulls in ``non_null_cols``.

    Metrics are observed during the write, so a passing check needs no extra scan.
    """
    observation = Observation()
    # Each observed metric adds per-row overhead, so count nulls per column only on failure.
    has_null = reduce(or_, map(F.isnull, non_null_cols), F.lit(False))
    metrics = F.count("*").alias("rows"), F.count_if(has_null).alias("gaps")
    result = write_fn(df.observe(observation, *metrics))
    if (rows_written := observation.get["rows"]) != rows:
        raise DataQualityError(
            f"row counts differ: {rows_written} were written instead of {rows}"
        )
    if observation.get["gaps"]:
        counts = df.agg(
            *(F.count_if(F.isnull(name)).alias(name) for name in non_null_cols)
        ).first()
        null_counts = {name: count for name, count in counts.asDict().items() if count}
        raise DataQualityError(f"nulls are left in filled columns: {null_counts}")
    return result
