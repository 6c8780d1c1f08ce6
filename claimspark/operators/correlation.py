"""Pearson correlation between columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.operators.rows import fill_missing_combinations
from claimspark.shipping import ship_library

_SIDE_SCHEMA_TEMPLATE = "column_{0} string, mean_{0} double, squares_{0} double, min_{0} double, max_{0} double"


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Compute ``correlation`` and the ``pairs`` count for every ordered column pair in one scan.

    The correlation is null if either column is constant over the pairwise-complete rows. Each Arrow
    batch is reduced to central moments using matrix products, so only those aggregates are shuffled.
    """
    ship_library(df.sparkSession)
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    schema = f"pairs long, products double, {_SIDE_SCHEMA_TEMPLATE.format('a')}, {_SIDE_SCHEMA_TEMPLATE.format('b')}"
    moments_df = numeric_df.mapInArrow(
        lambda batches: map(_pairwise_moments, batches), schema
    )

    pairs = F.col("pairs")
    pair_window = Window.partitionBy("column_a", "column_b")

    def subtract_pooled_mean(mean: Column) -> Column:
        return mean - F.sum(pairs * mean).over(pair_window) / F.sum(pairs).over(
            pair_window
        )

    mean_deltas = {
        f"shift_{side}": subtract_pooled_mean(F.col(f"mean_{side}")) for side in "ab"
    }
    comoment = F.sum(F.col("products") + pairs * F.col("shift_a") * F.col("shift_b"))
    correlation = F.round(
        F.try_divide(comoment, _root_sum_of_squares("a") * _root_sum_of_squares("b")),
        decimals,
    )
    grouped = (
        moments_df.where(pairs > 0)
        .withColumns(mean_deltas)
        .groupBy("column_a", "column_b")
    )
    matrix = grouped.agg(F.sum(pairs).alias("pairs"), correlation.alias("correlation"))
    return fill_missing_combinations(
        matrix, {"column_a": columns, "column_b": columns}, zero=["pairs"]
    )


def _root_sum_of_squares(side: str) -> Column:
    sum_squares = F.sum(
        F.col(f"squares_{side}") + F.col("pairs") * F.col(f"shift_{side}") ** 2
    )
    # Rounding error can give a constant column nonzero variance, so compare min and max instead.
    return F.when(F.min(f"min_{side}") < F.max(f"max_{side}"), F.sqrt(sum_squares))


def _pairwise_moments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute batch moments; entry ``[a, b]`` describes column a where b is also non-null."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_valid = ~np.isnan(values)
    column_means = (np.nansum(values, axis=1) / np.maximum(is_valid.sum(axis=1), 1))[
        :, None
    ]
    centred = np.where(is_valid, values - column_means, 0.0)
    weights = is_valid.astype(float)
    pairs = weights @ weights.T
    sums = centred @ weights.T
    means = sums / np.maximum(pairs, 1)

    def reduce_pairwise(ufunc: np.ufunc) -> np.ndarray:
        return np.transpose(
            [ufunc.reduce(values[:, mask], 1, initial=np.nan) for mask in is_valid]
        )

    column_stats = {
        "column": np.broadcast_to(np.array(batch.schema.names)[:, None], pairs.shape),
        "mean": column_means + means,
        "squares": centred**2 @ weights.T - sums * means,
        "min": reduce_pairwise(np.fmin),
        "max": reduce_pairwise(np.fmax),
    }
    pair_stats = {
        "pairs": pairs.astype(np.int64),
        "products": centred @ centred.T - sums * means.T,
    }
    pair_stats |= {f"{name}_a": matrix for name, matrix in column_stats.items()}
    pair_stats |= {f"{name}_b": matrix.T for name, matrix in column_stats.items()}
    return pa.record_batch(
        {name: matrix.ravel() for name, matrix in pair_stats.items()}
    )
