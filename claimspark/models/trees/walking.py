"""Vectorized traversal of broadcast decision trees, scoring rows without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimspark.shipping import ship_library

# Rows scored per tree at a time. Each block is a matrix with one matrix row per feature.
_ROWS_PER_BLOCK = 5000
# Tree levels to traverse before removing rows that have reached a leaf from the active set.
_LEVELS_PER_PASS = 6


class FlatTree(NamedTuple):
    """A tree stored as per-node arrays of feature offsets, thresholds and right child indices.

    A leaf stores its value in place of a threshold. Its feature offset points to the block's
    sentinel row of -inf, so traversal loops back to the same leaf.
    """

    depth: int
    lines: np.ndarray
    numbers: np.ndarray
    rights: np.ndarray

    @classmethod
    def of(cls, depth: int, packed: np.ndarray) -> FlatTree:
        """Unpack a tree serialized as three numbers per node."""
        features, thresholds, lefts = packed[:-1].reshape(-1, 3).T
        rights = (
            np.where(features < 0, np.arange(len(lefts)), lefts // 3).astype(np.intp)
            + 1
        )
        return cls(
            depth,
            (features.astype(np.intp) + 1) * _ROWS_PER_BLOCK,
            thresholds.copy(),
            rights,
        )

    def step(
        self, block: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance one level; return the flat indices of the tested values and the next nodes."""
        flat_indices = self.lines.take(nodes)
        flat_indices += rows
        next_nodes = self.rights.take(nodes)
        # NaN goes to the right child because Spark orders it above every number.
        next_nodes -= block.take(flat_indices) <= self.numbers.take(nodes)
        return flat_indices, next_nodes

    def leaf_values(self, block: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the leaf value for each of the first ``num_rows`` input rows in the block."""
        rows = np.arange(num_rows)
        nodes = np.zeros(num_rows, np.intp)
        values = np.empty(num_rows)
        for level in range(self.depth):
            if level and level % _LEVELS_PER_PASS == 0:
                values[rows] = self.numbers.take(nodes)
                active = np.flatnonzero(self.lines.take(nodes) > 0)
                rows = rows.take(active)
                nodes = nodes.take(active)
            _, nodes = self.step(block, rows, nodes)
        values[rows] = self.numbers.take(nodes)
        return values


def make_leaf_sum_udf(
    spark: SparkSession, trees: Sequence[FlatTree]
) -> Callable[[Column], Column]:
    """Build a UDF that maps a feature array to the sum of its leaf values across all trees."""
    ship_library(spark)
    broadcast_trees = spark.sparkContext.broadcast(trees)

    def sum_leaf_values(features: pa.Array) -> pa.Array:
        totals = np.zeros(len(features))
        for start, num_rows, block in _iter_feature_blocks(features):
            for tree in broadcast_trees.value:
                totals[start : start + num_rows] += tree.leaf_values(block, num_rows)
        return pa.array(totals)

    return F.arrow_udf(sum_leaf_values, "double")


def make_contributions_udf(
    spark: SparkSession, trees: Sequence[FlatTree], means: Sequence[np.ndarray]
) -> Callable[[Column], Column]:
    """Build a UDF that sums, per feature, the changes in node mean along a row's decision paths."""
    ship_library(spark)
    broadcast_trees = spark.sparkContext.broadcast(list(zip(trees, means, strict=True)))

    def sum_contributions(features: pa.Array) -> pa.Array:
        totals = [np.zeros(0)]
        for _, num_rows, block in _iter_feature_blocks(features):
            rows = np.arange(num_rows)
            contributions = np.zeros(block.size)
            for tree, mean in broadcast_trees.value:
                nodes = np.zeros(num_rows, np.intp)
                for _ in range(tree.depth):
                    flat_indices, next_nodes = tree.step(block, rows, nodes)
                    np.add.at(
                        contributions,
                        flat_indices,
                        mean.take(next_nodes) - mean.take(nodes),
                    )
                    nodes = next_nodes
            totals.append(contributions.reshape(block.shape)[1:, :num_rows].T.ravel())
        offsets = features.offsets.to_numpy()
        return type(features).from_arrays(offsets - offsets[0], np.concatenate(totals))

    return F.arrow_udf(sum_contributions, "array<double>")


def _iter_feature_blocks(features: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the start offset, row count and padded feature matrix of each block."""
    for start in range(0, len(features), _ROWS_PER_BLOCK):
        chunk = features.slice(start, _ROWS_PER_BLOCK)
        feature_matrix = chunk.flatten().to_numpy().reshape(len(chunk), -1).T
        block = np.full((len(feature_matrix) + 1, _ROWS_PER_BLOCK), -np.inf)
        block[1:, : len(chunk)] = feature_matrix
        yield start, len(chunk), block
