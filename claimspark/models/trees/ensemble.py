"""Fitted tree ensembles stored as a DataFrame of nodes and evaluated one shard at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.functions.values import sigmoid
from claimspark.models.training import feature_array
from claimspark.models.trees.walking import FlatTree, make_leaf_sum_udf
from claimspark.operators.rows import union_all
from claimspark.shipping import ship_library
from claimspark.sources.workspace import stage

# ``node`` is 1 for a root. Rows go from node n to 2n + 1 if their ``feature`` (an index into the
# model's features) exceeds the ``threshold``, otherwise to 2n. Both columns are null for leaves.
NODE_COLUMNS = "tree int, node long, feature short, threshold double, gain double, weight double, value double"
ROW_ID = "_scored_row"

# Rows evaluated on one tree before moving to the next, sized to keep both in the CPU cache.
_ROWS_PER_BATCH = 1024
# A packed tree is an array with three values per node: (feature, threshold, left child offset) for
# a split and (-1, value, node ID) for a leaf. The right child immediately follows the left.
_TRAVERSAL_STEP_SQL = """CASE WHEN packed[at] < 0 THEN at
    WHEN row.values[int(packed[at])] > packed[at + 1] THEN int(packed[at + 2]) + 3
    ELSE int(packed[at + 2]) END AS at"""


@dataclass(frozen=True)
class EnsembleModel:
    """A tree ensemble that averages leaf fraud rates or, if boosted, sums leaf log odds."""

    features: Sequence[str]
    is_boosted: bool
    nodes: DataFrame

    def score(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add the predicted fraud probability, broadcasting the trees one shard at a time."""
        total = F.col("_total")
        rows = rows.withColumn("_total", F.lit(0.0))
        for shard in self.shards():
            rows = stage(rows) if shard.start else rows
            leaf_sum_udf = make_leaf_sum_udf(rows.sparkSession, self.flat_trees(shard))
            rows = rows.withColumn(
                "_total", total + leaf_sum_udf(feature_array(self.features))
            )
        probability = (
            sigmoid(total) if self.is_boosted else F.round(total / len(self.sizes), 12)
        )
        return rows.withColumn(output, probability).drop("_total")

    def flat_trees(self, shard: range) -> list[FlatTree]:
        """Collect a shard's trees to the driver for broadcasting."""
        shard_df = self._packed.where(F.col("tree").between(shard[0], shard[-1]))
        depths, packed = (
            shard_df.toArrow().sort_by("tree").select(["depth", "packed"]).columns
        )
        return list(
            map(FlatTree.of, depths.to_pylist(), map(np.frombuffer, packed.to_pylist()))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or 0 if there are no splits."""
        # Sum as decimals so the result does not depend on aggregation order.
        gains_df = self.nodes.groupBy("feature").agg(
            F.sum(F.col("gain").cast("decimal(28,9)"))
        )
        gains = dict(gains_df.collect())
        total = sum(gains.values()) or 1
        return {
            name: float(gains.get(i, 0) / total) for i, name in enumerate(self.features)
        }

    def over_leaves(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate`` per shard to the leaves materialised rows reach; union the results.

        Its input has `ROW_ID`, ``tree``, ``node`` and ``value`` for every row and tree. Each shard
        is staged before the next is sent, so no machine needs to hold more than one.
        """
        return union_all(
            stage(aggregate(self.leaves(rows, shard))) for shard in self.shards()
        )

    def leaves(self, rows: DataFrame, shard: range) -> DataFrame:
        """Find the leaf for each `ROW_ID` in each tree of a shard, using one projection per level.

        The trees are passed as a scalar subquery. Whole-stage code generation fuses the projections
        into one loop that reads the trees in place, so no tree is ever copied into a row.
        """
        shard_df = self._listed.where(F.col("tree").between(shard[0], shard[-1]))
        trees = shard_df.coalesce(1).agg(F.collect_list("packed")).scalar()
        row = F.struct(ROW_ID, feature_array(self.features).alias("values")).alias(
            "row"
        )
        rows = rows.select(row, F.expr(f"{ROW_ID} div {_ROWS_PER_BATCH} AS batch"))
        rows = rows.repartition(
            settings.SHUFFLE_PARTITIONS.get(rows.sparkSession), "batch"
        )
        batches = rows.groupBy("batch").agg(F.collect_list("row").alias("rows"))

        traversal_df = batches.select("rows", F.explode(trees).alias("packed"))
        traversal_df = traversal_df.selectExpr(
            "explode(rows) AS row", "packed", "0 AS at"
        )
        for _ in range(max(self._measures[tree].depth for tree in shard)):
            traversal_df = traversal_df.selectExpr("row", "packed", _TRAVERSAL_STEP_SQL)
        # The generator blocks predicate pushdown, which would expand leaf filters at every level.
        leaf_sql = "int(element_at(packed, -1)), bigint(packed[at + 2]), packed[at + 1]"
        return traversal_df.selectExpr(
            f"row.{ROW_ID}", f"inline(array(({leaf_sql}))) AS (tree, node, value)"
        )

    @property
    def sizes(self) -> list[int]:
        """The packed size of each tree in bytes."""
        return [tree.bytes for tree in self._measures]

    def shards(self) -> list[range]:
        """Group consecutive trees within the broadcast limit. Oversized trees get a shard each."""
        limit = settings.MAX_BROADCAST_BYTES.get(self.nodes.sparkSession)
        shards = []
        shard_bytes = 0
        for tree, size in enumerate(self.sizes):
            if shards and shard_bytes + size <= limit:
                shards[-1], shard_bytes = (
                    range(shards[-1].start, tree + 1),
                    shard_bytes + size,
                )
            else:
                shards = [*shards, range(tree, tree + 1)]
                shard_bytes = size
        return shards

    @cached_property
    def _packed(self) -> DataFrame:
        """One staged row per tree; ``packed`` holds its nodes, then its ID, as raw doubles."""
        value_or_threshold = F.when(
            F.isnull("feature"), round_for_exact_sum(F.col("value"))
        ).otherwise(F.col("threshold"))
        nodes = self.nodes.select(
            "tree", "node", "feature", value_or_threshold.alias("number")
        )
        ship_library(nodes.sparkSession)
        schema = "tree long, depth long, nodes long, packed binary"
        return stage(nodes.groupBy("tree").applyInArrow(_pack_nodes, schema))

    @cached_property
    def _listed(self) -> DataFrame:
        """The packed trees as arrays, which Spark's generated code can read."""
        tree_array = F.arrow_udf(_unpack_to_lists, "array<double>")("packed")
        return stage(self._packed.select("tree", tree_array.alias("packed")))

    @cached_property
    def _measures(self) -> list[Row]:
        return sorted(
            self._packed.selectExpr(
                "tree", "depth", "24 * nodes + 8 AS bytes"
            ).collect()
        )


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Stage rows with a `ROW_ID`, the join key for results aggregated across trees."""
    return stage(rows.withColumn(ROW_ID, F.monotonically_increasing_id()))


def round_for_exact_sum(value: Column) -> Column:
    """Round to 40 fractional bits so that sums are exact in any order."""
    return F.rint(value * 2.0**40) / 2.0**40


def node_depth(node: Column) -> Column:
    """Compute a node's depth from its ID. The root has depth 0."""
    return F.length(F.bin(node)) - 1


def _pack_nodes(nodes: pa.Table) -> pa.Table:
    nodes, tree = nodes.sort_by("node"), nodes["tree"][0].as_py()
    node_ids = nodes["node"].to_numpy()
    features = nodes["feature"].fill_null(-1).to_numpy()
    # Sorted by node ID, the children of the k-th split are at indices 2k - 1 and 2k.
    left_offsets = np.where(
        features < 0, node_ids, 3 * (2 * np.cumsum(features >= 0) - 1)
    )
    packed = np.append(
        np.column_stack([features, nodes["number"].to_numpy(), left_offsets]), tree
    )
    metadata = {
        "tree": tree,
        "depth": int(node_ids[-1]).bit_length() - 1,
        "nodes": len(nodes),
    }
    return pa.Table.from_pylist([metadata | {"packed": packed.tobytes()}])


def _unpack_to_lists(packed: pa.Array) -> pa.Array:
    return pa.array(
        list(map(np.frombuffer, packed.to_pylist())), pa.list_(pa.float64())
    )
