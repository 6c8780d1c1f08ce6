"""Explain tree ensemble scores as feature contributions along each row's decision paths.

A node's mean is the mean leaf value of the background rows that reach it. Each step attributes the
change in that mean to the split feature, so a path's contributions sum to the leaf value minus the
root mean. Trees and means are broadcast per shard, and each task sums contributions for its rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions.values import folded_literal
from claimspark.models.training import feature_array
from claimspark.models.trees.ensemble import (
    ROW_ID,
    EnsembleModel,
    node_depth,
    round_for_exact_sum,
    with_row_ids,
)
from claimspark.models.trees.walking import make_contributions_udf
from claimspark.sources.workspace import checkpoint, stage

_NODE_KEYS = ["tree", "node"]


def explain_scores(
    model: EnsembleModel, rows: DataFrame, is_background: Column
) -> DataFrame:
    """Add ``baseline``, ``contributions`` (in feature order) and ``main_reason`` columns.

    Baseline and contributions add up to a boosted model's log odds, or a forest's probability, and
    each contribution averages 0 over the background rows. The main reason is the first feature with
    the largest contribution, or null if none is positive.
    """
    indexed_df = with_row_ids(rows)
    nodes = checkpoint(_with_node_means(model, indexed_df.where(is_background)))
    baseline = nodes.where("node = 1").agg(F.sum("mean")).first()[0]

    explained_df = indexed_df.drop(ROW_ID)
    for shard in model.shards():
        contributions_udf = make_contributions_udf(
            rows.sparkSession, model.flat_trees(shard), _shard_node_means(nodes, shard)
        )
        contributions = contributions_udf(feature_array(model.features))
        if shard.start:
            explained_df = stage(explained_df)
            contributions = F.zip_with(
                "contributions", contributions, lambda acc, x: acc + x
            )
        explained_df = explained_df.withColumn("contributions", contributions)

    max_contribution = F.array_max("contributions")
    max_index = F.array_position("contributions", max_contribution) - 1
    reason = F.when(
        max_contribution > 0, folded_literal(model.features, "array<string>")[max_index]
    )
    new_columns = {"baseline": F.lit(baseline), "main_reason": reason}
    return explained_df.withColumns(new_columns)


def _with_node_means(model: EnsembleModel, background_df: DataFrame) -> DataFrame:
    """Add each node's ``mean``, using its fitted value if no background row reaches it."""
    counts = model.over_leaves(
        background_df, lambda leaves: leaves.groupBy(*_NODE_KEYS, "value").count()
    )
    weighted_mean = (F.sum(F.col("count") * F.col("value")) / F.sum("count")).alias(
        "mean"
    )
    means = (
        counts.withColumn("node", F.explode(_path_to_root()))
        .groupBy(*_NODE_KEYS)
        .agg(weighted_mean)
    )
    mean = F.coalesce("mean", "value") / (1 if model.is_boosted else len(model.sizes))
    return model.nodes.join(means, _NODE_KEYS, "left").withColumn(
        "mean", round_for_exact_sum(mean)
    )


def _shard_node_means(nodes: DataFrame, shard: range) -> list[np.ndarray]:
    """Collect the node means of each tree in a shard, ordered by node ID."""
    sorted_means = F.sort_array(F.collect_list(F.struct("node", "mean")))["mean"].alias(
        "means"
    )
    trees = (
        nodes.where(F.col("tree").between(shard[0], shard[-1]))
        .groupBy("tree")
        .agg(sorted_means)
    )
    return [
        means.values.to_numpy() for means in trees.toArrow().sort_by("tree")["means"]
    ]


def _path_to_root() -> Column:
    """Return an array of the IDs of ``node`` and all its ancestors."""
    levels = F.sequence(F.lit(0), node_depth(F.col("node")))
    return F.transform(
        levels, lambda shift: F.call_function("shiftright", F.col("node"), shift)
    )
