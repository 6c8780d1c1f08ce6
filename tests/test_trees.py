"""Test forests and boosted trees on synthetic data for exact splits and partitioning invariance."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from claimspark.models.training import TrainingSet
from claimspark.models.trees.ensemble import NODE_COLUMNS, EnsembleModel
from claimspark.operators.reduction import tree_reduce_by_key
from claimspark.operators.rows import literal_table
from claimspark.sources.workspace import checkpoint
from tests.comparing import rows_of

FEATURES = ["a", "b", "c", "d"]


def training_set(spark, values, labels, features=FEATURES):
    records = (
        (str(n), int(label), *row) for n, (label, row) in enumerate(zip(labels, values))
    )
    schema = ", ".join(
        ["claim_id string", "label int", *(f"{name} double" for name in features)]
    )
    return TrainingSet.of(literal_table(spark, records, schema), features)


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(1)
    values = np.column_stack(
        [rng.integers(0, 9, (1500, 3)), rng.random(1500) < 0.1]
    ).astype(float)
    return values, rng.random(1500) < (values @ [1, 2, 3, 9]) / 52


@pytest.fixture(scope="module")
def training(spark, sample):
    return training_set(spark, *sample)


def nodes_of(model):
    return {(node.tree, node.node): node for node in model.nodes.collect()}


def path(nodes, tree, row):
    """Yield the nodes on the root-to-leaf decision path for a row of feature values."""
    node = nodes[tree, 1]
    while node.feature is not None:
        yield node
        node = nodes[tree, 2 * node.node + (row[node.feature] > node.threshold)]
    yield node


def scores(model, rows):
    return dict(rows_of(model.score(rows).select("draw", "probability")))


def test_hand_built_ensemble_returns_expected_scores_and_importances(spark):
    nodes = [
        (0, 1, 1, 2.0, 6.0, 9.0, 0.0),
        (0, 2, None, None, 0.0, 4.0, -1.0),
        (0, 3, 0, -0.5, 2.0, 5.0, 0.0),
        (0, 6, None, None, 0.0, 2.0, 0.5),
        (0, 7, None, None, 0.0, 3.0, 2.0),
        (1, 1, None, None, 0.0, 9.0, 1.0),
    ]
    model = EnsembleModel(
        ["x", "y", "z"], True, literal_table(spark, nodes, NODE_COLUMNS)
    )
    df = literal_table(
        spark, [(9, 2, 0), (-1, 3, 0), (None, 3, 0)], "x int, y int, z int"
    )
    log_odds = model.score(df, "p").select(F.log(F.col("p") / (1 - F.col("p"))))
    assert sorted(row[0] for row in log_odds.collect()) == pytest.approx([0, 1.5, 3])
    assert model.importances() == {"x": 0.25, "y": 0.75, "z": 0}
    assert set(
        replace(model, nodes=model.nodes.where("tree = 1")).importances().values()
    ) == {0}


def test_tree_reduce_respects_fan_in_limit(spark, configure):
    configure({"spark.claimspark.partsPerMerge": 3})

    def merge(grouped):
        max_fan_in = F.greatest(F.max("most"), F.count("*"))
        return grouped.agg(F.sum("id").alias("id"), max_fan_in.alias("most"))

    partials = spark.range(20, numPartitions=20).selectExpr(
        "*", "'k' AS key", "0L AS most"
    )
    assert rows_of(merge(tree_reduce_by_key(partials, ["key"], merge, 20))) == [
        ("k", 190, 3)
    ]
