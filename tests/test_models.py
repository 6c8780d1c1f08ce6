"""Test classifiers, tuning and voting on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from claimspark.models.logistic import LogisticLearner
from claimspark.models.training import ConvergenceError, TrainingSet, feature_array
from claimspark.operators.checks import DataQualityError
from claimspark.operators.rows import literal_table

FEATURES = ["volume", "stay", "flag", "constant"]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(5)
    labels = (rng.random(1200) < 0.35).astype(int)
    columns = [
        rng.normal(5000 + 1500 * labels, 1000),
        rng.normal(2 * labels - 1, 1 + labels / 2),
        rng.random(1200) < 0.2 + 0.4 * labels,
        np.full(1200, 2024),
    ]
    return np.column_stack(columns), labels


@pytest.fixture(scope="module")
def rows(spark, sample):
    """Return the sample as a DataFrame, with zero feature values replaced by null."""
    records = (
        (f"C{i:04d}", int(label), *(value or None for value in features.tolist()))
        for i, (features, label) in enumerate(zip(*sample))
    )
    schema = "claim_id string, label int, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    return literal_table(spark, records, schema)


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.of(rows, FEATURES)


def predict_probabilities(model, rows):
    """Return predicted probabilities in input row order."""
    scored = model.score(
        rows.withColumn("place", F.monotonically_increasing_id())
    ).toArrow()
    return scored.sort_by("place")["probability"].to_numpy()


def test_logistic_regression_reaches_optimum_on_unscaled_features(training, sample):
    features, labels = sample
    design = np.column_stack([features, np.ones(len(features))])
    penalty_mask = np.array([1.0] * len(FEATURES) + [0.0])
    c = 0.05

    def objective(weights):
        margins = (2 * labels - 1) * (design @ weights)
        return c * np.logaddexp(0, -margins).sum() + penalty_mask @ weights**2 / 2

    optimum = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ optimum))
        hessian = c * (design.T * p * (1 - p)) @ design + np.diag(penalty_mask)
        optimum -= np.linalg.solve(
            hessian, c * design.T @ (p - labels) + penalty_mask * optimum
        )
    model = LogisticLearner(c).fit(training)
    actual_loss = objective(np.append(model.weights, model.intercept))
    assert actual_loss == pytest.approx(objective(optimum), rel=1e-6)


def to_feature_vectors(rows):
    return rows.select(
        "label", array_to_vector(feature_array(FEATURES)).alias("features")
    )


def test_lasso_matches_mllib_weights_and_sparsity(training, rows):
    c = 0.01
    params = {
        "regParam": 1 / (c * training.size),
        "standardization": False,
        "tol": 1e-12,
    }
    expected = LogisticRegression(elasticNetParam=1.0, **params).fit(
        to_feature_vectors(rows).coalesce(1)
    )
    weights = LogisticLearner(c, "l1").fit(training).weights
    assert weights == pytest.approx(expected.coefficients.toArray(), rel=0.01)
    assert weights[2:] == [0, 0]


def posterior(log_likelihood, labels):
    log_priors = np.log(np.bincount(labels) / len(labels))
    log_joint = [
        log_likelihood(label).sum(axis=1) + log_priors[label] for label in (0, 1)
    ]
    return 1 / (1 + np.exp(log_joint[0] - log_joint[1]))


def test_tree_aggregated_hessians_give_same_weights(training, configure):
    repartitioned = replace(training, drawn=training.drawn.repartition(9).checkpoint())
    expected = LogisticLearner().fit(training)
    configure({"spark.claimspark.partsPerMerge": 2})
    assert LogisticLearner().fit(repartitioned).weights == pytest.approx(
        expected.weights
    )


def test_logistic_fit_raises_when_not_converged(training):
    with pytest.raises(ConvergenceError, match="has not converged"):
        LogisticLearner(max_passes=2).fit(training)


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_converges_on_separable_collinear_data_with_weak_regularization(rows, penalty):
    collinear_df = rows.limit(40).withColumns(
        {"flag": F.col("label"), "constant": F.col("volume")}
    )
    model = LogisticLearner(1000.0, penalty).fit(TrainingSet.of(collinear_df, FEATURES))
    assert model.score(collinear_df).where("abs(probability - label) > 0.01").isEmpty()


def test_rejects_empty_training_set(rows):
    with pytest.raises(DataQualityError, match="no labelled rows"):
        TrainingSet.of(rows.limit(0), FEATURES)
