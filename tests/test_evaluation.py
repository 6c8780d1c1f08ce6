"""Test classification metrics against known values and brute-force calculations."""

import numpy as np
import pytest

from claimspark.functions.metrics import agreement_metrics, binary_metrics
from claimspark.operators import evaluation
from claimspark.operators.rows import literal_table
from claimspark.operators.sketches import estimate_roc_auc
from claimspark.plans.screening import approx_roc_auc, probability_metrics
from tests.comparing import assert_rows_equal

COUNTS = "tn bigint, fp bigint, fn bigint, tp bigint"


def compute_metrics(spark, counts):
    df = literal_table(spark, [counts], COUNTS)
    return df.withColumns({**binary_metrics(), **agreement_metrics()}).first()[4:]


@pytest.mark.parametrize("factor", [1, 10**8])
@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        (
            (68889, 352, 7301, 35434),
            (0.931655, 0.990164, 0.829156, 0.902536, 0.912036, 0.850545, 0.858487),
        ),
        (
            (61020, 8221, 12979, 29756),
            (0.810674, 0.783527, 0.696291, 0.737338, 0.788780, 0.590137, 0.592650),
        ),
        (
            (69184, 57, 2701, 40034),
            (0.975370, 0.998578, 0.936797, 0.966701, 0.967987, 0.947190, 0.948406),
        ),
        (
            (63475, 5766, 16501, 26234),
            (0.801145, 0.819813, 0.613876, 0.702054, 0.765301, 0.557402, 0.570542),
        ),
    ],
)
def test_metrics_match_known_values_at_any_scale(spark, counts, expected, factor):
    scaled = [count * factor for count in counts]
    assert compute_metrics(spark, scaled) == pytest.approx(expected, abs=1e-6)


def test_zero_denominators(spark):
    assert compute_metrics(spark, (0, 0, 0, 0)) == (
        None,
        0.0,
        0.0,
        0.0,
        None,
        None,
        0.0,
    )
    assert compute_metrics(spark, (5, 0, 0, 0)) == (1.0, 0.0, 0.0, 0.0, 1.0, None, 0.0)


def test_classification_report_matches_known_values(spark):
    assert_rows_equal(
        evaluation.report_lines(literal_table(spark, [(6, 2, 0, 2)], COUNTS)),
        [
            ("No Fraud", 1.0, 0.75, 6 / 7, 8, 6),
            ("Fraud", 0.5, 1.0, 2 / 3, 2, 4),
            ("accuracy", None, None, 0.8, 10, 10),
            ("macro avg", 0.75, 0.875, 16 / 21, 10, 10),
            ("weighted avg", 0.9, 0.8, 86 / 105, 10, 10),
        ],
    )


def scored_table(spark, labels, probabilities):
    rows = zip(["m"] * len(labels), labels.tolist(), probabilities.tolist())
    return literal_table(
        spark, rows, "model string, label int, probability double"
    ).repartition(5)


def pairwise_auc(labels, probabilities):
    differences = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    return (differences > 0).mean() + (differences == 0).mean() / 2


@pytest.mark.usefixtures("as_if_large")
def test_exact_auc_and_log_loss_match_brute_force(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 1500)
    probabilities = (rng.normal(0.4, 0.3, 1500) + 0.2 * labels).clip(0, 1).round(2)
    metrics = evaluation.probability_scorecard(
        scored_table(spark, labels, probabilities)
    ).first()
    clipped = probabilities.clip(2**-52, 1 - 2**-52)
    assert metrics.roc_auc == pytest.approx(
        pairwise_auc(labels, probabilities), rel=1e-12
    )
    assert metrics.log_loss == pytest.approx(
        -np.log(np.where(labels, clipped, 1 - clipped)).mean()
    )
    assert metrics.tp == ((probabilities > 0.5) & (labels == 1)).sum()
    assert metrics.tn == ((probabilities <= 0.5) & (labels == 0)).sum()


def test_approx_auc_is_accurate_for_clustered_probabilities(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(30_000) < 0.02).astype(int)
    probabilities = np.exp(-40 + rng.normal(size=30_000) + labels)
    probabilities[::3] = 0.0
    scored = scored_table(spark, labels, probabilities)
    estimate = estimate_roc_auc(scored, ["model"]).first()
    assert (estimate.positives, estimate.negatives) == (
        labels.sum(),
        (1 - labels).sum(),
    )
    assert estimate.roc_auc_estimate == pytest.approx(
        pairwise_auc(labels, probabilities), abs=1e-3
    )


def test_auc_is_null_for_single_class(spark):
    scored = scored_table(spark, np.ones(3, dtype=int), np.array([0.1, 0.5, 0.9]))
    assert evaluation.probability_scorecard(scored).first().roc_auc is None
    assert estimate_roc_auc(scored, ["model"]).first() == ("m", 3, 0, None)


def test_approx_auc_is_close_to_exact_on_score_log(spark, odd_dir):
    exact = sorted(probability_metrics(spark, odd_dir).collect())
    estimates = sorted(approx_roc_auc(spark, odd_dir).collect())
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate.roc_auc_estimate == pytest.approx(expected.roc_auc, abs=1e-3)


def test_regression_metrics_on_class_predictions(spark):
    scored = literal_table(
        spark, [(0, 0), (0, 1), (1, 1), (1, 1)], "label int, prediction int"
    )
    metrics = scored.agg(*evaluation.regression_metrics()).first()
    assert metrics == pytest.approx((0.25, 0.25, 0.5, 2**52 / 4, 0.0))
    assert (
        scored.where("label = 1").agg(*evaluation.regression_metrics()).first().r2
        is None
    )
