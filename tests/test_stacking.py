"""Compare meta-models fitted on aggregated vote counts with row-level reference solutions."""

import numpy as np
import pytest
from claimspark.models.persistence import load_model
from claimspark.models.stacking import LogisticMetaLearner, SvmMetaLearner, VoteCounts
from claimspark.plans import stacking
from claimspark.plans.screening_sql import WITH_SCORES
from claimspark.sources.outputs import get_latest_output
from tests.comparing import assert_rows_equal, query

PREDICTION_ROWS_SQL = f"""{WITH_SCORES}
SELECT claim_id, year(scored_at), label, (COLUMNS('prob_.*') > 0.5)::INT FROM scored
WHERE label IS NOT NULL AND COLUMNS('prob_.*') IS NOT NULL"""


def random_counts(seed, size):
    counts = np.random.default_rng(seed).random((2, 16)) ** 3 * size
    return VoteCounts("abcd", counts.astype(np.int64))


def solve_svm_dual(kernel, signs, upper_bounds):
    """Return signed dual coefficients and the intercept, using SMO on the most violating pair."""
    alphas = np.zeros(len(signs))
    while True:
        gradients = signs - kernel @ (alphas * signs)
        max_up = np.where(signs > 0, upper_bounds - alphas, alphas)
        max_down = upper_bounds - max_up
        i = np.where(max_up > 1e-9, gradients, -np.inf).argmax()
        min_gradient = gradients[max_down > 1e-9].min()
        if gradients[i] - min_gradient < 1e-6:
            return alphas * signs, (gradients[i] + min_gradient) / 2
        curvature = (kernel[i, i] + kernel.diagonal() - 2 * kernel[i]).clip(min=1e-12)
        steps = (gradients[i] - gradients) / curvature
        j = np.where((max_down > 1e-9) & (steps > 0), steps**2 * curvature, -1).argmax()
        step = min(steps[j], max_up[i], max_down[j])
        alphas[i] += signs[i] * step
        alphas[j] -= signs[j] * step


@pytest.mark.parametrize(("learner", "size"), [(SvmMetaLearner(), 10**9)])
def test_svm_decisions_match_dual_solution(learner, size):
    votes = random_counts(1, size)
    kernel = np.tile(learner.gram_matrix(votes), (2, 2))
    upper_bounds = learner.c * votes.counts.ravel()
    coefs, intercept = solve_svm_dual(kernel, np.repeat([-1, 1], 16), upper_bounds)
    assert learner.fit(votes).decisions == pytest.approx(
        kernel[:16] @ coefs + intercept, abs=1e-3
    )


def test_kernel_svm_separates_xor():
    xor_votes = VoteCounts("ab", np.array([[50, 0, 0, 50], [0, 50, 50, 0]]))
    assert SvmMetaLearner().fit(xor_votes).f1(xor_votes) == 1.0


@pytest.mark.parametrize("size", [10, 10**4, 10**10])
def test_logistic_fit_converges_to_zero_gradient(size):
    votes = random_counts(2, size)
    decisions = np.array(LogisticMetaLearner().fit(votes).decisions)
    weights = decisions[[1, 2, 4, 8]] - decisions[0]
    residuals = votes.counts.sum(axis=0) / (1 + np.exp(-decisions)) - votes.counts[1]
    assert residuals.sum() == pytest.approx(0, abs=1e-8 * size)
    assert votes.patterns.T @ residuals == pytest.approx(-weights, abs=1e-8 * size)


def test_folds_are_balanced_and_cover_all_rows():
    votes = random_counts(3, 40)
    fold_counts = np.array([held_out.counts for _, held_out in votes.folds()])
    assert (fold_counts.sum(axis=0) == votes.counts).all()
    assert np.ptp(fold_counts.sum(axis=2), axis=0).max() <= 1


def test_svm_stack_matches_row_level_fit(spark, small_dir):
    rows = query(small_dir, PREDICTION_ROWS_SQL)
    train_rows = np.array([row[2:] for row in rows if row[1] < 2024])
    labels = train_rows[:, 0]
    votes = train_rows[:, 1:]

    def rbf_kernel(samples):
        squared_distances = ((np.array(samples)[:, None] - votes) ** 2).sum(axis=2)
        return np.exp(-squared_distances / (4 * votes.var()))

    coefs, intercept = solve_svm_dual(
        rbf_kernel(votes), 2 * labels - 1, np.ones(len(labels))
    )
    test_rows = sorted(row for row in rows if row[1] >= 2024)
    expected = rbf_kernel([row[3:] for row in test_rows]) @ coefs + intercept
    actual = sorted(stacking.stack_svm(spark, small_dir).collect())
    assert [row.decision for row in actual] == pytest.approx(expected, abs=1e-3)
    assert all(row.prediction == (row.decision > 0) for row in actual)


def test_logistic_stack_scores_test_period_claims_with_saved_model(
    spark, odd_dir, tmp_path
):
    scored = stacking.stack_logistic(spark, odd_dir, str(tmp_path))
    counts = np.zeros((2, 16), dtype=int)
    test_rows = []
    for claim_id, year, label, *votes in query(odd_dir, PREDICTION_ROWS_SQL):
        pattern = np.dot(votes, [1, 2, 4, 8])
        if year < 2024:
            counts[label, pattern] += 1
        else:
            test_rows.append((claim_id, label, pattern))

    output = get_latest_output(spark, str(tmp_path))
    decisions = LogisticMetaLearner().fit(VoteCounts("abcd", counts)).decisions
    assert load_model(output).decisions == decisions
    probs = (1 / (1 + np.exp(-np.array(decisions)))).tolist()
    expected = [
        (*row, probs[index], int(probs[index] > 0.5)) for *row, index in test_rows
    ]
    assert_rows_equal(scored, expected)
    assert output.read("metrics").count() == 1


@pytest.mark.parametrize("job", [stacking.stack_logistic, stacking.stack_svm])
def test_returns_no_scores_unless_training_data_has_both_labels(spark, odd_dir, job):
    assert job(spark, odd_dir, first_test_year=2000).count() == 0


def test_grid_search_flags_best_trial_and_breaks_ties_by_params(spark, small_dir):
    trials = stacking.grid_search_svm(spark, small_dir).collect()
    assert len({row[:4] for row in trials}) == 36
    best = min(
        trials, key=lambda row: (-row.cv_f1, row.c, row.degree, row.gamma, row.kernel)
    )
    assert [row for row in trials if row.is_best] == [best]
    assert best.cv_f1 > 0.7
    assert (
        len({(row.c, row.gamma, row.cv_f1) for row in trials if row.kernel == "rbf"})
        == 6
    )
