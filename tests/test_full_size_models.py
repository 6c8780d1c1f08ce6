"""Test that model jobs with default settings meet quality thresholds on held-out claims."""

import pytest

from claimspark.plans import preparation, training

ROC_AUC_FLOORS = {"forest": 0.8, "boosted": 0.8, "logistic": 0.7}


@pytest.fixture(scope="module")
def prepared(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    preparation.prepare_dataset(spark, small_dir, output_dir)
    return output_dir


def assert_floors(report, num_models):
    assert len(report) == num_models
    assert all(row.roc_auc > ROC_AUC_FLOORS.get(row.model, 0.5) for row in report)


def test_best_of_ten_logistic_trials_exceeds_f1_threshold(spark, prepared):
    trials = training.random_search_logistic(spark, prepared).collect()
    (best,) = (trial for trial in trials if trial.is_best)
    assert len(trials) == 10
    assert best.cv_f1 == max(trial.cv_f1 for trial in trials) > 0.5
