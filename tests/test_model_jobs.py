"""End-to-end tests of model jobs, from raw tables to reports, evaluated on held-out claims.

Jobs that accept learners are given small ones, since these tests focus on pipeline integration.
"""

import json
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from claimspark.models.logistic import LogisticLearner
from claimspark.models.persistence import load_model
from claimspark.operators.checks import DataQualityError
from claimspark.operators.evaluation import probability_scorecard
from claimspark.plans import preparation, providers, training
from claimspark.plans.shared_sql import LABEL, WITH_SOURCES
from claimspark.sources.outputs import get_latest_output
from tests import made_up
from tests.comparing import assert_rows_equal, query, rows_of


@pytest.fixture(scope="module")
def prepared(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    preparation.prepare_dataset(spark, small_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def class_rows(small_dir):
    counts_sql = f"{WITH_SOURCES} SELECT label, count(*) FROM labelled WHERE label >= 0 GROUP BY 1"
    return dict(query(small_dir, counts_sql))


def assert_test_counts(report, class_counts):
    assert report.tp + report.fn == report.test_fraud == round(0.2 * class_counts[1])
    assert report.tn + report.fp == round(0.2 * class_counts[0])
    assert report.test_rows == report.tn + report.fp + report.test_fraud


def test_logistic_regression_exceeds_holdout_auc_threshold(spark, medium_dir, tmp_path):
    scores = training.logistic_regression(spark, medium_dir, str(tmp_path))
    assert probability_scorecard(scores.where("split = 'test'")).first().roc_auc > 0.7
    features = preparation.prepare_dataset(spark, medium_dir).dropna(subset="label")
    reloaded_scores = load_model(get_latest_output(spark, str(tmp_path))).score(
        features
    )
    columns = ["claim_id", "label", "probability"]
    assert_rows_equal(scores.select(columns), rows_of(reloaded_scores.select(columns)))


@pytest.mark.parametrize("job", [training.random_forest, training.boosted_trees])
def test_tree_ensembles_exceed_holdout_auc_threshold(spark, prepared, class_rows, job):
    scores = job(spark, prepared)
    assert scores.count() == sum(class_rows.values())
    assert probability_scorecard(scores.where("split = 'test'")).first().roc_auc > 0.8


def test_shallow_tree_beats_majority_class_baseline(spark, prepared, class_rows):
    fraud, non_fraud = sorted(training.shallow_tree_report(spark, prepared).collect())
    assert (non_fraud.class_rows, fraud.class_rows) == (class_rows[0], class_rows[1])
    test_count = fraud.support + non_fraud.support
    assert test_count == fraud.predicted + non_fraud.predicted
    assert fraud.accuracy == (fraud.correct + non_fraud.correct) / test_count
    assert fraud.accuracy > max(fraud.support, non_fraud.support) / test_count


def test_deep_tree_error_metrics_match_confusion_matrix(spark, prepared, class_rows):
    report = training.deep_tree_errors(spark, prepared).first()
    assert report.all_rows == sum(class_rows.values())
    assert (
        report.mae
        == report.mse
        == pytest.approx((report.fp + report.fn) / report.test_rows)
    )
    assert report.mae < 0.3


def test_stratified_folds_have_exact_sizes(spark, prepared, class_rows):
    folds = sorted(training.cross_validated_f1(spark, prepared).collect())
    for i, fold in enumerate(folds):
        non_fraud, fraud = (
            n // 5 + (i < n % 5) for n in (class_rows[0], class_rows[1])
        )
        assert fold[:3] == (i, non_fraud + fraud, fraud)
        assert fold.mean_f1 == pytest.approx(sum(row.f1 for row in folds) / 5)


def test_logistic_search_saves_best_model(spark, prepared, tmp_path):
    candidates = [LogisticLearner(1e-9, "l1"), LogisticLearner(0.001, "l2")]
    trials = training.random_search_logistic(spark, prepared, str(tmp_path), candidates)
    assert_rows_equal(
        trials.select("trial", "penalty", "is_best"),
        [(1, "l1", False), (2, "l2", True)],
    )
    assert any(
        load_model(get_latest_output(spark, str(tmp_path))).importances().values()
    )


def test_provider_classifier_aggregates_features_and_fits_on_train_split(
    spark, medium_dir, tmp_path
):
    predictions = providers.classify_providers(spark, medium_dir, str(tmp_path))
    features_sql = f"""{WITH_SOURCES}
    SELECT cohort, provider, any_value({LABEL}),
        count(*) FILTER (claim_type = 'Inpatient'), count(*) FILTER (claim_type = 'Outpatient'),
        count(DISTINCT bene_id), coalesce(avg(insc_claim_amt_reimbursed), 0),
        coalesce(avg(claim_end_dt - claim_start_dt), 0), coalesce(avg(age), 0),
        coalesce(avg(chronic_count), 0)
    FROM (SELECT * EXCLUDE (potential_fraud) FROM merged)
    FULL JOIN providers USING (cohort, provider) GROUP BY ALL"""
    assert_rows_equal(
        predictions.select(predictions.columns[:10]), query(medium_dir, features_sql)
    )

    pdf = predictions.toPandas()
    assert (pdf.split.isna() == pdf.label.isna()).all()
    for _, group in pdf.groupby("label"):
        assert (group.split == "test").sum() == round(0.2 * len(group))
    design = np.column_stack([np.log1p(pdf.iloc[:, 3:10].clip(0)), np.ones(len(pdf))])
    train = design[pdf.split == "train"]
    labels = pdf.label[pdf.split == "train"].to_numpy()
    weights = np.zeros(8)
    penalty = np.diag([1.0] * 7 + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-train @ weights))
        hessian = (train.T * p * (1 - p)) @ train + penalty
        weights -= np.linalg.solve(hessian, train.T @ (p - labels) + penalty @ weights)
    expected = 1 / (1 + np.exp(-design @ weights))
    assert pdf.probability.to_numpy() == pytest.approx(expected, abs=0.005)
    assert get_latest_output(spark, str(tmp_path)).read("metrics").first().roc_auc > 0.7


def test_provider_predictions_are_null_for_single_class(spark, tmp_path):
    tables = {
        "providers_labelled": [{"provider": "P", "potential_fraud": "No"}],
        "outpatient_unlabelled": [{"claim_id": "C", "bene_id": "B", "provider": "P"}],
    }
    predictions = providers.classify_providers(
        spark, made_up.write_tables(tmp_path, tables)
    )
    expected = [
        ("labelled", "P", 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, "train", None, None),
        ("unlabelled", "P", None, 0, 1, 1, 0.0, 0.0, 0.0, 0.0, None, None, None),
    ]
    assert_rows_equal(predictions, expected)
