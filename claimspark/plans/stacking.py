"""Jobs that train a stacking meta-model on the predictions of the four screening models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.models.catalog import SVM_SETTINGS
from claimspark.models.persistence import save_model
from claimspark.models.stacking import (
    LogisticMetaLearner,
    MetaModel,
    SvmMetaLearner,
    VoteCounts,
    cross_validate_meta,
)
from claimspark.models.tuning import best_index
from claimspark.operators.evaluation import (
    basic_metrics,
    probability_scorecard,
    with_prediction,
)
from claimspark.operators.rows import literal_table
from claimspark.plans.screening import (
    PREDICTION_COLUMNS,
    labelled_scores,
    with_predictions,
)
from claimspark.sources.outputs import Output, publish
from claimspark.sources.tables import Sources

FIRST_TEST_YEAR = 2024


def stack_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Fit a logistic meta-model on predictions before ``first_test_year`` and score the rest."""
    with publish(spark, output_dir) as output:
        model, test_claims = _fit_on_temporal_split(
            LogisticMetaLearner(), data_dir, first_test_year, output
        )
        scored = test_claims.select(
            "claim_id", "label", model.probability().alias("probability")
        )
        scored = output.write("scores", with_prediction(scored))
        output.write("metrics", probability_scorecard(scored))
    return scored


def stack_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Fit a kernel SVM meta-model on predictions before ``first_test_year`` and score the rest."""
    with publish(spark, output_dir) as output:
        model, test_claims = _fit_on_temporal_split(
            SvmMetaLearner(), data_dir, first_test_year, output
        )
        score_exprs = (
            model.decision().alias("decision"),
            model.prediction().alias("prediction"),
        )
        scored = output.write(
            "scores", test_claims.select("claim_id", "label", *score_exprs)
        )
        output.write("metrics", basic_metrics(scored))
    return scored


def grid_search_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate all 36 SVM meta-model configurations, then refit and save the best.

    The claims are read once, regardless of the number of configurations and folds.
    """
    vote_counts = VoteCounts.of(
        _claims_with_predictions(spark, data_dir), PREDICTION_COLUMNS
    )
    cv_scores = [cross_validate_meta(learner, vote_counts) for learner in SVM_SETTINGS]
    best_learner = SVM_SETTINGS[best_index(cv_scores)]
    trials = literal_table(
        spark,
        (
            (
                learner.kernel,
                learner.degree,
                learner.c,
                learner.gamma,
                cv_f1,
                learner == best_learner,
            )
            for learner, cv_f1 in zip(SVM_SETTINGS, cv_scores, strict=True)
        ),
        "kernel string, degree int, c double, gamma string, cv_f1 double, is_best boolean",
    )
    with publish(spark, output_dir) as output:
        save_model(best_learner.fit(vote_counts), output)
        return output.write("trials", trials)


def _claims_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_predictions(labelled_scores(Sources(spark, data_dir))).dropna(
        subset=PREDICTION_COLUMNS
    )


def _fit_on_temporal_split(
    learner: LogisticMetaLearner | SvmMetaLearner,
    data_dir: str,
    first_test_year: int,
    output: Output,
) -> tuple[MetaModel, DataFrame]:
    """Fit and save the meta-model, and return it with the test claims.

    If the training data lacks either class, the model is not saved and the test set is empty.
    """
    claims = _claims_with_predictions(output.spark, data_dir)
    is_test = F.year("scored_at") >= first_test_year
    vote_counts = VoteCounts.of(claims.where(~is_test), PREDICTION_COLUMNS)
    model = learner.fit(vote_counts)
    if vote_counts.has_both_labels:
        save_model(model, output)
    return model, claims.where(is_test & F.lit(vote_counts.has_both_labels))
