"""Jobs that evaluate and ensemble the four external screening models logged in ``claim_scores``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.metrics import (
    CONFUSION_COUNTS,
    agreement_metrics,
    binary_metrics,
)
from claimspark.functions.people import total_reimbursement
from claimspark.functions.values import fraud_label, mean_probability, predicted_class
from claimspark.operators.evaluation import (
    FRAUD_SUMS,
    unpivot_model_columns,
    class_counts,
    confusion_matrix,
    summarize_fraud_amounts,
    probability_scorecard,
    report_lines,
    metrics_by_threshold,
    with_prediction,
)
from claimspark.operators.joins import with_salt
from claimspark.operators.merging import (
    claims_with_label,
    claims_with_scores,
    join_beneficiaries,
    join_provider_labels,
)
from claimspark.operators.providers import rank_by_flagged_amount
from claimspark.operators.rows import fill_missing_combinations
from claimspark.operators.sketches import estimate_roc_auc
from claimspark.schema import LABELLED, SCREENING_MODELS
from claimspark.sources.tables import Sources

PROBABILITY_COLUMNS = {model: f"prob_{model}" for model in SCREENING_MODELS}
PREDICTION_COLUMNS = tuple(f"pred_{model}" for model in SCREENING_MODELS)
SOFT_VOTE_COLUMNS = ("prob_forest", "prob_logistic", "prob_boosted")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored claims with label, per-model 0/1 predictions and total patient reimbursement."""
    sources = Sources(spark, data_dir)
    claims = sources.claims(LABELLED)
    scored = claims_with_scores(with_salt(claims), sources.table("claim_scores"))
    scored = join_beneficiaries(scored, sources.beneficiaries(LABELLED), origin=claims)
    scored = join_provider_labels(scored, sources.providers(LABELLED), origin=claims)
    return with_predictions(scored).select(
        "claim_type",
        "claim_id",
        "provider",
        fraud_label("potential_fraud").alias("label"),
        *PREDICTION_COLUMNS,
        total_reimbursement().alias("tot_reimburse"),
    )


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the forest, logistic and boosted probabilities per claim and add a prediction."""
    scores = Sources(spark, data_dir).table("claim_scores")
    ensemble_scores = scores.select(
        "claim_id", mean_probability(SOFT_VOTE_COLUMNS).alias("probability")
    )
    return with_prediction(ensemble_scores)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion counts and derived metrics, including kappa and MCC."""
    counts = _confusion_by_model(Sources(spark, data_dir))
    return counts.withColumns({**binary_metrics(), **agreement_metrics()})


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy and its per-class and averaged precision, recall and F1."""
    return report_lines(_confusion_by_model(Sources(spark, data_dir)))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual, predicted and correctly predicted rows per model and class."""
    return class_counts(_confusion_by_model(Sources(spark, data_dir)))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and log loss."""
    scored = unpivot_model_columns(
        labelled_scores(Sources(spark, data_dir)), PROBABILITY_COLUMNS, ["label"]
    )
    metrics = probability_scorecard(scored, ["model"]).select(
        "model",
        (F.col("tp") + F.col("fn")).alias("positives"),
        (F.col("tn") + F.col("fp")).alias("negatives"),
        "roc_auc",
        "log_loss",
    )
    return _fill_missing_models(metrics, zero=["positives", "negatives"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.001, without sorting the score log."""
    scored = unpivot_model_columns(
        labelled_scores(Sources(spark, data_dir)), PROBABILITY_COLUMNS, ["label"]
    )
    return _fill_missing_models(
        estimate_roc_auc(scored, ["model"]), zero=["positives", "negatives"]
    )


def monetary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum annual patient reimbursement over each model's detected and missed fraud claims."""
    scored = with_prediction(_scores_with_amounts(Sources(spark, data_dir)))
    return _fill_missing_models(
        summarize_fraud_amounts(scored, "amount", ["model"]), zero=FRAUD_SUMS
    )


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves for threshold selection.

    Includes the detected fraud amount at each threshold.
    """
    return metrics_by_threshold(
        _scores_with_amounts(Sources(spark, data_dir)), "amount", ["model"]
    )


def rank_suspect_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers for audit by total reimbursement on claims flagged by the soft vote."""
    sources = Sources(spark, data_dir)
    ensemble_scores = soft_vote(spark, data_dir).dropna(subset="probability")
    ranked = rank_by_flagged_amount(
        claims_with_scores(sources.claims(LABELLED), ensemble_scores)
    )
    provider_labels = sources.providers(LABELLED).select("provider", "potential_fraud")
    return ranked.join(provider_labels, "provider", "left")


def labelled_scores(sources: Sources) -> DataFrame:
    """Return the claims that have both a label and an entry in the score log."""
    claims = sources.claims(LABELLED)
    scored = claims_with_scores(with_salt(claims), sources.table("claim_scores"))
    return claims_with_label(scored, sources.providers(LABELLED), origin=claims)


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add each screening model's 0/1 prediction, which is null where the model failed."""
    prediction_exprs = (
        predicted_class(F.col(column)) for column in PROBABILITY_COLUMNS.values()
    )
    return scores.withColumns(
        dict(zip(PREDICTION_COLUMNS, prediction_exprs, strict=True))
    )


def _scores_with_amounts(sources: Sources) -> DataFrame:
    beneficiaries = sources.beneficiaries(LABELLED)
    enriched = join_beneficiaries(
        labelled_scores(sources), beneficiaries, origin=sources.claims(LABELLED)
    )
    enriched = enriched.withColumn("amount", total_reimbursement())
    return unpivot_model_columns(enriched, PROBABILITY_COLUMNS, ["label", "amount"])


def _confusion_by_model(sources: Sources) -> DataFrame:
    scored = with_prediction(
        unpivot_model_columns(labelled_scores(sources), PROBABILITY_COLUMNS, ["label"])
    )
    return _fill_missing_models(
        confusion_matrix(scored, ["model"]), zero=CONFUSION_COUNTS
    )


def _fill_missing_models(report: DataFrame, zero: Sequence[str]) -> DataFrame:
    return fill_missing_combinations(report, {"model": SCREENING_MODELS}, zero)
