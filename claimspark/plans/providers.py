"""Provider-level classification job. Labels are per provider, so they cannot leak across splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.values import fraud_label, coalesce_zero
from claimspark.models.logistic import LogisticLearner
from claimspark.models.training import Learner, TrainingSet
from claimspark.operators.evaluation import probability_scorecard, with_prediction
from claimspark.operators.merging import join_beneficiaries
from claimspark.operators.providers import PROVIDER_METRICS, compute_provider_metrics
from claimspark.operators.rows import union_all
from claimspark.operators.splits import TEST, TRAIN, part, split_by_label
from claimspark.plans.training import fit_and_save
from claimspark.schema import LABELLED
from claimspark.sources.outputs import publish
from claimspark.sources.tables import Sources
from claimspark.sources.workspace import stage

_PROVIDER_KEYS = ["cohort", "provider"]


def classify_providers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = LogisticLearner(),
) -> DataFrame:
    """Fit a model on 80% of the labelled providers and score every provider.

    The features are seven log-transformed claim metrics per provider. The ``metrics`` output is
    computed on the held-out 20%. Predictions are null unless the training set has both classes.
    """
    log_features = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in PROVIDER_METRICS
    }
    providers = stage(
        _build_provider_features(Sources(spark, data_dir)).withColumns(log_features)
    )
    labelled = split_by_label(providers.dropna(subset="label"), key="provider")
    all_providers = union_all([labelled, providers.where(F.isnull("label"))])
    train = part(labelled, TRAIN)
    with publish(spark, output_dir) as output:
        if train.select("label").distinct().count() == 2:
            scored = fit_and_save(
                learner, TrainingSet.of(train, list(log_features)), output
            ).score(all_providers)
        else:
            scored = all_providers.withColumn("probability", F.lit(None).cast("double"))
        scored = scored.select(
            *_PROVIDER_KEYS, "label", *PROVIDER_METRICS, "split", "probability"
        )
        predictions = output.write("providers", with_prediction(scored))
        output.write("metrics", probability_scorecard(part(predictions, TEST)))
    return predictions


def _build_provider_features(sources: Sources) -> DataFrame:
    """Return the label and zero-filled metrics of each provider in the provider or claim tables."""
    claims = join_beneficiaries(
        sources.all_claims(), sources.both_cohorts("beneficiaries")
    )
    providers = compute_provider_metrics(claims).join(
        sources.both_cohorts("providers"), _PROVIDER_KEYS, "full"
    )
    label = F.when(F.col("cohort") == LABELLED, fraud_label("potential_fraud")).alias(
        "label"
    )
    return providers.select(
        *_PROVIDER_KEYS,
        label,
        *(coalesce_zero(name).alias(name) for name in PROVIDER_METRICS),
    )
