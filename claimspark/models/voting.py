"""Classifier ensembles: concurrent fitting, scoring, soft voting and stacking."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.concurrency import run_concurrently
from claimspark.functions.values import mean_probability, predicted_class
from claimspark.models.stacking import MetaModel
from claimspark.models.training import ROW_KEY, Learner, Model, TrainingSet
from claimspark.models.tuning import Trial
from claimspark.operators.evaluation import basic_metrics, with_prediction


def fit_all(learners: Mapping[str, Learner], training: TrainingSet) -> dict[str, Model]:
    """Fit all learners concurrently on the same training set."""
    tasks = [partial(learner.fit, training) for learner in learners.values()]
    return dict(zip(learners, run_concurrently(training.spark, tasks), strict=True))


def score_all(models: Mapping[str, Model], rows: DataFrame) -> DataFrame:
    """Add one probability column per model, named after the model."""
    for name, model in models.items():
        rows = model.score(rows, name)
    return rows


def predict_all(models: Mapping[str, Model], rows: DataFrame) -> DataFrame:
    """Add one 0/1 prediction column per model, named after the model."""
    predictions = {name: predicted_class(F.col(name)) for name in models}
    return score_all(models, rows).withColumns(predictions)


def soft_vote_cv_f1(trials: Mapping[str, Trial]) -> float:
    """Compute the cross-validated F1 of a soft vote over trials that used the same folds.

    Averages the stored out-of-fold probabilities. This is equivalent to cross-validating
    `SoftVote`, but avoids refitting its members.
    """
    join_keys = [*ROW_KEY, "fold"]
    scores = (
        trial.scores.withColumnRenamed("probability", name)
        for name, trial in trials.items()
    )
    joined_df = reduce(lambda left, right: left.join(right, join_keys), scores)
    voted_df = with_prediction(
        joined_df.withColumn("probability", mean_probability(list(trials)))
    )
    num_folds = max(len(trial.by_fold) for trial in trials.values())
    return basic_metrics(voted_df, ["fold"]).agg(F.sum("f1")).first()[0] / num_folds


@dataclass(frozen=True)
class SoftVoteModel:
    """A fitted ensemble that averages its members' probabilities."""

    members: Mapping[str, Model]

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the mean of the members' probabilities as ``output_col``."""
        models = {
            f"_{output_col}_{name}": model for name, model in self.members.items()
        }
        scored_df = score_all(models, rows)
        return scored_df.withColumn(output_col, mean_probability(list(models))).drop(
            *models
        )


@dataclass(frozen=True)
class SoftVote(Learner):
    """A soft-voting ensemble that implements `Learner` so it can be cross-validated."""

    members: Mapping[str, Learner]

    def fit(self, training: TrainingSet) -> SoftVoteModel:
        """Fit all members."""
        return SoftVoteModel(fit_all(self.members, training))


@dataclass(frozen=True)
class Stack:
    """A stacking ensemble of base models and meta-models fitted on their predictions."""

    base: Mapping[str, Model]
    meta: Mapping[str, MetaModel]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add one 0/1 prediction column per base model and meta-model, named after the model."""
        meta_predictions = {
            name: model.prediction() for name, model in self.meta.items()
        }
        return predict_all(self.base, rows).withColumns(meta_predictions)
