"""The training set and the learner and model interfaces shared by all classifiers."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.concurrency import run_concurrently
from claimspark.models.packing import store_packed
from claimspark.operators.checks import DataQualityError
from claimspark.operators.rows import union_all, union_tagged
from claimspark.operators.splits import (
    FOLDS,
    stratified_fold_boundaries,
    stratified_sample,
    with_random_keys,
)
from claimspark.sources.workspace import stage

ROW_KEY = ("draw", "label")
# Sentinel for the held-out fold: hold nothing out and fit on all folds.
NO_FOLD = -1
NO_TRAINING_ROWS_MESSAGE = "there are no labelled rows to train on"


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit does not converge."""


class Model(Protocol):
    """A fitted classifier."""

    def score(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add the predicted fraud probability to rows containing the feature columns."""


class Learner(ABC):
    """A classification algorithm configured with its hyperparameters."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Model:
        """Fit on the training set."""

    @property
    def trial_rows(self) -> int | None:
        """The row limit for this learner's hyperparameter search trials, or None for no limit."""
        return None

    def fit_without(self, folds: Sequence[int], training: TrainingSet) -> list[Model]:
        """Fit one model per held-out fold. Override if fits can share passes over the data."""

        def fit(fold: int) -> Model:
            train_split, _ = training.split_off(fold)
            return self.fit(train_split) if train_split.size else _EmptyFitModel()

        return run_concurrently(training.spark, [partial(fit, fold) for fold in folds])

    @classmethod
    def score_folds(cls, learners: Sequence[Self], training: TrainingSet) -> DataFrame:
        """Return each row's out-of-fold ``probability`` per learner, indexed by ``setting``."""

        def score(learner: Learner) -> DataFrame:
            return training.score_held_out(
                learner.fit_without(training.folds, training)
            )

        scores = run_concurrently(
            training.spark, [partial(score, learner) for learner in learners]
        )
        return union_tagged("setting", dict(enumerate(scores)))

    @classmethod
    def score_trials(cls, learners: Sequence[Self], sample: TrainingSet) -> DataFrame:
        """Run `score_folds` on a sample of at most `trial_rows` rows."""
        return cls.score_folds(learners, sample)


class _EmptyFitModel:
    """Fallback model for an empty training set. Always predicts 0.5."""

    def score(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        return rows.withColumn(output, F.lit(0.5))


def feature_sql_exprs(features: Sequence[str]) -> list[str]:
    """Return SQL expressions that cast the features to double and replace nulls with 0."""
    return [f"coalesce(double(`{name}`), 0d)" for name in features]


def feature_array(features: Sequence[str]) -> Column:
    """Combine `feature_sql_exprs` into one array column."""
    return F.expr(f"array({', '.join(feature_sql_exprs(features))})")


@dataclass(frozen=True)
class TrainingSet:
    """Materialised, labelled feature rows assigned to folds. Fits do not depend on partitioning.

    ``drawn`` contains the rows of all folds, including held-out ones, and ``sizes`` holds their
    row counts by fold and label.
    """

    drawn: DataFrame
    features: tuple[str, ...]
    sizes: Mapping[tuple[int, int], int]
    folds: Sequence[int]
    _derived: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], num_folds: int = FOLDS
    ) -> TrainingSet:
        """Build from rows with a ``label``. Rows with a ``draw`` must already be materialised.

        Folds are stratified unless the input already has a ``fold`` column.
        """
        if "draw" not in rows.columns:
            passthrough_cols = [
                name for name in ("claim_id", "label", "fold") if name in rows.columns
            ]
            rows = stage(with_random_keys(rows.select(*passthrough_cols, *features)))
        if "fold" in rows.columns:
            sizes = {
                row[:2]: row[2]
                for row in rows.groupBy("fold", "label").count().collect()
            }
        else:
            bounds = stratified_fold_boundaries(rows, num_folds)
            rows = rows.withColumn("fold", bounds.pile())
            sizes = {
                (fold, label): bounds.sizes[label][fold]
                for label in bounds.sizes
                for fold in range(num_folds)
            }
        if not sizes:
            raise DataQualityError(NO_TRAINING_ROWS_MESSAGE)
        return cls(
            rows.select(*ROW_KEY, "fold", *features),
            tuple(features),
            sizes,
            range(num_folds),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying DataFrame."""
        return self.drawn.sparkSession

    @property
    def rows(self) -> DataFrame:
        """The training rows, excluding held-out folds."""
        has_all_rows = self.size == sum(self.sizes.values())
        return (
            self.drawn
            if has_all_rows
            else self.drawn.where(F.col("fold").isin(list(self.folds)))
        )

    @property
    def size(self) -> int:
        """The number of `rows`."""
        return sum(size for (fold, _), size in self.sizes.items() if fold in self.folds)

    @property
    def packed(self) -> DataFrame:
        """The fold, label, draw and features of ``drawn``, checkpointed once for Python workers."""
        rows = self.drawn.select(
            "fold", "label", "draw", feature_array(self.features).alias("row")
        )
        return self.derive("packed", partial(store_packed, rows))

    def other_folds(self, fold: int) -> list[int]:
        """Return all folds except ``fold``."""
        return [other for other in self.folds if other != fold]

    def split_off(self, fold: int) -> tuple[TrainingSet, DataFrame]:
        """Return the training set without ``fold``, and the held-out rows."""
        return replace(self, folds=self.other_folds(fold)), self.rows.where(
            F.col("fold") == fold
        )

    def sample(self, max_rows: int | None) -> TrainingSet:
        """Return a stratified sample of ``drawn`` capped at ``max_rows``, or self if it fits."""
        if max_rows is None or sum(self.sizes.values()) <= max_rows:
            return self

        def build_sample() -> TrainingSet:
            return TrainingSet.of(
                stage(stratified_sample(self.drawn, max_rows)), self.features
            )

        return replace(
            self.derive(("sample", max_rows), build_sample), folds=self.folds
        )

    def derive[T](self, key: Hashable, compute: Callable[[], T]) -> T:
        """Compute a value from ``drawn`` once and cache it for all learners and folds."""
        with self._derived.setdefault(("lock", key), threading.Lock()):
            if key not in self._derived:
                self._derived[key] = compute()
            return self._derived[key]

    def score_held_out(self, models: Sequence[Model]) -> DataFrame:
        """Return each row's ``probability`` from the model corresponding to its fold."""

        def score(model: Model, fold: int) -> DataFrame:
            return model.score(self.split_off(fold)[1]).select(
                "fold", *ROW_KEY, "probability"
            )

        tasks = [partial(score, *pair) for pair in zip(models, self.folds, strict=True)]
        return union_all(run_concurrently(self.spark, tasks))
