"""Full-batch logistic regression using Newton's method, batched over configurations and folds.

Each iteration is one Spark aggregation of the loss, gradient and Hessian of every unconverged fit.
A whole hyperparameter search therefore takes under ten passes over the data, like a single fit.
Partition sums are combined by tree reduction, so no single task receives all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from claimspark.functions.values import sigmoid
from claimspark.models.packing import store_packed, unpack_batches
from claimspark.models.training import (
    NO_FOLD,
    ROW_KEY,
    ConvergenceError,
    Learner,
    TrainingSet,
    feature_array,
    feature_sql_exprs,
)
from claimspark.operators.reduction import tree_reduce_by_key
from claimspark.shipping import ship_library

# A fit converges when a full step's predicted relative decrease in the objective is below this.
_TOLERANCE = 1e-6
# Rows summed per chunk, sized to fit in the CPU cache.
_ROWS_PER_CHUNK = 1000
# Minimum number of fits for which computing pairwise feature products once for all is faster.
_MIN_FITS_TO_SHARE = 16


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with coefficients for the unscaled features."""

    features: Sequence[str]
    weights: list[float]
    intercept: float

    def score(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add a column with the predicted fraud probability."""
        terms = map("{!r}D * {}".format, self.weights, feature_sql_exprs(self.features))
        return rows.withColumn(
            output, sigmoid(F.expr(" + ".join(terms)) + self.intercept)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's absolute coefficient."""
        return dict(zip(self.features, map(abs, self.weights), strict=True))


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Minimises ``c`` times the summed log loss plus a penalty on the unscaled weights.

    Fitting raises `ConvergenceError` if it does not converge within ``max_passes``.
    """

    c: float = 1.0
    penalty: Literal["l1", "l2"] = "l2"
    max_passes: int = 200

    def fit(self, training: TrainingSet) -> LogisticModel:
        """Fit on the full training set."""
        return self.fit_without([NO_FOLD], training)[0]

    def fit_without(
        self, folds: Sequence[int], training: TrainingSet
    ) -> list[LogisticModel]:
        """Fit one model per held-out fold, sharing passes over the data."""
        fitted = _fit_batch([(self, fold) for fold in folds], training).tolist()
        return [
            LogisticModel(training.features, coefs[:-1], coefs[-1]) for coefs in fitted
        ]

    def fit_arrays(self, rows: DataFrame) -> tuple[list[float], float]:
        """Fit weights and an intercept on materialised rows with a ``label`` and ``values`` array."""
        rows = rows.select(F.lit(0).alias("fold"), "label", "values")
        summary = Summarizer.metrics("mean", "std").summary(array_to_vector("values"))
        centres, scales = (stat.toArray() for stat in rows.agg(summary).first()[0])
        *weights, intercept = _minimize([(self, NO_FOLD)], rows, centres, scales)[
            0
        ].tolist()
        return weights, intercept

    @classmethod
    def score_folds(
        cls, learners: Sequence[LogisticLearner], training: TrainingSet
    ) -> DataFrame:
        """Fit all learners and folds in shared passes, then score held-out rows in one more."""
        fits = [(learner, fold) for fold in training.folds for learner in learners]
        weights = _fit_batch(fits, training).reshape(
            len(training.folds), len(learners), -1
        )
        weights_by_fold = dict(zip(training.folds, weights, strict=True))

        def predict_log_odds(folds: pa.Array, features: pa.Array) -> pa.Array:
            folds = folds.to_numpy()
            values = _column_to_numpy(features).T
            scores = np.empty((len(folds), len(learners)))
            for fold, coefs in weights_by_fold.items():
                scores[folds == fold] = (
                    values[folds == fold] @ coefs[:, :-1].T + coefs[:, -1]
                )
            offsets = np.arange(0, scores.size + 1, len(learners))
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        log_odds = F.arrow_udf(predict_log_odds, "array<double>")(
            "fold", feature_array(training.features)
        )
        rows = training.rows.select("fold", *ROW_KEY, log_odds.alias("each"))
        rows = rows.select("*", F.posexplode_outer("each").alias("setting", "log_odds"))
        probability = sigmoid(F.col("log_odds")).alias("probability")
        return rows.select("setting", "fold", *ROW_KEY, probability)


class _FitState:
    """Optimiser state for one fit, in standardised feature space (mean 0, variance 1)."""

    def __init__(self, learner: LogisticLearner, fold: int, scales: np.ndarray) -> None:
        inv_scales = np.append(1 / scales, 0.0)
        self.ridge = inv_scales**2 / learner.c * (learner.penalty == "l2")
        self.lasso = inv_scales / learner.c * (learner.penalty == "l1")
        self.setting = learner
        self.fold = fold
        self.objective = np.inf
        self.is_open = True
        self.accepted = self.weights = np.zeros(len(inv_scales))

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or halve the previous step if it increased the objective."""
        weights, size = self.weights, len(self.weights)
        objective = sums[0] + self.ridge @ weights**2 / 2 + self.lasso @ abs(weights)
        if objective > self.objective:
            self.weights = (self.accepted + weights) / 2
            return
        gradient = sums[1 : size + 1] + self.ridge * weights
        hessian = sums[size + 1 :].reshape(size, size)
        hessian = hessian + np.diag(self.ridge + 1e-9 * (1 + hessian[-1, -1]))
        if self.lasso.any():
            target = _solve_lasso(
                hessian, hessian @ weights - gradient, self.lasso, weights
            )
        else:
            target = weights - np.linalg.solve(hessian, gradient)
        predicted_decrease = gradient @ (weights - target) + self.lasso @ (
            abs(weights) - abs(target)
        )
        self.accepted, self.objective, self.weights = weights, objective, target
        self.is_open = predicted_decrease > _TOLERANCE * (1 + objective)


def _fit_batch(
    fits: Sequence[tuple[LogisticLearner, int]], training: TrainingSet
) -> np.ndarray:
    """Return the weights, with the intercept last, for each (learner, held-out fold) pair."""
    values = feature_array(training.features).alias("values")
    rows = store_packed(training.rows.select("fold", "label", values))
    return _minimize(fits, rows, *_feature_moments(rows))


def _minimize(
    fits: Sequence[tuple[LogisticLearner, int]],
    rows: DataFrame,
    centres: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Run the fits on plain or packed (fold, label, features) rows, given the feature moments."""
    num_partitions = rows.rdd.getNumPartitions()
    ship_library(rows.sparkSession)
    scales = np.where(scales > 1e-9 * abs(centres), scales, np.inf)

    states, passes = [_FitState(learner, fold, scales) for learner, fold in fits], 0
    while active := [state for state in states if state.is_open]:
        if exhausted := [
            state.setting for state in active if passes == state.setting.max_passes
        ]:
            raise ConvergenceError(f"{exhausted[0]} has not converged")
        points = [(state.fold, state.weights) for state in active]
        compute_derivatives = partial(_partition_derivatives, points, centres, scales)
        sums = rows.mapInArrow(compute_derivatives, "fit int, sums array<double>")
        sums = sums.withColumn("sums", array_to_vector("sums"))
        for fit_index, total in _sum_vectors(
            tree_reduce_by_key(sums, ["fit"], _sum_vectors, num_partitions)
        ).collect():
            active[fit_index].advance(total.toArray())
        passes += 1

    fitted = np.array([state.accepted for state in states])
    weights = fitted[:, :-1] / scales
    return np.column_stack([weights, fitted[:, -1] - weights @ centres])


def _feature_moments(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's mean and standard deviation by merging per-partition statistics."""
    stats_df = rows.mapInArrow(
        _partition_moments, "feature long, n long, mean double, squares double"
    )
    window = Window.partitionBy("feature")
    stats_df = stats_df.withColumn("rows", F.sum("n").over(window))
    stats_df = stats_df.withColumn(
        "centre", F.expr("sum(n * mean)").over(window) / F.col("rows")
    )
    stddev = F.expr(
        "sqrt(sum((squares + n * pow(mean - centre, 2)) / greatest(rows - 1, 1)))"
    )
    _, centres, scales = zip(
        *sorted(stats_df.groupBy("feature").agg(F.max("centre"), stddev).collect())
    )
    return np.array(centres), np.array(scales)


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count, mean and sum of squared deviations for each feature."""
    count, mean, squares = 0, 0.0, 0.0
    for batch in filter(len, unpack_batches(batches)):
        values = np.vstack(list(map(_column_to_numpy, batch.columns[2:])))
        delta = values.mean(axis=1) - mean
        batch_weight = len(batch) / (count + len(batch))
        squares += values.var(axis=1) * len(batch) + delta**2 * count * batch_weight
        count = count + len(batch)
        mean = mean + delta * batch_weight
    if count:
        count_columns = {
            "feature": np.arange(len(mean)),
            "n": np.full(len(mean), count),
        }
        yield pa.record_batch(count_columns | {"mean": mean, "squares": squares})


def _sum_vectors(groups: GroupedData) -> DataFrame:
    return groups.agg(Summarizer.sum(F.col("sums")).alias("sums"))


def _partition_derivatives(
    points: Sequence[tuple[int, np.ndarray]],
    centres: np.ndarray,
    scales: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's summed loss, gradient and Hessian as one flat array per point."""
    size = len(centres) + 1
    # Deduplicate fits with the same fold and weights; all configurations start at the same point.
    flat_points = [np.append(fold, weights) for fold, weights in points]
    distinct, inverse = np.unique(flat_points, axis=0, return_inverse=True)
    held_out = distinct[:, :1]
    weights = distinct[:, 1:].copy()
    upper_indices = np.triu_indices(size)
    losses = np.zeros(len(weights))
    gradients = np.zeros(weights.shape)
    triangles = np.zeros((len(weights), len(upper_indices[0])))
    for folds, labels, design in _iter_design_chunks(batches, centres, scales):
        train_mask = folds != held_out
        log_odds = weights @ design
        softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-abs(log_odds)))
        probability = np.exp(log_odds - softplus)
        losses += (train_mask * (softplus - labels * log_odds)).sum(axis=1)
        gradients += (train_mask * (probability - labels)) @ design.T
        _add_hessians(
            triangles,
            upper_indices,
            design,
            train_mask * probability * (1 - probability),
        )
    hessians = np.empty((len(weights), size, size))
    hessians[:, upper_indices[0], upper_indices[1]] = hessians[
        :, upper_indices[1], upper_indices[0]
    ] = triangles
    sums = np.column_stack([losses, gradients, hessians.reshape(len(weights), -1)])[
        inverse.ravel()
    ]
    yield pa.record_batch(
        {"fit": np.arange(len(points), dtype=np.int32), "sums": list(sums)}
    )


def _iter_design_chunks(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray, scales: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's folds, labels and scaled design matrix (a row per feature, then ones)."""
    for batch in unpack_batches(batches):
        folds, labels, *values = map(_column_to_numpy, batch.columns)
        values = np.vstack(values)
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            design = np.ones((len(centres) + 1, len(folds[chunk])))
            design[:-1] = (values[:, chunk] - centres[:, None]) / scales[:, None]
            yield folds[chunk], labels[chunk], design


def _add_hessians(
    triangles: np.ndarray,
    upper_indices: tuple,
    design: np.ndarray,
    curvatures: np.ndarray,
) -> None:
    """Add a chunk's contribution to the upper triangle of each fit's Hessian, in place."""
    if len(curvatures) < _MIN_FITS_TO_SHARE:
        for triangle, curvature in zip(triangles, curvatures, strict=True):
            weighted_design = design * np.sqrt(curvature)
            triangle += (weighted_design @ weighted_design.T)[upper_indices]
        return
    products = np.empty((triangles.shape[1], design.shape[1]))
    start = 0
    for i, feature_row in enumerate(design):
        stop = start + len(design) - i
        np.multiply(design[i:], feature_row, out=products[start:stop])
        start = stop
    triangles += curvatures @ products.T


def _column_to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to NumPy. Equal-length lists give one row per list position."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1).T
    return column.to_numpy()


def _solve_lasso(
    hessian: np.ndarray,
    linear: np.ndarray,
    lasso: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise w'Hw / 2 - linear'w + lasso'|w| by feature-sign search (Lee et al., 2007).

    With the signs fixed this is a linear system. Weights that would cross zero leave the active
    set, then the zero weight with the largest optimality violation enters it. Each such iteration
    lowers the objective, so no sign pattern repeats and the search terminates.
    """
    weights = initial_weights.copy()
    signs = np.sign(initial_weights) * (lasso > 0)
    best_objective = np.inf
    while True:
        active = (signs != 0) | (lasso == 0)
        target = np.zeros(len(linear))
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear - lasso * signs)[active]
        )
        if len(crossing := np.flatnonzero(target * signs < 0)):
            step_sizes = weights[crossing] / (weights - target)[crossing]
            weights += step_sizes.min() * (target - weights)
            weights[crossing[step_sizes.argmin()]] = signs[
                crossing[step_sizes.argmin()]
            ] = 0
            continue
        weights = target
        neg_gradient = linear - hessian @ target
        violation = np.where(active, 0, abs(neg_gradient) - lasso)
        objective = lasso @ abs(weights) - (linear + neg_gradient) @ weights / 2
        if violation.max() <= 1e-9 * hessian[-1, -1] or not objective < best_objective:
            return weights
        signs[violation.argmax()], best_objective = (
            np.sign(neg_gradient[violation.argmax()]),
            objective,
        )
