"""Meta-models that learn how to combine the 0/1 votes of base models.

Four base models produce only 16 vote patterns, so one Spark aggregation counting rows by label and
pattern gives sufficient statistics for any number of claims. Fitting on those counts is exact, even
with kernels. The result is one decision value per pattern, which scoring looks up in an array
literal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions.values import literal_array, sigmoid
from claimspark.operators.splits import FOLDS

MAX_VOTERS = 8

# Approximate the hinge loss with progressively less smoothing.
_HINGE_SMOOTHING_SCHEDULE = np.geomspace(1, 1e-6, 13)
# Stop after this many iterations without improvement; further steps are only rounding noise.
_PATIENCE = 50
_RESOLUTION = 1e-14
_FINAL_TOLERANCE = 1e-10


@dataclass(frozen=True)
class VoteCounts:
    """Row counts indexed as ``counts[label, pattern]``; bit i of a pattern is voter i's vote."""

    voters: Sequence[str]
    counts: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, voters: Sequence[str]) -> VoteCounts:
        """Count rows by ``label`` and vote pattern, skipping those with a null label or vote."""
        if len(voters) > MAX_VOTERS:
            raise ValueError(f"at most {MAX_VOTERS} voters can be stacked")
        counts_df = (
            rows.groupBy("label", _pattern(voters).alias("pattern")).count().dropna()
        )
        counts = np.zeros((2, 2 ** len(voters)), dtype=np.int64)
        for label, pattern, count in counts_df.collect():
            counts[label, pattern] = count
        return cls(tuple(voters), counts)

    @property
    def patterns(self) -> np.ndarray:
        """The vote matrix, with one row per pattern."""
        return (
            np.arange(self.counts.shape[1])[:, None] >> np.arange(len(self.voters))
        ) % 2.0

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present."""
        return bool(self.counts.sum(axis=1).all())

    def folds(self, num_folds: int = FOLDS) -> Iterator[tuple[VoteCounts, VoteCounts]]:
        """Yield (training, held-out) counts per fold, assigning each label's rows round-robin."""
        ends = self.counts.cumsum(axis=1)
        for fold in range(num_folds):
            offset = num_folds - 1 - fold
            held_out = (ends + offset) // num_folds - (
                ends - self.counts + offset
            ) // num_folds
            yield VoteCounts(self.voters, self.counts - held_out), VoteCounts(
                self.voters, held_out
            )


@dataclass(frozen=True)
class MetaModel:
    """A lookup table of decision values by vote pattern. Positive values predict fraud."""

    voters: Sequence[str]
    decisions: list[float]

    def decision(self) -> Column:
        """Look up the decision value for each row's vote pattern."""
        return literal_array(self.decisions)[_pattern(self.voters)]

    def prediction(self) -> Column:
        """Return 1 for a positive decision value, otherwise 0."""
        return (self.decision() > 0).cast("int")

    def probability(self) -> Column:
        """Return the fraud probability. Decision values are log odds only for logistic models."""
        return sigmoid(self.decision())

    def f1(self, votes: VoteCounts) -> float:
        """Compute the F1 score of the fraud class from vote counts."""
        false_positives, true_positives = votes.counts[
            :, np.array(self.decisions) > 0
        ].sum(axis=1)
        denominator = votes.counts[1].sum() + true_positives + false_positives
        return float(2 * true_positives / denominator) if denominator else 0.0


@dataclass(frozen=True)
class LogisticMetaLearner:
    """Logistic regression on the votes, with an L2 penalty and an unpenalised intercept."""

    c: float = 1.0

    def fit(self, votes: VoteCounts) -> MetaModel:
        """Minimise ``c`` times the summed log loss plus half the squared weights."""
        return _fit_margins(votes, votes.patterns, self.c, target=0.0, roundings=[1.0])


@dataclass(frozen=True)
class SvmMetaLearner:
    """A soft-margin support vector classifier on the votes."""

    kernel: Literal["rbf", "poly"] = "rbf"
    degree: int = 3
    c: float = 1.0
    gamma: Literal["scale", "auto"] = "scale"

    def gram_matrix(self, votes: VoteCounts) -> np.ndarray:
        """Compute the kernel for every pair of vote patterns."""
        patterns = votes.patterns
        gamma = 1 / len(votes.voters)
        if self.gamma == "scale":
            pattern_counts = votes.counts.sum(axis=0)
            mean_vote = (
                patterns.mean(axis=1) @ pattern_counts / max(pattern_counts.sum(), 1)
            )
            gamma = gamma / (mean_vote * (1 - mean_vote)) if 0 < mean_vote < 1 else 1.0
        if self.kernel == "poly":
            return (gamma * patterns @ patterns.T) ** self.degree
        return np.exp(-gamma * ((patterns[:, None] - patterns) ** 2).sum(axis=2))

    def fit(self, votes: VoteCounts) -> MetaModel:
        """Minimise the hinge loss in the kernel's explicit feature space."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.gram_matrix(votes))
        features = eigenvectors * np.sqrt(eigenvalues.clip(min=0))
        return _fit_margins(
            votes, features, self.c, target=1.0, roundings=_HINGE_SMOOTHING_SCHEDULE
        )


def cross_validate_meta(
    learner: LogisticMetaLearner | SvmMetaLearner, votes: VoteCounts
) -> float:
    """Return a meta-learner's mean F1 score over stratified folds of the vote counts."""
    return fmean(learner.fit(train).f1(held_out) for train, held_out in votes.folds())


def _pattern(voters: Sequence[str]) -> Column:
    return sum(F.shiftleft(voter, bit) for bit, voter in enumerate(voters))


def _fit_margins(
    votes: VoteCounts,
    features: np.ndarray,
    c: float,
    target: float,
    roundings: Sequence[float],
) -> MetaModel:
    """Fit a linear decision function with the loss r * ln(1 + exp((target - margin) / r)).

    Target 0 and r = 1 give the log loss; target 1 approaches the hinge loss as smoothing r shrinks.
    """
    if not votes.has_both_labels:
        constant_decision = 1.0 if votes.counts[1].any() else -1.0
        return MetaModel(votes.voters, [constant_decision] * len(features))
    design = np.column_stack([features, np.ones(len(features))])
    signed_design = np.vstack([-design, design])
    costs = c * votes.counts.ravel()
    weights = np.zeros(design.shape[1])
    for smoothing in roundings:
        tolerance = _FINAL_TOLERANCE if smoothing == roundings[-1] else smoothing / 10
        weights = _newton_minimize(
            signed_design, costs, target, smoothing, weights, tolerance
        )
    return MetaModel(votes.voters, (design @ weights).tolist())


def _newton_minimize(
    signed_design: np.ndarray,
    costs: np.ndarray,
    target: float,
    smoothing: float,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    penalty_mask = np.append(np.ones(len(weights) - 1), 0.0)

    def residuals(w: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, (signed_design @ w - target) / smoothing))

    def gradient(w: np.ndarray) -> np.ndarray:
        return penalty_mask * w - signed_design.T @ (costs * residuals(w))

    def objective(w: np.ndarray) -> float:
        losses = smoothing * np.logaddexp(0, (target - signed_design @ w) / smoothing)
        return penalty_mask @ w**2 / 2 + costs @ losses

    best, stalled_steps = np.inf, 0
    while stalled_steps < _PATIENCE:
        curvature = costs * residuals(weights) * (1 - residuals(weights)) / smoothing
        # Factor the Hessian's square root so the penalty isn't rounded away with billions of rows.
        hessian_root = np.vstack(
            [np.sqrt(curvature)[:, None] * signed_design, np.diag(penalty_mask + 1e-6)]
        )
        r_factor = np.linalg.qr(hessian_root, mode="r")
        step = -np.linalg.solve(
            r_factor, np.linalg.solve(r_factor.T, gradient(weights))
        )
        while abs(step).max() > tolerance and gradient(weights + step) @ step > 0:
            step /= 2
        weights = weights + step
        if abs(step).max() <= tolerance:
            break
        value = objective(weights)
        best, stalled_steps = (
            (value, 0)
            if value < best * (1 - _RESOLUTION)
            else (best, stalled_steps + 1)
        )
    return weights
