"""An interpretable text quality classifier based on RuleFit (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics, and each root-to-node path becomes a
conjunctive rule. Lasso logistic regression selects a sparse subset of the rules, which is compiled
into a single Spark column expression, so scoring needs no model object on the executors.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm.supervised import (
    MAX_FIT_ROWS,
    prior_log_odds,
    fit_logistic,
    labelled_sample,
)
from claimspark.llm.text_statistics import STATISTICS, text_statistics
from claimspark.sources.workspace import checkpoint, create_scratch_folder

NUM_TREES = 24
MAX_CONDITIONS = 4
PENALTY = 0.5


class Condition(NamedTuple):
    """A threshold comparison on a statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def sql(self, stats_col: str) -> str:
        """Render the condition as a SQL predicate on the struct column ``stats_col``."""
        return f"`{stats_col}`.{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


class Split(NamedTuple):
    """A decision tree split. Rows whose statistic exceeds the threshold go to ``right``."""

    tree: int
    node: int
    statistic: str
    threshold: float
    left: int
    right: int


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log odds of high quality as an intercept plus the weights of matching rules."""

    weights: Mapping[Rule, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_fit_rows: int = MAX_FIT_ROWS,
    ) -> RuleEnsemble:
        """Fit the model on up to ``max_fit_rows`` labelled documents.

        If either class is missing, the model has no rules and predicts the smoothed positive rate.
        """
        sample = labelled_sample(docs, labels, label, max_fit_rows)
        log_odds, has_both_labels = prior_log_odds(sample)
        stats_df = checkpoint(
            sample.select("label", text_statistics().alias("statistics"))
        )
        rules = _generate_rules(stats_df) if has_both_labels else []
        if not rules:
            return cls({}, log_odds)
        features = F.array(
            *(_rule_predicate(rule, "statistics").cast("double") for rule in rules)
        )
        train_df = stats_df.select("label", features.alias("values"))
        weights, intercept = fit_logistic(train_df, PENALTY, lasso=True)
        return cls(
            {rule: weight for rule, weight in zip(rules, weights) if weight}, intercept
        )

    def probability(self, stats_col: str) -> Column:
        """Build the probability expression over the `text_statistics` struct in ``stats_col``."""
        terms = [
            F.when(_rule_predicate(rule, stats_col), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def score(self, docs: DataFrame, output: str = "score") -> DataFrame:
        """Add or overwrite the ``output`` column with each text's probability of high quality.

        Null texts are scored as empty strings, and long texts are not truncated. Duplicate rows get
        the same score, and empty input yields empty output.
        """
        stats_df = docs.withColumn(output, text_statistics())
        return stats_df.withColumn(output, self.probability(output))

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{name} {'>' if above else '<='} {threshold:.4g}"
                for name, above, threshold in rule
            )
            for rule, weight in ranked
        ]


def tree_paths(splits: Iterable[Split]) -> Iterator[Rule]:
    """Yield the path to each non-root node as a rule. A child's ID must exceed its parent's."""
    paths: dict[tuple[int, int], dict[tuple[str, bool], Condition]] = {}
    for tree, node, statistic, threshold, *children in sorted(splits):
        for above, child in zip((False, True), children, strict=True):
            # A deeper bound on the same statistic and direction is tighter, so it takes precedence.
            bound = {(statistic, above): Condition(statistic, above, threshold)}
            paths[tree, child] = paths.get((tree, node), {}) | bound
            yield tuple(sorted(paths[tree, child].values()))


def _generate_rules(stats_df: DataFrame) -> list[Rule]:
    features = array_to_vector(
        F.array(*(F.col("statistics")[name] for name in STATISTICS))
    )
    forest = RandomForestClassifier(
        numTrees=NUM_TREES,
        maxDepth=MAX_CONDITIONS,
        maxBins=256,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    path = f"{create_scratch_folder(stats_df.sparkSession)}/forest"
    forest.fit(stats_df.select("label", features.alias("features"))).save(path)
    nodes = stats_df.sparkSession.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*"
    )
    splits = nodes.where(F.col("leftChild") >= 0).select(
        "treeID",
        "id",
        F.lit(list(STATISTICS))[F.col("split.featureIndex")],
        F.col("split.leftCategoriesOrThreshold")[0],
        "leftChild",
        "rightChild",
    )
    return sorted(set(tree_paths(map(Split._make, splits.collect()))))


def _rule_predicate(rule: Rule, stats_col: str) -> Column:
    return F.expr(" and ".join(condition.sql(stats_col) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    while len(terms) > 1:
        terms = [
            reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
        ]
    return terms[0]
