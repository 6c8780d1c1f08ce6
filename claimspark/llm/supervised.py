"""Training sample selection and logistic regression shared by the document classifiers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.documents import text_or_empty
from claimspark.models.logistic import LogisticLearner
from claimspark.operators.joins import broadcast_if_small
from claimspark.sources.workspace import checkpoint

MAX_FIT_ROWS = 20_000
_FIT_PARTITIONS = 6


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return their ``text`` and 0/1 ``label``.

    Null labels and ids are dropped. Texts are deduplicated, and conflicting labels resolve to 1.
    Partitioning and row order are independent of the input layout, so fitting is reproducible.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    ids = (
        int_labels.where("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched = ids.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = broadcast_if_small(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sampled, "doc_id")
    deduped = texts.groupBy("text").agg(F.max("label").alias("label"))
    partition_id = F.pmod(F.xxhash64("text"), F.lit(_FIT_PARTITIONS)).cast("int")
    return checkpoint(
        deduped.repartitionById(_FIT_PARTITIONS, partition_id).sortWithinPartitions(
            "text"
        )
    )


def prior_log_odds(sample: DataFrame) -> tuple[float, bool]:
    """Return the smoothed log odds of label 1 and whether both labels are present.

    An empty sample gives odds of 1 to 2, so that nothing is predicted positive.
    """
    counts = {0: 0, 1: 0} | dict(sample.groupBy("label").count().collect())
    return math.log((counts[1] + 0.5) / (counts[0] + 1)), all(counts.values())


def fit_logistic(
    rows: DataFrame, penalty: float, lasso: bool
) -> tuple[list[float], float]:
    """Fit a logistic regression of the 0/1 ``label`` on the feature array ``values``.

    Returns the weights and intercept that minimise the total log loss plus ``penalty`` times a
    regularisation term: the L1 norm if ``lasso`` is set, which gives sparse weights, or half the
    squared L2 norm otherwise. Uses Newton's method and raises an error if it does not converge.
    """
    return LogisticLearner(1 / penalty, "l1" if lasso else "l2").fit_arrays(
        checkpoint(rows)
    )
