"""Audit of document filter interactions: what each filter removes at every step of every order.

The texts are scanned once. Only the set of filters a document fails matters, so the corpus is
aggregated to counts per part and failure bitmask; each such group is a *cell*. A recursive CTE then
extends each order prefix with every unused filter, tracks the applied filters as a bitmask, and
sums each step's metrics from the cells. Prefixes shared by several orders are computed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.values import folded_literal, coalesce_zero
from claimspark.llm.documents import WORD_PATTERN, text_or_empty
from claimspark.operators.joins import join_lookup, with_salt
from claimspark.sources.workspace import checkpoint, stage

# Document counts per cell: total, labelled good and labelled toxic.
CELL_COUNTS = ("documents", "good", "toxic")

_REMOVED_HERE = "cell.mask & bit != 0 AND cell.mask & applied = 0"
# Maps each step metric to the count it sums and a predicate on cells. ``bit`` is the current
# filter, and ``applied`` is the bitmask of earlier filters.
_METRICS = {
    "kept": ("documents", "cell.mask & (applied | bit) = 0"),
    "removed": ("documents", _REMOVED_HERE),
    "redundant": ("documents", "cell.mask & bit != 0 AND cell.mask & applied != 0"),
    "unique_fails": ("documents", "cell.mask = bit"),
    "good_lost": ("good", _REMOVED_HERE),
    "toxic_lost": ("toxic", _REMOVED_HERE),
}
_METRIC_SUMS_SQL = ", ".join(
    f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.{count}, 0L))"
    for count, condition in _METRICS.values()
)
# LIMIT ALL lifts Spark's million-row limit on recursive CTEs, which about 3,000 parts would hit.
_PREFIX_STEPS_SQL = f"""
WITH RECURSIVE steps(part, prefix, applied, {", ".join(_METRICS)}) AS (
    SELECT part, '', 0, {", ".join("0L" for _ in _METRICS)} FROM {{parts}}
    UNION ALL
    SELECT steps.part, concat(prefix, letter), applied | bit, {_METRIC_SUMS_SQL}
    FROM steps JOIN {{parts}} AS parts ON steps.part = parts.part
    LATERAL VIEW explode(filter_bits) AS letter, bit
    WHERE applied & bit = 0
)
SELECT * EXCEPT (applied) FROM steps LIMIT ALL"""


@dataclass(frozen=True)
class FilterAudit:
    """Audits five filters. Words are case-sensitive and delimited by ASCII whitespace.

    A text fails A if it has fewer than ``min_words`` words, B if under ``min_distinct_percent`` of
    its words are distinct, C if over ``max_upper_percent`` of its code points are in A-Z, D if it
    matches ``symbols``, and E if it duplicates a text with a smaller id anywhere in the table.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_upper_percent: int = 2
    symbols: str = "[#$%&*|]"
    part: str = "source"

    LETTERS = "ABCDE"

    def run(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Run `audit_filter_orders` on the documents' `cells`. Empty input returns no rows."""
        return audit_filter_orders(self.cells(docs, labels), self.LETTERS)

    def cells(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Aggregate `CELL_COUNTS` by ``part`` and failure ``mask``, where bit 0 is filter A.

        Null texts and parts are treated as empty, and long texts are not truncated. Duplicate rows
        are all counted, and all pass E if they have the smallest id for their text. A null id never
        fails E and has no label. An id is good if any of its rows in ``labels`` has ``quality = 1``,
        and toxic if any has ``toxic = 1``. Other columns are ignored.
        """
        features = stage(self._facts(docs))
        id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        duplicate_digests = (
            features.groupBy("digest")
            .agg(*id_bounds)
            .where("first < last")
            .drop("last")
        )
        doc_labels = labels.groupBy("doc_id").agg(
            F.bool_or(F.col("quality") == 1).alias("good"),
            F.bool_or(F.col("toxic") == 1).alias("toxic"),
        )
        enriched = join_lookup(with_salt(features), duplicate_digests, ["digest"])
        enriched = join_lookup(
            enriched, doc_labels.where("good OR toxic"), ["doc_id"], origin=features
        )
        is_duplicate = coalesce_zero((F.col("doc_id") > F.col("first")).cast("int"))
        mask = F.col("mask") + F.shiftleft(is_duplicate, self.LETTERS.index("E"))
        return enriched.groupBy("part", mask.alias("mask")).agg(
            F.count("*").alias("documents"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )

    def _facts(self, docs: DataFrame) -> DataFrame:
        """Compute each document's part, text digest and failure mask for row-level filters A-D."""
        text, words = F.col("text"), F.col("words")
        tokenized = docs.select(
            "doc_id",
            F.coalesce(F.col(self.part).cast("string"), F.lit("")).alias("part"),
            text_or_empty().alias("text"),
            F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        distinct_count = F.size(F.array_distinct(words)).cast("long")
        uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        failures = [
            F.size(words) < self.min_words,
            100 * distinct_count
            < self.min_distinct_percent * F.size(words).cast("long"),
            100 * uppercase_count
            > self.max_upper_percent * F.length(text).cast("long"),
            text.rlike(self.symbols),
        ]
        digest = F.unhex(F.sha2(text, 256)).alias("digest")
        return tokenized.select(
            "doc_id", "part", digest, failure_mask(failures).alias("mask")
        )


def failure_mask(failures: Sequence[Column]) -> Column:
    """Encode conditions as a bitmask, with the first in bit 0. Null is treated as false."""
    return sum(
        F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)
    )


def audit_filter_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step`` for the filters in ``letters``.

    ``cells`` holds the `CELL_COUNTS` per part and mask. The metrics are document counts: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing this filter but already removed),
    ``unique_fails`` (failing only this filter), and ``good_lost`` and ``toxic_lost`` among those
    removed. ``shapley`` sums the filter's removals over all orders; dividing it by the number of
    orders gives the filter's Shapley value, its share of the total removals.
    """
    if not letters or len(set(letters)) < len(letters):
        raise ValueError("each filter needs a letter of its own")
    filter_bits = {letter: 1 << index for index, letter in enumerate(letters)}
    # The collected list is bounded: a part has at most one cell per subset of the filters.
    parts = cells.groupBy("part").agg(
        F.collect_list(F.struct("mask", *CELL_COUNTS)).alias("cells")
    )
    parts = checkpoint(parts).withColumn(
        "filter_bits", folded_literal(filter_bits, "map<string,int>")
    )
    steps = stage(cells.sparkSession.sql(_PREFIX_STEPS_SQL, parts=parts))

    orders = steps.where(F.length("prefix") == len(letters)).select(
        "part",
        F.col("prefix").alias("filter_order"),
        F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"),
    )
    orders = orders.withColumn("prefix", F.left("filter_order", "step"))
    filter_window = Window.partitionBy("part", F.right("prefix", F.lit(1)))
    shapley = F.sum("removed").over(filter_window).alias("shapley")
    report = orders.join(steps, ["part", "prefix"])
    return report.select("part", "filter_order", "step", *_METRICS, shapley)
