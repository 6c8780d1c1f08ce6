"""Tests for the filter audit against a reference that applies the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from claimspark.llm.filter_audit import FilterAudit, audit_filter_orders, failure_mask
from claimspark.operators.rows import literal_table
from tests.llm.corpora import assert_rows_equal, documents, edge_case_rows, random_text

SOURCES = ["web", "books", "", None]
LABELS = "doc_id long, quality int, toxic int"


def source_of(doc_id):
    return SOURCES[(doc_id or 0) % len(SOURCES)]


def with_sources(spark, rows):
    source = F.lit(SOURCES)[F.pmod(F.coalesce("doc_id", F.lit(0)), len(SOURCES))]
    return documents(spark, rows).withColumn("source", source)


def failed_filters(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text in rows
        if other_id is not None and (other_text or "") == text
    ]
    failed = [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        bool(set(text) & set("#$%&*|")),
        doc_id is not None and min(same_text_ids) < doc_id,
    ]
    return {filter_id for filter_id, fails in zip("ABCDE", failed) if fails}


def reference_filter_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [
        (source_of(doc_id) or "", doc_id, failed_filters(doc_id, text, rows))
        for doc_id, text in rows
    ]
    steps, shapley = [], Counter()
    for source in {source for source, *_ in evaluated}:
        source_docs = [
            (doc_id, failed)
            for doc_source, doc_id, failed in evaluated
            if doc_source == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = source_docs
            for step, filter_id in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                failing = [failed for _, failed in source_docs if filter_id in failed]
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failing) - len(removed_ids),
                    failing.count({filter_id}),
                )
                steps.append((source, order, step, *counts, *removed_by_label))
                shapley[source, filter_id] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    unique_words = " ".join(f"w{i}" for i in range(100))
    # Boundary cases: texts at and just past each filter threshold.
    texts = [
        f"{unique_words} {unique_words}",
        f"{unique_words} {unique_words} w0",
        f"{unique_words} {unique_words}"[3:],
    ]
    texts += ["A" + "😀" * 49, "A" + "😀" * 48, "É" * 9, "a A", "x y " * 150]
    for _ in range(150):
        text = random_text(rng, rng.choice([20, 250])) + " "
        text = text * rng.choice([1, 1, 3]) + rng.choice(["", "", "|", "#"])
        texts.append(text.title() if rng.random() < 0.3 else text)
    texts += rng.choices(texts, k=40) + [texts[20]] * 90
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), (0, texts[0]), *edge_case_rows()]


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_every_step_matches_sequential_filtering(spark, rows, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    labels = [
        (doc_id, *rng.choices([0, 1, None], k=2))
        for doc_id, _ in rng.choices(rows, k=250)
    ]
    labels += [(None, 1, 1), (777_777, 1, 1)]
    report_df = FilterAudit().run(
        with_sources(spark, rows), literal_table(spark, labels, LABELS)
    )
    assert_rows_equal(report_df, reference_filter_audit(rows, labels))


def test_empty_tables(spark):
    labels_df = literal_table(spark, [], LABELS)
    report_df = FilterAudit().run(with_sources(spark, []), labels_df)
    assert report_df.isEmpty()
    assert report_df.columns[:4] == ["part", "filter_order", "step", "kept"]
    rows = [(1, None)]
    assert_rows_equal(
        FilterAudit().run(with_sources(spark, rows), labels_df),
        reference_filter_audit(rows, []),
    )


def test_two_filters_match_hand_computed_results(spark):
    mask_counts = [("p", 0, 5, 5, 0), ("p", 1, 3, 2, 0), ("p", 3, 4, 0, 1)]
    schema = "part string, mask int, documents long, good long, toxic long"
    expected = [
        ("p", "XY", 1, 5, 7, 0, 3, 2, 1, 10),
        ("p", "XY", 2, 5, 0, 4, 0, 0, 0, 4),
        ("p", "YX", 1, 8, 4, 0, 0, 0, 1, 4),
        ("p", "YX", 2, 5, 3, 4, 3, 2, 0, 10),
    ]
    assert_rows_equal(
        audit_filter_orders(literal_table(spark, mask_counts, schema), "XY"), expected
    )


def test_cte_recursion_row_limit_does_not_truncate_results(spark, configure):
    configure({"spark.sql.cteRecursionRowLimit": 100})
    mask = failure_mask(
        [F.col("id") % 2 == 0, F.lit(None).cast("boolean"), F.col("id") < 9]
    )
    counts_df = spark.range(50).select(
        F.col("id").cast("string").alias("part"), mask.alias("mask")
    )
    counts_df = counts_df.selectExpr(
        "*", "1L AS documents", "0L AS good", "0L AS toxic"
    )
    n_steps, n_removed = (
        audit_filter_orders(counts_df, "ABC")
        .agg(F.count("*"), F.sum("removed"))
        .first()
    )
    assert (n_steps, n_removed) == (50 * 6 * 3, 6 * 29)
