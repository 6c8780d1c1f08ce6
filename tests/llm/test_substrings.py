"""Tests for substring deduplication by graph compaction against brute-force window counting."""

import hashlib
import random
import re
from collections import Counter

import pytest

from claimspark.llm import jobs
from claimspark.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm.corpora import (
    assert_rows_equal,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    sample_rows,
)


def reference_substring_dedup(rows, window):
    tokenized = [re.findall(r"[^ \t-\r]+", text or "") for _, text in rows]

    def hash_windows(words):
        return [
            hash(tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        ]

    counts = Counter(key for words in tokenized for key in hash_windows(words))
    for (doc_id, _), words in zip(rows, tokenized):
        repeated_starts = (
            i for i, key in enumerate(hash_windows(words)) if counts[key] > 1
        )
        removed_positions = {
            start + offset for start in repeated_starts for offset in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def assert_matches_reference(spark, rows, window):
    result_df = remove_repeated_spans(documents(spark, rows), window)
    columns = ["doc_id", "n_words", "n_removed", "kept_text"]
    assert_rows_equal(
        result_df.select(columns), reference_substring_dedup(rows, window)
    )


def test_passages_near_window_length_and_edge_case_rows(spark, as_if_large):
    rng = random.Random(3)
    base = random_text(rng, 300)
    passages = [random_text(rng, n_words) for n_words in (34, 35, 36, 90)]
    texts = [apply_random_edits(rng, base, n_edits) for n_edits in range(8)]
    texts += [
        f"{random_text(rng, rng.randint(0, 3))}\n{passage}\t{random_text(rng, rng.randint(0, 40))}"
        for passage in passages * 4
    ]
    texts += [
        f"{(repeated := random_text(rng, 40))} between {repeated}",
        "la " * 35,
        "do re mi " * 13,
    ]
    assert_matches_reference(spark, list(enumerate(texts)) + edge_case_rows(), 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (4, 6), (11, 2)])
def test_densely_branching_graphs(spark, window, vocabulary):
    rng = random.Random(window)
    lengths = [rng.randint(0, 60) for _ in range(40)]
    texts = [
        " ".join(map(str, rng.choices(range(vocabulary), k=n_words)))
        for n_words in lengths
    ]
    assert_matches_reference(spark, list(enumerate(texts)), window)


def test_spans_split_at_branch_nodes(spark):
    rows = [(1, "x a b c d e f y"), (2, "a b c d e f"), (3, "z z d e f")]
    spans_df = find_repeated_spans(documents(spark, rows), window=3)
    assert_rows_equal(
        spans_df.select("doc_id", "start", "stop", "occurrences"),
        [(1, 1, 6, 2), (2, 0, 5, 2), (1, 4, 7, 3), (2, 3, 6, 3), (3, 2, 5, 3)],
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, None)]])
def test_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_reference(spark, rows, 35)


def test_job_matches_reference(spark, small_dir):
    reference_rows = reference_substring_dedup(sample_rows(spark, small_dir), 35)
    expected = [
        (*row, hashlib.sha256(kept_text.encode()).hexdigest())
        for *row, kept_text in reference_rows
    ]
    assert_rows_equal(jobs.repeated_passages(spark, small_dir), expected)
