"""Tests for containment search against a brute-force comparison of all item-document pairs."""

import random
import re

import pyarrow as pa
import pytest

from claimspark.llm import jobs
from claimspark.llm.decontamination import ContainmentSearch, _ContainmentIndex
from claimspark.operators.rows import literal_table
from tests.llm.corpora import (
    assert_rows_equal,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    sample_rows,
)


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[i:] for i in range(width))))


def brute_force_containments(rows, items):
    widths = {
        item: min(5, len(re.findall(r"[^\W_]+", item[1] or ""))) for item in items
    }
    shingles_by_item = {
        item: shingles(item[1], width) for item, width in widths.items() if width
    }
    for doc_id, text in rows:
        doc_shingles = {width: shingles(text, width) for width in set(widths.values())}
        for item, item_shingles in shingles_by_item.items():
            if 5 * (
                overlap := len(item_shingles & doc_shingles[widths[item]])
            ) >= 4 * len(item_shingles):
                yield doc_id, item[0], overlap / len(item_shingles)


def benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def leaks():
    rng = random.Random(4)
    items = [
        (i, random_text(rng, n_words))
        for i, n_words in enumerate([5, 6, 9, 20, 21, 37, 70, 300] * 3)
    ]
    quotes = [
        apply_random_edits(rng, text, n_edits)
        for _, text in items
        for n_edits in (0, 1, 2)
    ]
    quotes += [items[3][1].upper().replace(" ", "!! | "), "Quux, frob."]
    texts = [
        f"{random_text(rng, rng.choice([0, 7, 3000]))} {quote} {random_text(rng, 9)}"
        for quote in quotes
    ]
    edge_case_items = [
        (90, None),
        (91, " ? "),
        (92, "quux frob"),
        items[0],
        (None, items[1][1]),
    ]
    return list(enumerate(texts)) + edge_case_rows(), items + edge_case_items


@pytest.mark.parametrize("block_bytes", [10**6, 5000])
def test_search_matches_brute_force(spark, leaks, block_bytes):
    rows, items = leaks
    search = ContainmentSearch(block_bytes=block_bytes)
    matches_df = search.matches(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(matches_df, brute_force_containments(rows, items))


def test_drops_only_contaminated_documents(spark, as_if_large, leaks):
    rows, items = leaks
    docs_df = documents(spark, rows)
    contaminated_ids = {doc_id for doc_id, *_ in brute_force_containments(rows, items)}
    clean_df = ContainmentSearch().drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[0] not in contaminated_ids],
    )


def test_handles_empty_benchmark_or_documents(spark):
    flagged_df = ContainmentSearch().flag(
        documents(spark, [(1, "text")]), benchmark(spark, [])
    )
    assert flagged_df.select("contaminated", "containment", "item_ids").collect() == [
        (False, 0.0, [])
    ]
    assert (
        ContainmentSearch()
        .flag(documents(spark, []), benchmark(spark, [(1, "a")]))
        .isEmpty()
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = sample_rows(spark, small_dir)
    items = list(map(tuple, jobs.read_table(spark, small_dir, "benchmark").collect()))
    contaminated_ids = [doc_id for doc_id, *_ in brute_force_containments(rows, items)]
    report_df = jobs.benchmark_contamination(spark, small_dir)
    assert contaminated_ids
    assert_rows_equal(
        report_df.select("doc_id", "contaminated", "n_items"),
        [
            (doc_id, doc_id in contaminated_ids, contaminated_ids.count(doc_id))
            for doc_id, _ in rows
        ],
    )


@pytest.mark.parametrize("words", [21, 37])
def test_finds_same_item_in_adjacent_documents_at_any_offset(words):
    rng = random.Random(words)
    items = [
        (0, random_text(rng, words)),
        (1, random_text(rng, 9)),
        (2, random_text(rng, 300)),
    ]
    item = items[0][1]
    table = pa.table(list(zip(*items)), ["item_id", "text"])
    index = _ContainmentIndex(table, ContainmentSearch())
    for offset in range(130):
        ends_with_item = f"{random_text(rng, offset)} {item}"
        starts_with_item = f"{item} {random_text(rng, 200)}"
        texts = [
            ends_with_item,
            starts_with_item,
            None,
            random_text(rng, offset),
            *[item] * 6,
        ]
        hits_by_doc = index.search(pa.array(texts)).to_pylist()
        hits = [
            (i, *hit.values())
            for i, doc_hits in enumerate(hits_by_doc)
            for hit in doc_hits
        ]
        assert hits == list(brute_force_containments(enumerate(texts), items))
