"""Tests for the blocked join, connected components and SpotSigs against all-pairs comparison."""

import random
import re
import string
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimspark.llm import jobs
from claimspark.llm.components import connected_components
from claimspark.llm.ngram_join import drop_near_duplicates, ngram_classes
from claimspark.llm.spot_signatures import ANCHORS, STOPWORDS, OverlapState, SpotSigs
from claimspark.llm.words import WordSpans
from claimspark.operators.rows import literal_table
from tests.llm.corpora import (
    assert_rows_equal,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    sample_rows,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[i : i + width]) for i in starts}


def spot_signatures(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = set(ANCHORS.split())
    stopwords = set(f"{ANCHORS} {STOPWORDS}".split())
    anchor_positions = [pos for pos, word in enumerate(words) if word in anchors]
    last_content_pos = max(
        (pos for pos, word in enumerate(words) if word not in stopwords), default=0
    )
    hashes = WordSpans.normalized(pa.array(words, pa.string())).hashes().values.tolist()
    for anchored, group in groupby(
        range(len(words)),
        lambda pos: pos in anchor_positions and pos < last_content_pos,
    ):
        run = list(group)
        if not anchored and len(run) >= min(40, len(words)):
            for i, pos in enumerate(run):
                if i == 0 or hashes[pos] == min(
                    hashes[neighbor] for neighbor in run[i - 1 : i + 2]
                ):
                    anchor_positions.append(pos)
    return {
        (words[pos], *[w for w in words[pos + 1 :] if w not in stopwords][:2])
        for pos in anchor_positions
    }


def brute_force_clusters(rows, sets, threshold_pct):
    clusters = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0] for member in clusters[index] if rows[member][0] is not None
        ]
        yield doc_id, len(sets[index]), min(member_ids, default=None), link_counts[
            index
        ]


def near_duplicate_rows():
    """Return a dense cluster, a chain of successive edits, exact duplicates and shared boilerplate."""
    rng = random.Random(1)
    base = random_text(rng, 120)
    chain = [random_text(rng, 150)]
    boilerplate = random_text(rng, 60)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(70)]
        + chain
        + [base.upper()] * 3
    )
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 50)])
def test_clusters_and_link_counts_match_brute_force(spark, as_if_large, width, percent):
    rows = near_duplicate_rows() + edge_case_rows()
    expected = brute_force_clusters(
        rows, [shingles(text, width) for _, text in rows], percent
    )
    assert_rows_equal(
        ngram_classes(documents(spark, rows), width, percent, block_rows=8), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    letters = string.ascii_lowercase
    rows = [
        (1, letters[:10]),
        (2, letters[:9]),
        (3, letters[10:19]),
        (4, letters[10:18]),
    ]
    docs_df = documents(spark, [(doc_id, " ".join(text)) for doc_id, text in rows])
    expected = [(1, 10, 1, 1), (2, 9, 1, 1), (3, 9, 3, 0), (4, 8, 4, 0)]
    assert_rows_equal(ngram_classes(docs_df, 1, 90), expected)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = near_duplicate_rows() + edge_case_rows()
    distinct_rows = list(dict.fromkeys(rows))
    clusters = brute_force_clusters(
        distinct_rows, [shingles(text, 5) for _, text in distinct_rows], 80
    )
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    representatives = [
        row
        for row, (doc_id, _, cluster_id, _) in zip(distinct_rows, clusters)
        if doc_id == cluster_id
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text"), representatives)


def test_empty_table_has_no_clusters(spark):
    assert ngram_classes(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    rows = sample_rows(spark, small_dir)
    expected = brute_force_clusters(rows, [shingles(text, 3) for _, text in rows], 90)
    assert_rows_equal(
        jobs.ngram_duplicates(spark, small_dir), (row[:3] for row in expected)
    )


def test_long_chains_become_one_component_each(spark):
    edges_df = spark.range(600).where("id != 299").selectExpr("id a", "id + 1 b")
    rows = (
        connected_components(edges_df).selectExpr("node < 300", "component").collect()
    )
    assert len(rows) == 601
    assert len(set(rows)) == len({row.component for row in rows}) == 2


def test_signature_combines_anchor_with_following_content_words():
    texts = [
        "The cat of and sat down",
        "menu | THE cat, sat! footer",
        "a cat sat",
        "the cat ran",
    ]
    base, with_boilerplate, other_anchor, other_chain = SpotSigs().signatures(
        pa.array(texts)
    )
    assert len(base) == 1 and base == with_boilerplate
    assert len({base[0], other_anchor[0], other_chain[0]}) == 3
    original, variant = SpotSigs(spot_distance=2).signatures(
        pa.array(["the b c d e", "the x c z e"])
    )
    assert original == variant


def text_without_anchors(rng, max_words):
    return " ".join(
        word
        for word in random_text(rng, max_words).split()
        if word not in ANCHORS.split()
    )


def test_texts_sharing_only_their_single_anchor_are_not_linked(spark):
    rng = random.Random(3)
    texts = [f"{text_without_anchors(rng, 60)} the cat sat" for _ in range(2)] + [
        "kalo the",
        "mine ru the",
    ]
    clusters_df = SpotSigs().near_duplicates(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        clusters_df.select("doc_id", "component_id", "n_links"),
        [(n, n, 0) for n in range(4)],
    )


def test_common_words_anchor_at_least_90_percent_of_prose_signatures(
    large_dir, monkeypatch
):
    texts = pq.read_table(f"{large_dir}/documents.parquet")["text"].combine_chunks()
    all_signatures = SpotSigs().signatures(texts)
    monkeypatch.setattr(SpotSigs, "_further_anchors", lambda *_: False)
    assert len(SpotSigs().signatures(texts).values) >= 0.9 * len(all_signatures.values)


def test_anchorless_passage_signatures_are_stable_when_prose_is_appended():
    rng = random.Random(5)
    passage = text_without_anchors(rng, 120)
    original, extended = map(
        set, SpotSigs().signatures(pa.array([passage, f"{passage} the cat sat"]))
    )
    assert len(original & extended) >= 0.8 * len(original | extended)


def test_compare_returns_jaccard_similarity_of_signatures(spark):
    rng = random.Random(2)
    text = random_text(rng, 300)
    pairs = [
        (text, apply_random_edits(rng, text, n_edits)) for n_edits in range(41)
    ] + [(text, text[:400])]
    pairs += [
        (text, None),
        (None, ""),
        ("no anchors here", "no anchors now"),
        ("x" * 99_999, "y"),
    ]
    pairs_df = literal_table(spark, enumerate(pairs), "size int, pair array<string>")
    pairs_df = pairs_df.selectExpr("size", "pair[0] text", "pair[1] other")
    expected = []
    for pair_id, (left, right) in enumerate(pairs):
        overlap = len(spot_signatures(left) & spot_signatures(right))
        union = len(spot_signatures(left) | spot_signatures(right))
        expected.append(
            (pair_id, overlap / union if union else 1.0, 0 < 4 * union <= 5 * overlap)
        )
    columns = "size", "other.likeness", "other.match"
    assert_rows_equal(
        SpotSigs().compare(pairs_df, ["other"], measure_all=True).select(*columns),
        expected,
    )
    expected_pruned = [
        (pair_id, similarity if match else None, match)
        for pair_id, similarity, match in expected
    ]
    assert_rows_equal(
        SpotSigs().compare(pairs_df, ["other"]).select(*columns), expected_pruned
    )
    assert SpotSigs().compare(pairs_df.limit(0), ["other"]).collect() == []


def test_pruning_stops_early_only_when_threshold_is_unreachable():
    rng = np.random.default_rng(4)
    for _ in range(2000):
        left, right = (np.flatnonzero(rng.random(30) < rng.random()) for _ in range(2))
        overlap = len(set(left) & set(right))
        min_overlap = int(rng.integers(1, 25))
        state = OverlapState.pruned(left, right, min_overlap)
        assert (state.shared >= min_overlap, state.finished()) == (
            overlap >= min_overlap,
            overlap,
        )
    disjoint_state = OverlapState.pruned(np.arange(100), np.arange(100, 200), needed=89)
    assert len(disjoint_state.unread) == 88


def test_fingerprints_depend_only_on_text(spark):
    rows = (
        documents(spark, edge_case_rows())
        .select("text", SpotSigs().fingerprint())
        .collect()
    )
    for text, fingerprint in rows:
        assert (
            fingerprint
            == SpotSigs().signatures(pa.array([text or ""])).values.tobytes()
        )
    assert documents(spark, []).select(SpotSigs().fingerprint()).collect() == []


def test_pruned_matching_finds_all_links(spark):
    rows = near_duplicate_rows() + [(500, None), (501, "")]
    expected = brute_force_clusters(
        rows, [spot_signatures(text) for _, text in rows], 80
    )
    assert_rows_equal(SpotSigs().near_duplicates(documents(spark, rows)), expected)


def test_spotsigs_handles_duplicate_rows_long_texts_and_empty_input(spark):
    long_text = random_text(random.Random(6), 100_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"{long_text} the very end"),
        (3, "the other text"),
    ]
    clusters_df = (
        SpotSigs().near_duplicates(documents(spark, rows)).drop("n_signatures")
    )
    assert_rows_equal(clusters_df, [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)])
    assert SpotSigs().near_duplicates(documents(spark, [])).isEmpty()
