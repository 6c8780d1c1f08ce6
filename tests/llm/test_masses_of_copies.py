"""Tests that large near-duplicate clusters are deduplicated exactly without comparing all pairs."""

import random
from itertools import combinations

from claimspark.llm import set_join
from claimspark.llm.ngram_join import drop_near_duplicates, ngram_classes
from tests.llm.corpora import (
    assert_rows_equal,
    documents,
    apply_random_edits,
    random_text,
)


def expected_cluster_representatives(texts):
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [(cluster_id,) for cluster_id in set(cluster_ids)]


def test_clusters_include_links_missed_by_pivots(spark):
    rng, texts = random.Random(11), []
    for base in (random_text(rng, 150), random_text(rng, 90)):
        texts += [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(50)]
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    expected = expected_cluster_representatives(texts)
    deduped_df = drop_near_duplicates(
        documents(spark, list(enumerate(texts))), block_rows=4
    )
    assert 2 < len(expected) < len(texts) - 50
    assert_rows_equal(deduped_df.select("doc_id"), expected)


def test_dense_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(12)
    assignment_counts = []
    original_multiplied = set_join.SetSimilarityJoin._multiplied

    def spy_multiplied(join, matrix, assignments_df):
        assignment_counts.append(assignments_df.count())
        return original_multiplied(join, matrix, assignments_df)

    monkeypatch.setattr(set_join.SetSimilarityJoin, "_multiplied", spy_multiplied)
    base = random_text(rng, 300)
    rows = [(doc_id, apply_random_edits(rng, base, 2)) for doc_id in range(600)]
    deduped_df = drop_near_duplicates(documents(spark, rows), block_rows=8)
    assert_rows_equal(deduped_df.select("doc_id"), [(0,)])
    # Comparing against every block would replicate each document about 75 times.
    assert sum(assignment_counts) < 4 * len(rows)
    full_input_count, assignment_counts[:] = sum(assignment_counts), []
    quarter_df = ngram_classes(
        documents(spark, rows[:150]), block_rows=8, count_links=False
    )
    assert_rows_equal(quarter_df.select("component_id").distinct(), [(0,)])
    assert full_input_count < 6 * sum(assignment_counts)
