"""Near-duplicate document detection using the exact Jaccard similarity of word n-grams."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.documents import deduplicate_rows, row_key, exclude_keys
from claimspark.llm.ragged import RaggedArray
from claimspark.llm.set_join import BLOCK_ROWS, SetSimilarityJoin
from claimspark.llm.words import WordSpans, shingle_sets
from claimspark.sources.workspace import checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 80


def ngram_classes(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links`` per document.

    Each document is ASCII-lowercased and split into distinct shingles of ``words`` words. A shorter
    text is one shingle; a null or blank text has none and never matches. Two documents match if
    their Jaccard similarity is at least ``percent`` percent, which includes exact duplicates and
    repeated rows. ``component_id`` is the smallest id in the connected component, and is null only
    if all its ids are null. Empty input gives empty output.

    Counting a near-duplicate cluster's links is quadratic in its size; finding the cluster is not.
    """
    clusters = SetSimilarityJoin(
        partial(_shingles, words), percent, block_rows
    ).classes(docs, count_links)
    return clusters.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the document with the smallest id in each `ngram_classes` cluster, with all its columns.

    Documents without words are all kept. Rows with the same id and text are deduplicated.
    """
    join = SetSimilarityJoin(partial(_shingles, words), percent, block_rows)
    clusters = checkpoint(join.classes(docs, count_links=False))
    is_canonical = F.col("key") == F.col("first")
    canonical_docs = exclude_keys(docs, clusters.where(~is_canonical))
    return deduplicate_rows(
        canonical_docs, row_key(), clusters.where(is_canonical).select("key")
    )


def _shingles(words: int, texts: pa.Array) -> RaggedArray:
    return shingle_sets(WordSpans.between_spaces(pc.ascii_lower(texts)).hashes(), words)
