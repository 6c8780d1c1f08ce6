"""Benchmark decontamination using size-partitioned MinHash containment search.

A short benchmark item has low Jaccard similarity to a long document that contains it, so standard
MinHash misses it. Items are therefore partitioned by shingle set size (Zhu et al., 2016), and each
partition is matched against overlapping document windows of twice that size. This puts a lower
bound on the Jaccard similarity of a contained item, which determines how many hash functions the
partition needs. Any MinHash collision is a candidate, verified against all the document's shingles.

Items are broadcast in blocks sized by bytes, so the search never shuffles the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm.documents import (
    select_key_and_text,
    apply_text_udf,
    to_struct_array,
    text_or_empty,
    with_lookup_columns,
    exclude_keys,
)
from claimspark.llm.ragged import RaggedArray, concat_ranges, find_runs
from claimspark.llm.words import WordSpans, mix64, ngrams, shingle_sets
from claimspark.operators.rows import union_all
from claimspark.sources.workspace import checkpoint

# Larger strides are built by doubling, which limits the padding needed for short texts.
_MAX_FIRST_STRIDE = 32


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least ``min_percent`` of an item's distinct shingles.

    A shingle is ``words`` consecutive words, ignoring case and punctuation. Shorter items must
    match in full; null items and items without words never match. The false negative rate for an
    item quoted contiguously is about ``miss_chance`` at the threshold, and lower above it.
    ``block_bytes`` is the amount of benchmark text searched per pass over the corpus.
    """

    words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-6
    block_bytes: int = 8 * 1024**2

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id, item_id, containment`` for each matching document-item pair."""
        return self._search(docs, items).select("key.doc_id", "item_id", "containment")

    def flag(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Add ``contaminated``, sorted ``item_ids`` and the max ``containment`` (0 if no match).

        Null or empty texts never match, and long texts are not truncated. Duplicate rows get the
        same flags, existing columns with these names are replaced, and empty input returns no rows.
        """
        matches_by_key = self._search(docs, items).groupBy("key")
        match_summary = matches_by_key.agg(
            F.sort_array(F.collect_set("item_id")).alias("ids"),
            F.max("containment").alias("best"),
        )

        def build_flag_columns(summary: Column) -> dict[str, Column]:
            return {
                "contaminated": summary.isNotNull(),
                "containment": F.coalesce(summary["best"], F.lit(0.0)),
                "item_ids": F.coalesce(summary["ids"], F.array()),
            }

        return with_lookup_columns(docs, match_summary, build_flag_columns)

    def drop_contaminated(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item, preserving all columns."""
        return exclude_keys(docs, self._search(docs, items).select("key").distinct())

    def _search(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        items = items.select("item_id", text_or_empty().alias("text")).distinct()
        total_bytes = (
            items.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 1
        )
        num_blocks = math.ceil(total_bytes / self.block_bytes)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        return union_all(
            self._search_block(docs, items.where(block_id == i))
            for i in range(num_blocks)
        )

    def _search_block(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(
            _ContainmentIndex(items.toArrow(), self)
        )
        id_type = items.schema["item_id"].dataType.simpleString()
        schema = f"array<struct<item_id: {id_type}, containment: double>>"
        hits = apply_text_udf(lambda texts: index.value.search(texts), schema)
        matches = checkpoint(
            select_key_and_text(docs)
            .withColumn("hits", hits)
            .select("key", F.inline("hits"))
        )
        index.unpersist()
        return matches


class _ContainmentIndex:
    """Shingle sets and size-partitioned MinHash signatures for one block of benchmark items."""

    def __init__(self, items: pa.Table, config: ContainmentSearch) -> None:
        word_hashes = WordSpans.normalized(items["text"].combine_chunks()).hashes()
        self.ids = items["item_id"].combine_chunks()
        self.sets = shingle_sets(word_hashes, config.words)
        self.min_percent = config.min_percent
        widths = np.minimum(word_hashes.sizes, config.words)
        size_bounds = 2 ** np.frexp(np.maximum(self.sets.sizes - 1, 0))[1].astype(
            np.int64
        )
        self.partitions: dict[int, list[_SizePartition]] = {}
        for width, size_bound in sorted(
            set(zip(widths.tolist(), size_bounds.tolist(), strict=True))
        ):
            if width:
                members = np.flatnonzero(
                    (widths == width) & (size_bounds == size_bound)
                )
                partition = _SizePartition(
                    members, self.sets.take(members), size_bound, config
                )
                self.partitions.setdefault(width, []).append(partition)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the matching item ids and containment scores for each text."""
        word_hashes = WordSpans.normalized(texts).hashes()
        hits = sorted(
            hit
            for width, partitions in self.partitions.items()
            for hit in self._verified(ngrams(word_hashes, width), partitions)
        )
        matches = np.array(hits, [("text", "i8"), ("item", "i8"), ("share", "f8")])
        offsets = np.searchsorted(matches["text"], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        item_ids = self.ids.take(matches["item"].copy())
        return pa.ListArray.from_arrays(
            offsets,
            to_struct_array(item_id=item_ids, containment=matches["share"].copy()),
        )

    def _verified(
        self, shingles: RaggedArray, partitions: list[_SizePartition]
    ) -> Iterator[tuple]:
        text_indices, item_indices = np.divmod(
            self._candidates(shingles, partitions), len(self.sets)
        )
        for start, count in zip(*find_runs(text_indices), strict=True):
            text_index = text_indices[start]
            candidates = item_indices[start : start + count]
            text_shingles = np.sort(shingles[text_index])
            item_shingles = self.sets.take(candidates)
            nearest = text_shingles.take(
                text_shingles.searchsorted(item_shingles.values), mode="clip"
            )
            overlap = item_shingles.where(nearest == item_shingles.values).sizes
            for i in np.flatnonzero(
                100 * overlap >= self.min_percent * item_shingles.sizes
            ):
                yield text_index, candidates[i], overlap[i] / item_shingles.sizes[i]

    def _candidates(
        self, shingles: RaggedArray, partitions: list[_SizePartition]
    ) -> np.ndarray:
        """Return the (text, item) pairs that share a MinHash value, each encoded as one integer.

        Strides are aligned to the start of each text, and a window spans two consecutive strides
        of the same text, so a text's candidates are independent of the rest of the batch.
        """
        stride = min(partitions[0].reach, _MAX_FIRST_STRIDE)
        counts = -(-shingles.sizes // stride)
        text_indices = np.repeat(np.arange(len(shingles)), counts)
        stride_indices = concat_ranges(0 * counts, counts)
        # Pad each text's last stride with its last shingle, which leaves the minima unchanged.
        positions = (
            shingles.offsets[text_indices]
            + stride * stride_indices
            + np.arange(stride)[:, None]
        )
        padded = shingles.values.astype(np.uint32)[
            np.minimum(positions, shingles.offsets[text_indices + 1] - 1)
        ]
        factors = _hash_multipliers(max(partition.hashes for partition in partitions))
        minima = _merge_adjacent_minima(
            np.stack([(padded * factor).min(axis=0) for factor in factors]),
            text_indices,
        )

        pairs = []
        for partition in partitions:
            while stride < partition.reach:
                even = np.flatnonzero(stride_indices % 2 == 0)
                text_indices = text_indices[even]
                stride_indices = stride_indices[even] // 2
                stride = 2 * stride
                minima = _merge_adjacent_minima(minima.take(even, axis=1), text_indices)
            windows, items = partition.probe(minima[: partition.hashes])
            pairs.append(
                text_indices[windows][items.owners()] * len(self.sets) + items.values
            )
        return np.unique(np.concatenate(pairs))


class _SizePartition:
    """MinHash index of the items whose shingle count is in ``(size_bound / 2, size_bound]``."""

    def __init__(
        self,
        items: np.ndarray,
        shingles: RaggedArray,
        size_bound: int,
        config: ContainmentSearch,
    ):
        threshold = config.min_percent / 100
        min_size = shingles.sizes.min()
        min_jaccard = (
            threshold * min_size / (2 * size_bound + (1 - threshold) * min_size)
        )
        self.reach = size_bound
        self.hashes = math.ceil(math.log(config.miss_chance) / math.log1p(-min_jaccard))

        values = shingles.values.astype(np.uint32)
        signatures = np.concatenate(
            [
                np.minimum.reduceat(values * factor, shingles.offsets[:-1])
                for factor in self.factors
            ]
        )
        keys = np.repeat(np.arange(self.hashes), len(items)) << 32 | signatures
        order = np.argsort(keys)
        starts, lengths = find_runs(keys[order])
        self.keys = keys[order[starts]]
        self.items = RaggedArray.of_sizes(
            np.tile(items, self.hashes)[order].astype(np.int32), lengths
        )
        # Prefilter on the low bits of each hash so that most windows skip the binary search.
        self.seen = np.zeros(2 ** (len(self.keys).bit_length() + 5), bool)
        self.seen[signatures % len(self.seen)] = True

    @property
    def factors(self) -> np.ndarray:
        """The multipliers of this partition's hash functions."""
        return _hash_multipliers(self.hashes)

    def probe(self, signatures: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Return the window index and matching items for each MinHash collision."""
        hash_indices, windows = np.nonzero(
            self.seen.take(signatures & (len(self.seen) - 1))
        )
        keys = hash_indices << 32 | signatures[hash_indices, windows]
        slots = self.keys.searchsorted(keys)
        is_match = self.keys.take(slots, mode="clip") == keys
        return windows[is_match], self.items.take(slots[is_match])


def _merge_adjacent_minima(minima: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Merge each stride's minima with the next stride's, without crossing text boundaries."""
    next_indices = np.arange(len(text_indices))
    next_indices[:-1] += text_indices[1:] == text_indices[:-1]
    return np.minimum(minima, minima.take(next_indices, axis=1))


def _hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the 32-bit integers."""
    return mix64(np.arange(1, count + 1)).astype(np.uint32) | 1
