"""Hamming-distance self-join of fingerprints using pigeonhole blocking (Manku et al., 2007).

When split into b blocks, two fingerprints within Hamming distance k match in at least b - k blocks.
Each fingerprint is therefore assigned to one *bucket* per combination of b - k blocks, and only
those sharing a bucket are compared. There are no false negatives, and every edge is verified.

Large clusters of near-duplicates cause bucket skew. A skewed bucket is first compared within
chunks, which connects most of the cluster at linear cost. Only the members still outside its
largest component are then compared with all the others, one pair of chunks per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.llm.components import connected_components
from claimspark.llm.ragged import RaggedArray
from claimspark.operators.joins import SALT, SizedTable, join_lookup
from claimspark.shipping import ship_library
from claimspark.sources.workspace import checkpoint

BITS = 64

_BUCKET_COLUMNS = ["choice", "bits"]
_EDGE_SCHEMA = "a long, b long"
# Blocks are sized so that random bucket collisions fill at most this fraction of a chunk.
_RANDOM_BUCKET_LOAD = 0.25
_MAX_MATCHED_BLOCKS = 4


@dataclass(frozen=True)
class HammingJoin:
    """Matches fingerprints within a Hamming distance of ``max_distance``.

    Each task compares chunks of about ``piece_rows`` fingerprints. This does not affect results.
    """

    max_distance: int = 4
    piece_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance <= BITS - _MAX_MATCHED_BLOCKS
            or self.piece_rows < 1
        ):
            raise ValueError("max_distance or piece_rows is out of range")

    def components(self, fingerprints: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``fingerprint`` that has a match.

        The input must be materialized and deduplicated.
        """
        ship_library(fingerprints.sparkSession)
        entries = _explode_buckets(fingerprints, self.block_masks(fingerprints.count()))
        bucket_sizes = entries.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("members")
        )
        skewed = SizedTable.of(bucket_sizes.where(F.col("members") > self.piece_rows))

        with_sizes = skewed.join_to(entries, _BUCKET_COLUMNS)
        chunks = _collect_bucket_members(
            with_sizes, self._piece(F.coalesce("members", F.lit(1)))
        )
        labels = connected_components(self._links(chunks))
        if not skewed.is_empty:
            cross_edges = self._across_pieces(
                skewed.join_to(entries, _BUCKET_COLUMNS, "inner"), labels
            )
            if not cross_edges.isEmpty():
                labels = connected_components(labels.toDF("a", "b").union(cross_edges))
        return labels.toDF("fingerprint", "component")

    def block_masks(self, n_fingerprints: int) -> list[int]:
        """Return a signed bit mask per block combination. Larger inputs use smaller blocks."""
        for n_matched in range(2, _MAX_MATCHED_BLOCKS + 1):
            n_blocks = self.max_distance + n_matched
            if n_fingerprints <= _RANDOM_BUCKET_LOAD * self.piece_rows * 2 ** (
                BITS * n_matched // n_blocks
            ):
                break
        block_bits = [
            sum(1 << bit for bit in range(block, BITS, n_blocks))
            for block in range(n_blocks)
        ]
        masks = map(sum, combinations(block_bits, n_matched))
        return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]

    def _pieces(self, n_members: Column) -> Column:
        return F.ceil(n_members / self.piece_rows)

    def _piece(self, n_members: Column) -> Column:
        return F.pmod(
            F.xxhash64("fingerprint", "choice"), self._pieces(n_members)
        ).alias("piece")

    def _across_pieces(self, entries: DataFrame, labels: DataFrame) -> DataFrame:
        """Find the remaining edges in skewed buckets that could merge two components."""
        labeled = join_lookup(
            entries, labels.toDF("fingerprint", "component"), ["fingerprint"]
        )
        labeled = checkpoint(
            labeled.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        sizes = labeled.groupBy(*_BUCKET_COLUMNS, "component").count()
        largest = sizes.groupBy(*_BUCKET_COLUMNS).agg(
            F.max(F.struct("count", "component")).alias("core")
        )

        # The core is a bucket's largest component. Non-core chunks are numbered before core chunks.
        in_core = F.col("component") == F.col("core.component")
        core_rows = F.col("core.count")
        non_core_rows = F.col("members") - core_rows
        non_core_chunks = self._pieces(non_core_rows)
        chunk_id = F.when(in_core, non_core_chunks + self._piece(core_rows)).otherwise(
            self._piece(non_core_rows)
        )
        n_partners = F.when(in_core, non_core_chunks).otherwise(
            non_core_chunks + self._pieces(core_rows)
        )
        replicated = (
            join_lookup(labeled, largest, _BUCKET_COLUMNS)
            .where(non_core_rows > 0)
            .select(
                *_BUCKET_COLUMNS,
                "fingerprint",
                "component",
                chunk_id.alias("own"),
                F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
            )
        )
        chunk_pair = F.least("own", "partner"), F.greatest("own", "partner")
        return self._links(
            _collect_bucket_members(replicated, *chunk_pair, component="component")
        )

    def _links(self, groups: DataFrame) -> DataFrame:
        verify = partial(_spanning_edges, self.max_distance)
        return checkpoint(groups.mapInArrow(verify, _EDGE_SCHEMA).distinct())


def _explode_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each fingerprint into one row per bucket."""
    masked_bits = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    # Repartition first: the rows are so narrow that a few tasks would read and explode them all.
    repartitioned = fingerprints.repartition(
        settings.SHUFFLE_PARTITIONS.get(fingerprints.sparkSession)
    )
    entries = repartitioned.select(
        "fingerprint", F.posexplode(masked_bits).alias(*_BUCKET_COLUMNS)
    )
    return entries.withColumn(SALT, F.col("fingerprint"))


def _collect_bucket_members(
    entries: DataFrame, *chunk_keys: Column, component: str = "fingerprint"
) -> DataFrame:
    """Collect the members of each bucket chunk into one row, dropping single-member chunks."""
    member = F.struct("fingerprint", F.col(component).alias("component"))
    groups = entries.groupBy(*_BUCKET_COLUMNS, *chunk_keys).agg(
        F.collect_list(member).alias("group")
    )
    return groups.where(F.size("group") > 1).select("group")


def _spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify all pairs in each group and connect each member to its union-find root.

    This gives the same components as emitting all matching pairs, with at most one edge per member.
    """
    for batch in batches:
        sizes = batch["group"].value_lengths().to_numpy()
        fingerprints, components = (
            field.to_numpy() for field in batch["group"].flatten().flatten()
        )
        groups = RaggedArray.of_sizes(fingerprints.view(np.uint64), sizes)
        ends = np.repeat(groups.offsets[1:], sizes)
        roots = np.arange(len(fingerprints))
        left = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < ends[left]]
            distances = np.bitwise_count(
                groups.values[left] ^ groups.values[left + offset]
            )
            matches = left[distances <= max_distance]
            roots = _union_components(roots, matches, matches + offset)
        needs_edge = components != components[roots]
        yield pa.record_batch(
            {"a": components[roots][needs_edge], "b": components[needs_edge]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return every member's root (lowest connected index)."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        roots[np.maximum(roots[left], roots[right])] = np.minimum(
            roots[left], roots[right]
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
