"""Exact Jaccard self-join over one set per document, computed as a blocked sparse matrix product.

With a row per distinct set and a column per member, the intersection sizes are the incidence matrix
times its transpose. Three filters derived from the set sizes prune that product:

1. Singleton filter: a set's *slack* is the maximum number of its members that a matching set can
   lack. Rows with more singleton columns (columns set in no other row) than that are discarded.
   Scanning one block of the columns is enough to find nearly all of them.
2. Prefix filter: with columns ordered by ascending frequency, matching rows share one of their first
   slack + 1 columns, so boilerplate alone never produces a candidate pair.
3. Length filter: rows are partitioned by set size; matching rows fall in the same or adjacent
   partitions.

The remaining rows are assigned to blocks of bounded size. Each candidate block pair is multiplied in
its own task, which returns one row per set rather than one per pair. Identical sets are deduplicated
to one row throughout. Members are 64-bit hashes; nothing else is approximate.

Counting the links in a large group of near-duplicates is quadratic in its size. When only connected
components are needed, each row is first compared with up to two pivot rows. Rows connected this way
form a cluster (the ``family`` column). Further links within a cluster cannot change the components,
so those products are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.llm import parcels
from claimspark.llm.components import connected_components
from claimspark.llm.documents import (
    SLICE_BYTES,
    select_key_and_text,
    map_text_batches,
    apply_text_udf,
    to_struct_array,
    slice_batches,
    with_struct_fields,
)
from claimspark.llm.ragged import (
    RaggedArray,
    run_start_mask,
    sizes_to_offsets,
    find_runs,
)
from claimspark.llm.words import mix64
from claimspark.operators.joins import SALT, SizedTable, join_lookup
from claimspark.sources.workspace import checkpoint, stage

BLOCK_ROWS = 512
BLOCK_MEMBERS = 500_000
_TILE_CELLS = 4_000_000
# The singleton filter scans this multiple of the fraction of columns that a matching set may lack.
_SCREEN_MARGIN = 2.5
# Hot columns (too many rows for one task) are detected in a sample sized to hold this many rows of
# a column at the threshold. The threshold is raised if the hot column list could exceed its cap.
_SAMPLED_ROWS_AT_LIMIT = 20
_MAX_HOT_COLUMNS = 1_000_000
# Sentinel row id for a column that a task has already seen in more than one row.
_MULTIPLE_ROWS = 0
_NO_CLUSTER = -1

# A column is identified by its bucket plus 32 bits. Collisions only make columns look shared, so
# they cause no false negatives.
_ENTRY_DTYPE = np.dtype([("row", "i8"), ("size", "i4"), ("column", "u4")])
_SINGLETON_DTYPE = np.dtype([("row", "i8"), ("size", "i4"), ("columns", "i4")])
# Columns set in exactly the same rows form a column group ("bundle"); "leader" is its first row.
_COLUMN_GROUP_DTYPE = np.dtype(
    [*_SINGLETON_DTYPE.descr, ("rows", "i4"), ("bundle", "i8"), ("leader", "i8")]
)
_HOT_COLUMN_DTYPE = np.dtype([("column", "i8"), ("rows", "i4")])


def length_partition(size: Column, percent: int) -> Column:
    """Return the length partition for a set size.

    Sets with at least ``percent`` similarity fall in the same or adjacent partitions.
    """
    return F.floor(F.log(F.greatest(size, F.lit(1))) / partition_width(percent))


def partition_width(percent: int) -> float:
    """Return the width of a `length_partition` in log set size."""
    return math.log(100 / percent) + 1e-9


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Links documents whose sets have a Jaccard similarity of at least ``percent`` / 100.

    ``sets_of`` converts a batch of texts into sorted sets of 64-bit hashes.
    """

    sets_of: Callable[[pa.Array], RaggedArray]
    percent: int
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    def classes(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return each row's ``key``, set ``size``, ``n_links`` and ``first``.

        ``first`` is the smallest key in the row's connected component. Empty sets are never linked.
        If ``count_links`` is false, the components are the same but ``n_links`` is omitted.
        """
        texts = select_key_and_text(docs)
        set_summary = apply_text_udf(
            self._describe, "size long, digest binary, row long"
        )
        summaries = stage(with_struct_fields(texts, set_summary).drop("text"))
        non_empty_groups = summaries.where(F.col("size") > 0).groupBy(
            "digest", "row", "size"
        )
        distinct_sets = checkpoint(
            non_empty_groups.agg(
                F.min("key").alias("key"), F.count("*").alias("copies")
            )
        )

        matrix = self._rows_that_may_link(texts, distinct_sets)
        products = checkpoint(self._block_products(matrix, count_links))
        link_counts = products.groupBy("node").agg(F.sum("links").alias("links"))
        linked = link_counts.join(
            connected_components(_spanning_forest(products)), "node"
        )
        linked = checkpoint(linked.join(matrix.drop("members"), "node"))
        min_keys = linked.groupBy("component").agg(F.min("key").alias("first"))
        linked = join_lookup(linked, min_keys, ["component"]).select(
            "digest", "first", "links"
        )

        set_components = distinct_sets.join(linked, "digest", "left").select(
            "digest",
            F.coalesce("first", "key").alias("first"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        components = join_lookup(
            summaries, set_components.where(F.col("n_links") > 0), ["digest"]
        ).select(
            "key",
            "size",
            F.coalesce("first", "key").alias("first"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return components if count_links else components.drop("n_links")

    def _rows_that_may_link(
        self, texts: DataFrame, distinct_sets: DataFrame
    ) -> DataFrame:
        """Return the sets that pass the singleton filter, with ``members`` and a ``node`` id."""
        fraction = min(1.0, _SCREEN_MARGIN * (100 - self.percent) / 100)
        total_members = distinct_sets.agg(F.sum("size")).first()[0] or 0
        buckets = parcels.bucket_count(texts.sparkSession, fraction * total_members)
        pack_entries = partial(self._first_columns, fraction, buckets)
        entries = texts.select("text").mapInArrow(pack_entries, parcels.PACKED_SCHEMA)
        singleton_counts = parcels.reduce_by_bucket(
            entries, _ENTRY_DTYPE, partial(_count_singleton_columns, buckets)
        )
        pruned_rows = parcels.reduce_by_bucket(
            singleton_counts, _SINGLETON_DTYPE, self._beyond_slack, "row long"
        )
        candidates = SizedTable.of(
            distinct_sets.join(pruned_rows, "row", "left_anti").drop("row")
        )
        members = apply_text_udf(
            lambda batch: self.sets_of(batch).to_binary(), "binary"
        )
        candidate_texts = candidates.join_to(texts, ["key"], "inner").dropDuplicates(
            ["key"]
        )
        sets = candidate_texts.withColumn("members", members).drop("text")
        return stage(sets.withColumn("node", F.monotonically_increasing_id()))

    def _block_products(self, matrix: DataFrame, count_links: bool) -> DataFrame:
        """Return the ``links`` count and a reachable ``root`` per block pair and linked ``node``."""
        prefixes = self._banded_prefixes(matrix)
        entries = self._dealt(prefixes.withColumn("family", F.lit(_NO_CLUSTER)))
        if count_links or (pivots := self._pivots(prefixes)).is_empty:
            return self._multiplied(matrix, _candidate_blocks(entries))
        pivot_products = checkpoint(
            self._multiplied(matrix, _pivot_candidate_blocks(entries, pivots))
        )
        clustered = prefixes.join(
            connected_components(_spanning_forest(pivot_products)), "node", "left"
        )
        entries = self._dealt(
            clustered.withColumn("family", F.nvl("component", F.lit(_NO_CLUSTER)))
        )
        return pivot_products.union(
            self._multiplied(matrix, _candidate_blocks(entries))
        )

    def _banded_prefixes(self, matrix: DataFrame) -> DataFrame:
        """Return each row's rarest shared column groups (``bundles``) and its length ``band``."""
        column_groups = _build_column_groups(matrix)
        schema = "node long, size int, leader long, bundles array<long>"
        prefixes = checkpoint(
            parcels.reduce_by_bucket(
                column_groups, _COLUMN_GROUP_DTYPE, self._prefixes, schema
            )
        )
        return prefixes.withColumn(
            "band", length_partition(F.col("size"), self.percent)
        )

    def _pivots(self, prefixes: DataFrame) -> SizedTable:
        """Select a ``pivot`` row for each column group found in over ``block_rows`` prefixes."""
        column_groups = prefixes.select(
            "node", F.explode("bundles").alias("bundle")
        ).groupBy("bundle")
        group_sizes = column_groups.agg(
            F.min("node").alias("pivot"), F.count("*").alias("rows")
        )
        return SizedTable.of(
            group_sizes.where(F.col("rows") > self.block_rows).drop("rows")
        )

    def _dealt(self, prefixes: DataFrame) -> DataFrame:
        """Assign each row to a ``block`` and return one entry per row and column group.

        Rows from different clusters never share a block.
        """
        blocking_keys = ["band", "leader", "family"]
        blocks_needed = F.greatest(
            F.count("*") / self.block_rows, F.sum("size") / BLOCK_MEMBERS
        )
        block_counts = prefixes.groupBy(blocking_keys).agg(
            F.ceil(blocks_needed).alias("pieces")
        )
        rows = join_lookup(
            prefixes, block_counts.where(F.col("pieces") > 1), blocking_keys
        )
        block_index = F.pmod(F.xxhash64("node"), F.coalesce("pieces", F.lit(1)))
        return rows.select(
            "node",
            "band",
            "family",
            F.xxhash64(*blocking_keys, block_index).alias("block"),
            F.col("node").alias(SALT),
            F.explode("bundles").alias("bundle"),
        )

    def _multiplied(self, matrix: DataFrame, candidates: DataFrame) -> DataFrame:
        operands = candidates.join(
            matrix.select("node", "copies", "members"), "node"
        ).withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        return operands.groupBy("low", "high").applyInArrow(
            lambda block_pair: _compare_blocks(block_pair, self.percent),
            "node long, root long, links long",
        )

    def _slack(self, sizes: np.ndarray) -> np.ndarray:
        return sizes.astype(np.int64) * (100 - self.percent) // 100

    def _describe(self, texts: pa.Array) -> pa.StructArray:
        sets = self.sets_of(texts)
        digests, row_ids = _digest_sets(sets)
        return to_struct_array(
            size=sets.sizes, digest=pa.array(digests, pa.binary()), row=row_ids
        )

    def _first_columns(
        self, fraction: float, buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's packed entries for the first block of columns.

        Identical sets and shared columns are deduplicated within the task before the shuffle.
        """
        seen_rows = parcels.DuplicateHashTracker()
        seen_columns = parcels.DuplicateHashTracker()
        for batch in slice_batches(batches, SLICE_BYTES):
            sets = self.sets_of(batch["text"])
            row_ids = _digest_sets(sets)[1]
            new_rows, _ = seen_rows.sort_out(row_ids)
            block = sets.where(sets.values >> 48 < int(fraction * 2**16)).take(new_rows)
            entries = _matrix_entries(block, row_ids[new_rows], sets.sizes[new_rows])
            to_emit, is_shared = seen_columns.sort_out(block.values)
            entries["row"][is_shared] = _MULTIPLE_ROWS
            yield parcels.pack_by_bucket(
                entries[to_emit], block.values[to_emit] >> 32, buckets
            )

    def _beyond_slack(self, counts: np.ndarray) -> pa.RecordBatch:
        row_ids, first_indices, inverse = np.unique(
            counts["row"], return_index=True, return_inverse=True
        )
        singleton_counts = np.bincount(inverse, counts["columns"])
        return pa.record_batch(
            {
                "row": row_ids[
                    singleton_counts > self._slack(counts["size"][first_indices])
                ]
            }
        )

    def _prefixes(self, groups: np.ndarray) -> pa.RecordBatch:
        groups = groups[np.lexsort((groups["bundle"], groups["rows"], groups["row"]))]
        starts, lengths = find_runs(groups["row"])
        offsets = sizes_to_offsets(groups["columns"])[:-1]
        in_prefix = offsets - np.repeat(offsets[starts], lengths) <= self._slack(
            groups["size"]
        )
        shared = groups[
            in_prefix
            & (groups["rows"] > 1)
            & run_start_mask(groups["row"], groups["bundle"])
        ]
        starts, lengths = find_runs(shared["row"])
        # Blocking on the most frequent column group keeps a hot column's rows in few blocks.
        most_frequent = shared[starts + lengths - 1]
        prefixes = RaggedArray.of_sizes(shared["bundle"].copy(), lengths).to_lists()
        columns = [
            most_frequent["row"].copy(),
            most_frequent["size"].copy(),
            most_frequent["leader"].copy(),
            prefixes,
        ]
        return pa.record_batch(columns, ["node", "size", "leader", "bundles"])


def _candidate_blocks(entries: DataFrame) -> DataFrame:
    """Pair each ``node`` and its ``block`` with every candidate block (``other``) outside its cluster."""
    blocks = entries.selectExpr(
        "bundle", "family other_family", "band other_band", "block other"
    )
    clusters = SizedTable.of(entries.select("bundle", "family").distinct())
    cluster_blocks = clusters.join_to(blocks.distinct(), ["bundle"], "inner")
    needs_comparison = (F.col("family") == _NO_CLUSTER) | (
        F.col("family") != F.col("other_family")
    )
    candidates = SizedTable.of(cluster_blocks.where(needs_comparison)).join_to(
        entries, ["bundle", "family"], "inner"
    )
    return (
        candidates.where("abs(band - other_band) <= 1")
        .select("node", "block", "other")
        .distinct()
    )


def _pivot_candidate_blocks(entries: DataFrame, pivots: SizedTable) -> DataFrame:
    """Pair each row with its smallest and largest pivot, each of which forms its own block.

    The result has the same schema as `_candidate_blocks`.
    """
    candidates = pivots.join_to(entries, ["bundle"], "inner").where(
        F.col("node") != F.col("pivot")
    )
    node_pivots = candidates.groupBy("node", "block").agg(
        F.expr("array(min(pivot), max(pivot)) pivots")
    )
    pairs = node_pivots.withColumn("pivot", F.explode("pivots")).withColumn(
        "own", F.xxhash64("pivot")
    )
    both_directions = (
        "stack(2, node, block, own, pivot, own, block) as (node, block, other)"
    )
    return pairs.selectExpr(both_directions).distinct()


def _spanning_forest(products: DataFrame) -> DataFrame:
    return products.where(F.col("node") != F.col("root")).selectExpr("node a", "root b")


def _build_column_groups(matrix: DataFrame) -> DataFrame:
    """Return packed records with each row's column groups and their frequencies.

    Entries are shuffled by column to be counted. Hot columns are instead detected up front, and
    their entries are bucketed by row. The links do not depend on which columns are treated as hot,
    so it is safe to detect them from a sample.
    """
    spark = matrix.sparkSession
    sets = matrix.select("node", "members")
    row_count, total_members = matrix.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    buckets = parcels.bucket_count(spark, total_members)
    threshold = max(settings.MAX_KEY_ROWS.get(spark), total_members / _MAX_HOT_COLUMNS)
    hot_columns = (
        _find_hot_columns(sets, threshold)
        if row_count > threshold
        else np.empty(0, _HOT_COLUMN_DTYPE)
    )
    hot_columns_bc = spark.sparkContext.broadcast(hot_columns)

    def pack_sets(pack_fn: Callable[..., pa.RecordBatch]) -> DataFrame:
        return map_text_batches(
            sets,
            lambda batch: pack_fn(batch, hot_columns_bc.value, buckets),
            parcels.PACKED_SCHEMA,
        )

    non_hot = parcels.reduce_by_bucket(
        pack_sets(_pack_non_hot_entries),
        _ENTRY_DTYPE,
        partial(_pack_column_groups, buckets),
    )
    return (
        non_hot.union(pack_sets(_pack_hot_column_groups))
        if len(hot_columns)
        else non_hot
    )


def _find_hot_columns(sets: DataFrame, threshold: float) -> np.ndarray:
    def explode_members(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"column": RaggedArray.of_bytes(batch["members"], np.int64).values}
        )

    sample_interval = max(1, int(threshold / _SAMPLED_ROWS_AT_LIMIT))
    sample = map_text_batches(
        sets.where(F.xxhash64("node") % sample_interval == 0),
        explode_members,
        "column long",
    )
    counts = sample.groupBy("column").agg(
        (F.count("*") * sample_interval).alias("rows")
    )
    hot_columns = counts.where(F.col("rows") > threshold).toArrow().sort_by("column")
    row_counts = np.minimum(hot_columns["rows"], np.iinfo(np.int32).max)
    return parcels.make_records(
        _HOT_COLUMN_DTYPE, column=hot_columns["column"].to_numpy(), rows=row_counts
    )


def _digest_sets(sets: RaggedArray) -> tuple[list[bytes], np.ndarray]:
    """Return each set's 128-bit digest, and the digest's first 64 bits as an integer."""
    digests = [xxhash.xxh3_128_digest(members) for members in sets]
    return digests, np.frombuffer(b"".join(digests), np.int64)[::2].copy()


def _matrix_entries(
    sets: RaggedArray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    set_indices = sets.owners()
    return parcels.make_records(
        _ENTRY_DTYPE, row=rows[set_indices], size=sizes[set_indices], column=sets.values
    )


def _pack_non_hot_entries(
    batch: pa.RecordBatch, crowded: np.ndarray, buckets: int
) -> pa.RecordBatch:
    sets = RaggedArray.of_bytes(batch["members"], np.int64)
    non_hot_members = sets.where(~np.isin(sets.values, crowded["column"]))
    entries = _matrix_entries(non_hot_members, batch["node"].to_numpy(), sets.sizes)
    return parcels.pack_by_bucket(entries, non_hot_members.values >> 32, buckets)


def _pack_hot_column_groups(
    batch: pa.RecordBatch, crowded: np.ndarray, buckets: int
) -> pa.RecordBatch:
    sets = RaggedArray.of_bytes(batch["members"], np.int64)
    hot_members = sets.where(np.isin(sets.values, crowded["column"]))
    records = parcels.make_records(
        _COLUMN_GROUP_DTYPE,
        row=batch["node"].to_numpy()[hot_members.owners()],
        size=sets.sizes[hot_members.owners()],
        columns=1,
        rows=crowded["rows"][crowded["column"].searchsorted(hot_members.values)],
        bundle=hot_members.values,
        leader=hot_members.values,
    )
    return parcels.pack_by_bucket(records, mix64(records["row"]), buckets)


def _group_by_column(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return one entry per row, row indices sorted by column, and each column's start and length."""
    _, first_indices, row_indices = np.unique(
        entries["row"], return_index=True, return_inverse=True
    )
    cells = np.sort(
        entries["column"].astype(np.uint64) << 32 | row_indices.astype(np.uint64)
    )
    cells = cells[run_start_mask(cells)]
    return entries[first_indices], cells.astype(np.uint32), *find_runs(cells >> 32)


def _count_singleton_columns(buckets: int, entries: np.ndarray) -> pa.RecordBatch:
    rows, row_indices, starts, lengths = _group_by_column(entries)
    singleton_counts = np.bincount(
        row_indices[starts[lengths == 1]], minlength=len(rows)
    )
    records = parcels.make_records(
        _SINGLETON_DTYPE, row=rows["row"], size=rows["size"], columns=singleton_counts
    )
    records = records[singleton_counts > 0]
    return parcels.pack_by_bucket(records, mix64(records["row"]), buckets)


def _pack_column_groups(buckets: int, entries: np.ndarray) -> pa.RecordBatch:
    rows, row_indices, starts, lengths = _group_by_column(entries)
    signatures = np.add.reduceat(mix64(rows["row"] + 1)[row_indices], starts)
    group_ids, first_indices, column_counts = np.unique(
        signatures, return_index=True, return_counts=True
    )
    postings = RaggedArray.of_sizes(row_indices, lengths).take(first_indices)
    group_indices = postings.owners()
    group_rows = rows[postings.values]
    records = parcels.make_records(
        _COLUMN_GROUP_DTYPE,
        row=group_rows["row"],
        size=group_rows["size"],
        columns=column_counts[group_indices],
        rows=postings.sizes[group_indices],
        bundle=group_ids[group_indices],
        leader=group_rows["row"][postings.offsets[group_indices]],
    )
    return parcels.pack_by_bucket(records, mix64(records["row"]), buckets)


def _compare_blocks(block_pair: pa.Table, percent: int) -> pa.Table:
    """Compare two blocks, or one with itself, and return each linked row's link count and root."""
    block_pair = block_pair.sort_by("node")
    node, block, copies = (
        block_pair[name].to_numpy() for name in ("node", "block", "copies")
    )
    sets = RaggedArray.of_bytes(block_pair["members"], np.uint64)
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())
    size_sums = sets.sizes[left, None] + sets.sizes[right]
    is_match = (
        _intersection_sizes(sets, left, right) * (100 + percent) >= percent * size_sums
    )
    is_same_block = block.min() == block.max()
    left_matches, right_matches = np.nonzero(
        np.triu(is_match, 1) if is_same_block else is_match
    )
    src = np.concatenate([left[left_matches], right[right_matches]])
    dst = np.concatenate([right[right_matches], left[left_matches]])

    link_counts = np.bincount(src, copies[dst], len(node)).astype(np.int64)
    roots = np.arange(len(node))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table({"node": node, "root": node[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as a tiled matrix product over the shared columns."""
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = sets.owners()[is_shared[inverse]]
    columns = sizes_to_offsets(is_shared)[inverse[is_shared[inverse]]]
    column_count = int(is_shared.sum())
    tile_width = _TILE_CELLS // len(sets)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, column_count, tile_width):
        in_tile = (columns >= start) & (columns < start + tile_width)
        tile = np.zeros((len(sets), min(tile_width, column_count - start)), np.float32)
        tile[rows[in_tile], columns[in_tile] - start] = 1
        overlaps += (tile[left] @ tile[right].T).astype(np.int64)
    return overlaps
