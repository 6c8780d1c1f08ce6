"""Substring deduplication by compacting the de Bruijn graph of the corpus.

Every k-mer (``window`` consecutive words) is an edge. An edge *merges* if its occurrences are
preceded by different words, and *forks* if they are followed by different words. The graph does not
branch between such edges, so a path there always occurs in full and is repeated if and only if its
edges are.

1. Equal k-mers have equal minimizers. Spans whose minimizers occur once contain no repeated edge
   and are left out of the graph. The remaining candidate spans (``stretch``) are deduplicated.
2. An aggregation finds the branching edges. Joining them back to their source positions splits each
   candidate span into compacted paths, in a single join regardless of path length.
3. The source words at those positions are hashed with SHA-256, and a span counts as repeated only
   if another span has the same words. An edge hash collision never causes a word to be removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm import parcels
from claimspark.llm.documents import (
    select_key_and_text,
    map_text_batches,
    to_struct_array,
    text_or_empty,
    with_lookup_columns,
    with_struct_fields,
)
from claimspark.llm.ragged import RaggedArray, run_start_mask, find_runs
from claimspark.llm.words import WordSpans, mix64, rolling_hashes, window_starts
from claimspark.operators.joins import SALT, SizedTable, join_lookup
from claimspark.sources.workspace import checkpoint, stage

WINDOW_WORDS = 35

_BYTES_PER_WORD = 6
# A range of edges in one document that share a minimizer or are already known to be candidates.
_RANGE_DTYPE = np.dtype(
    [("row", "i8"), ("known", "?"), ("start", "i4"), ("stop", "i4"), ("seed", "u4")]
)
_TEXT_SCHEMA = pa.schema(
    [("index", pa.int64()), ("offset", pa.int32()), ("text", pa.binary())]
)
_PATH_SCHEMA = pa.schema(
    [("stretch", pa.int64()), ("path", pa.binary())]
    + [(name, pa.int32()) for name in ("start", "stop", "times")]
)


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the ``doc_id`` and word positions (``start`` to ``stop``) of each repeated path.

    ``path`` is the SHA-256 of the path's words and ``occurrences`` is its count across the corpus.
    Adjacent spans overlap, and consecutive traversals of a loop in the graph form one span.
    """
    candidates, paths = _find_repeated_paths(docs, window)
    return (
        SizedTable.of(paths)
        .join_to(candidates, ["digest"], "inner")
        .select(
            "key.doc_id",
            (F.col("offset") + F.col("start")).alias("start"),
            (F.col("offset") + F.col("stop")).alias("stop"),
            F.lower(F.hex("path")).alias("path"),
            "occurrences",
        )
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, space-joined).

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere, even
    in the same document. Every copy of a passage is removed, including those in duplicate rows.
    Words are split on ASCII whitespace and compared without normalization; a null text has no
    words. Texts are never truncated, existing columns with these three names are overwritten, and
    empty input returns no rows.
    """
    candidates, paths = _find_repeated_paths(docs, window)
    sorted_bounds = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "stop")
    )
    spans = paths.groupBy("digest").agg(*sorted_bounds)
    merged = spans.select(
        "digest", _merge_spans(F.col("starts"), F.col("stops")).alias("bounds")
    )
    doc_spans = SizedTable.of(merged).join_to(candidates, ["digest"], "inner")
    absolute_bounds = F.transform("bounds", lambda bound: bound + F.col("offset"))
    doc_bounds = doc_spans.groupBy("key").agg(
        F.flatten(F.collect_set(absolute_bounds)).alias("bounds")
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    with_bounds = with_lookup_columns(
        docs, doc_bounds, lambda lookup: {"kept_text": lookup["bounds"]}
    )
    return with_struct_fields(
        with_bounds, remove_spans_udf.asNondeterministic()(text_or_empty(), "kept_text")
    )


def _merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping sorted spans into one array of alternating starts and stops."""
    merged_starts = F.filter(
        starts, lambda start, i: start > F.coalesce(F.get(stops, i - 1), F.lit(-1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: stop < F.coalesce(F.get(starts, i + 1), stop + 1)
    )
    return F.sort_array(F.concat(merged_starts, merged_stops))


def _find_repeated_paths(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return the candidate span locations and their repeated paths, both keyed by ``digest``."""
    if window < 1:
        raise ValueError("a window holds at least one word")
    candidates = stage(_find_candidate_spans(docs, window))
    span_counts = candidates.groupBy("digest").agg(
        F.count("*").alias("n"), F.first("text").alias("text")
    )
    distinct_spans = stage(
        span_counts.withColumn("stretch", F.monotonically_increasing_id())
    )

    edges = map_text_batches(
        distinct_spans.select("stretch", "text"),
        partial(_kmer_edges, window),
        "stretch long, position int, edge long, before long, after long",
    )
    branch_flags = edges.groupBy("edge").agg(
        (F.min("before") != F.max("before")).alias("merges"),
        (F.min("after") != F.max("after")).alias("forks"),
    )
    salted = edges.withColumn(SALT, F.col("stretch") + F.col("position"))
    branches = SizedTable.of(branch_flags.where("merges or forks")).join_to(
        salted, ["edge"], "inner"
    )
    cut_positions = F.expr(
        "array(if(merges, position, null), if(forks, position + 1, null))"
    )
    cuts = branches.select("stretch", F.explode(cut_positions).alias("cut"))
    cuts = cuts.groupBy("stretch").agg(F.collect_list("cut").alias("cuts"))

    spans_with_cuts = distinct_spans.select("stretch", "text").join(
        cuts, "stretch", "left"
    )
    schema = "stretch long, path binary, start int, stop int, times int"
    paths = map_text_batches(spans_with_cuts, partial(_compacted_paths, window), schema)
    paths = checkpoint(
        paths.join(distinct_spans.select("stretch", "digest", "n"), "stretch")
    )
    path_counts = paths.groupBy("path").agg(
        F.sum(F.col("times") * F.col("n")).alias("occurrences")
    )
    repeated = SizedTable.of(path_counts.where(F.col("occurrences") > 1))
    return candidates.drop("text"), repeated.join_to(paths, ["path"], "inner")


def _find_candidate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return maximal runs of edges with repeated minimizers: ``key``, word ``offset`` and ``text``."""
    texts = select_key_and_text(docs).withColumn("row", F.xxhash64("key"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    seed_words = window // 2 + 1
    estimated_minimizers = 2 * total_bytes / _BYTES_PER_WORD / (window - seed_words + 2)
    buckets = parcels.bucket_count(docs.sparkSession, estimated_minimizers)

    select_minimizers = partial(
        _minimizers, window, seed_words, buckets, parcels.DuplicateHashTracker()
    )
    seeds = map_text_batches(
        texts.select("row", "text"), select_minimizers, parcels.PACKED_SCHEMA
    )
    repeated = parcels.reduce_by_bucket(
        seeds, _RANGE_DTYPE, partial(_repeated_seeds, buckets)
    )
    bounds = parcels.reduce_by_bucket(
        repeated, _RANGE_DTYPE, _bounds_per_row, "row long, bounds array<int>"
    )
    with_bounds = join_lookup(texts, bounds, ["row"]).where(F.isnotnull("bounds"))
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, offset int, text binary"
    )
    candidates = map_text_batches(
        with_bounds, partial(_extract_span_texts, window), schema
    )
    return candidates.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _minimizers(
    window: int,
    seed_words: int,
    buckets: int,
    seen: parcels.DuplicateHashTracker,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    """Emit each minimizer once, marking those repeated within the task as known candidates."""
    words = WordSpans.between_spaces(batch["text"]).hashes()
    edges = window_starts(words, window)
    seeds = rolling_hashes(words.values, seed_words)
    rolling_min = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    seeds_per_window = window - seed_words + 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    minimizer_indices = rolling_min[edges.values].astype(np.uint32)

    run_starts, lengths = find_runs(minimizer_indices)
    seeds = seeds[minimizer_indices[run_starts]]
    text_indices = edges.owners(run_starts)
    start = run_starts - edges.offsets[text_indices]
    row = batch["row"].to_numpy()[text_indices]
    ranges = parcels.make_records(
        _RANGE_DTYPE, row=row, start=start, stop=start + lengths, seed=seeds
    )
    to_emit, is_duplicate = seen.sort_out(seeds)
    known_ranges = _merge_ranges(ranges[is_duplicate])
    bucket_keys = np.concatenate([seeds[to_emit] >> 32, mix64(known_ranges["row"])])
    return parcels.pack_by_bucket(
        np.concatenate([ranges[to_emit], known_ranges]), bucket_keys, buckets
    )


def _repeated_seeds(buckets: int, ranges: np.ndarray) -> pa.RecordBatch:
    _, inverse, counts = np.unique(
        ranges["seed"], return_inverse=True, return_counts=True
    )
    candidates = _merge_ranges(ranges[ranges["known"] | (counts[inverse] > 1)])
    return parcels.pack_by_bucket(candidates, mix64(candidates["row"]), buckets)


def _merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Merge each row's overlapping or adjacent ranges and return them sorted."""
    ranges = ranges[np.lexsort((ranges["start"], ranges["row"]))]
    row_offsets = np.cumsum(run_start_mask(ranges["row"])) << 32
    is_start = np.ones(len(ranges), bool)
    is_start[1:] = (row_offsets + ranges["start"])[1:] > np.maximum.accumulate(
        row_offsets + ranges["stop"]
    )[:-1]
    merged = ranges[is_start]
    merged["stop"] = np.maximum.reduceat(ranges["stop"], np.flatnonzero(is_start))
    merged["known"], merged["seed"] = True, 0
    return merged


def _bounds_per_row(ranges: np.ndarray) -> pa.RecordBatch:
    merged = _merge_ranges(ranges)
    run_starts, lengths = find_runs(merged["row"])
    bounds = RaggedArray.of_sizes(
        np.stack([merged["start"], merged["stop"]], 1).ravel(), 2 * lengths
    )
    return pa.record_batch(
        {"row": merged["row"][run_starts], "bounds": bounds.to_lists()}
    )


def _split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.tobytes().split() for text in RaggedArray.of_bytes(texts))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _extract_span_texts(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    documents = enumerate(
        zip(_split_words(batch["text"]), batch["bounds"].to_pylist(), strict=True)
    )
    rows = [
        (index, start, b" ".join(words[start : stop + window - 1]))
        for index, (words, bounds) in documents
        for start, stop in batched(bounds, 2)
        if start + window <= len(words)
    ]
    spans = _to_record_batch(rows, _TEXT_SCHEMA)
    return spans.set_column(0, "key", batch["key"].take(spans["index"]))


def _kmer_edges(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return every k-mer with the hashes of the previous and next word, or 0 at a span boundary."""
    words = WordSpans.between_spaces(batch["text"]).hashes()
    starts = window_starts(words, window)
    word_indices = starts.values
    text_indices = starts.owners()
    hashes = words.values.view(np.int64)
    position = word_indices - words.offsets[text_indices]
    has_next = word_indices + window < words.offsets[text_indices + 1]
    columns = {
        "stretch": batch["stretch"].to_numpy()[text_indices],
        "position": position.astype(np.int32),
        "edge": rolling_hashes(words.values, window)[word_indices].view(np.int64),
        "before": np.where(position > 0, hashes[word_indices - 1], 0),
        "after": np.where(has_next, hashes.take(word_indices + window, mode="clip"), 0),
    }
    return pa.record_batch(columns)


def _compacted_paths(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    spans = zip(
        batch["stretch"].to_pylist(),
        _split_words(batch["text"]),
        batch["cuts"].to_pylist(),
    )
    for span_id, words, cuts in spans:

        def hash_path(edge_range: tuple[int, int], words: list[bytes] = words) -> bytes:
            return hashlib.sha256(
                b" ".join(words[edge_range[0] : edge_range[1] + window - 1])
            ).digest()

        bounds = sorted({0, len(words) - window + 1, *(cuts or ())})
        for path_hash, group in groupby(pairwise(bounds), hash_path):
            repeats = list(group)
            rows.append(
                (
                    span_id,
                    path_hash,
                    repeats[0][0],
                    repeats[-1][1] + window - 1,
                    len(repeats),
                )
            )
    return _to_record_batch(rows, _PATH_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    word_counts = []
    removed_counts = []
    kept_texts = []
    for words, bounds in zip(_split_words(texts), spans.to_pylist(), strict=True):
        kept_words, cursor = [], 0
        for start, stop in sorted(batched(bounds or (), 2)):
            kept_words += words[cursor:start]
            cursor = max(cursor, stop)
        kept_words += words[cursor:]
        word_counts.append(len(words))
        removed_counts.append(len(words) - len(kept_words))
        kept_texts.append(b" ".join(kept_words))
    return to_struct_array(
        n_words=pa.array(word_counts, pa.int64()),
        n_removed=pa.array(removed_counts, pa.int64()),
        kept_text=pa.array(kept_texts, pa.binary()).view(pa.string()),
    )
