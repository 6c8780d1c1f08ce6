"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark.llm.documents import (
    WORD_PATTERN,
    deduplicate_rows,
    row_key,
    text_or_empty,
    exclude_keys,
)
from claimspark.llm.hamming_join import BITS, HammingJoin
from claimspark.llm.ragged import RaggedArray
from claimspark.operators.joins import SALT, join_lookup, with_salt
from claimspark.shipping import ship_library
from claimspark.sources.workspace import checkpoint, stage


@dataclass(frozen=True)
class SimHash:
    """Fingerprints texts from shingles of ``words`` words and links them using ``join``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    is a single shingle. Null texts and texts without words get fingerprint 0 and are linked like
    any other. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """

    words: int = 5
    join: HammingJoin = HammingJoin()

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key`` and ``fingerprint``.

        A fingerprint bit is set if it is set in more than half of the shingle hashes. Each shingle
        is space-joined, hashed with XXH64 and counted once per occurrence.
        """
        lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
        words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")
        starts = F.sequence(
            F.lit(0), F.greatest(F.size("words") - self.words, F.lit(0))
        )

        def hash_shingle(start: Column) -> Column:
            # Inside a lambda, ``slice`` would copy the whole word array for every shingle.
            shingle = (F.get("words", start + offset) for offset in range(self.words))
            return F.xxhash64(F.concat_ws(" ", *shingle))

        hashes = F.when(F.size("words") > 0, F.transform(starts, hash_shingle)).alias(
            "hashes"
        )
        hashed = docs.select(row_key().alias("key"), words).select("key", hashes)
        ship_library(docs.sparkSession)
        schema = StructType([hashed.schema["key"]]).add("fingerprint", "long")
        return hashed.mapInArrow(_majority_bits, schema)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component, including its own, and
        is null only if all those ids are null. Duplicate texts and rows share one fingerprint,
        which is compared once.
        """
        return self._classes(docs).select(
            "key.doc_id",
            F.format_string("%016x", "fingerprint").alias("fingerprint"),
            F.col("first.doc_id").alias("component_id"),
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, preserving all columns.

        If several rows in a component share that id, only one is kept.
        """
        components = checkpoint(self._classes(docs))
        is_canonical = F.col("key") == F.col("first")
        canonical_docs = exclude_keys(docs, components.where(~is_canonical))
        return deduplicate_rows(
            canonical_docs, row_key(), components.where(is_canonical).select("key")
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and its component's smallest key (``first``)."""
        fingerprints = stage(self.fingerprints(docs))
        aggregates = F.min("key").alias("key"), F.count("*").alias("rows")
        distinct = stage(fingerprints.groupBy("fingerprint").agg(*aggregates))
        linked = distinct.join(self.join.components(distinct), "fingerprint", "left")
        duplicates = linked.where(
            F.isnotnull("component") | (F.col("rows") > 1)
        ).select(
            "fingerprint",
            "key",
            F.coalesce("component", "fingerprint").alias("component"),
            F.col("fingerprint").alias(SALT),
        )
        duplicates = checkpoint(duplicates)
        min_keys = duplicates.groupBy("component").agg(F.min("key").alias("first"))
        components = join_lookup(duplicates, min_keys, ["component"]).select(
            "fingerprint", "first"
        )
        assignments = join_lookup(with_salt(fingerprints), components, ["fingerprint"])
        return assignments.select(
            "key", "fingerprint", F.coalesce("first", "key").alias("first")
        )


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = RaggedArray.of_lists(batch["hashes"])
        non_empty = np.flatnonzero(hashes.sizes)
        starts = hashes.offsets[non_empty]
        sizes = hashes.sizes[non_empty]
        fingerprints = np.zeros(len(hashes), np.int64)
        for shift in range(0, BITS, 8):
            octets = (hashes.values >> shift).astype(np.uint8)
            for bit in range(8):
                votes = np.add.reduceat(octets >> bit & 1, starts, dtype=np.int32)
                fingerprints[non_empty] |= (votes > sizes // 2).astype(np.int64) << (
                    shift + bit
                )
        yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})
