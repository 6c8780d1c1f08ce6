"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Anchor words are common in running prose but rare in menus and advertisements. A spot signature is
an anchor plus the chain of content words that follows it, and a fingerprint is the set of a text's
signatures. It depends only on that text, so fingerprints are comparable across corpora.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from claimspark.llm.documents import map_text_batches, apply_text_udf, to_struct_array
from claimspark.llm.ragged import RaggedArray, sizes_to_offsets, find_runs
from claimspark.llm.set_join import SetSimilarityJoin, partition_width
from claimspark.llm.words import WordSpans, mix64

MIN_PERCENT = 80
_COMPARISON_SCHEMA = (
    "fingerprint binary, partition long, match boolean, likeness double"
)

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = (
    "a an the this that is are was were be been has have had can will do does did "
    "der die das den dem des ein eine einen ist sind war hat wird "
    "le la les un une du est sont ont "
    "el los las lo una del es son fue"
)
# Conjunctions, prepositions and pronouns of the same languages. Chains skip these and the anchors.
STOPWORDS = (
    "and or but of to in on at by for from with as it not "
    "und oder von zu mit auf für im sich nicht "
    "et ou de à au en dans sur pour avec que qui pas "
    "y o con por para se no"
)


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures of ``chain_length`` content words, every ``spot_distance``-th after an anchor."""

    anchors: str = ANCHORS
    fillers: str = STOPWORDS
    chain_length: int = 2
    spot_distance: int = 1
    bare_words: int = 40

    def signatures(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted set of signature hashes.

        Chains are truncated at the end of the text. A span without anchors gets hash-based fallback
        anchors if it is the whole text or has at least ``bare_words`` words, far more than a normal
        gap in prose. This ensures that long passages such as lists or text in an unsupported
        language still produce signatures.
        """
        words = WordSpans.normalized(texts).hashes()
        anchors, stopwords = WordSpans.normalized(
            pa.array([self.anchors, self.fillers])
        ).hashes()
        is_anchor = np.isin(words.values, anchors)
        is_content = ~(is_anchor | np.isin(words.values, stopwords))
        content = words.where(is_content)
        next_content = sizes_to_offsets(is_content)[1:]
        # An anchor with no content word after it carries no information about the text.
        has_chain = next_content < np.repeat(content.offsets[1:], words.sizes)
        is_anchor |= self._further_anchors(words, is_anchor & has_chain)

        spots = words.where(is_anchor)
        next_content = next_content[is_anchor]
        ends = np.repeat(content.offsets[1:], spots.sizes)
        for step in range(1, self.chain_length + 1):
            position = next_content + step * self.spot_distance - 1
            in_bounds = position < ends
            spots.values[in_bounds] = mix64(
                mix64(spots.values[in_bounds]) + content.values[position[in_bounds]]
            )
        return spots.distinct()

    def fingerprint(self) -> Column:
        """Return the signatures of ``text``, eight bytes each; empty if it is null or has no words."""
        return apply_text_udf(
            lambda texts: self.signatures(texts).to_binary(), "binary"
        )

    def compare(
        self,
        rows: DataFrame,
        other_columns: Sequence[str],
        percent: int = MIN_PERCENT,
        measure_all: bool = False,
    ) -> DataFrame:
        """Compare ``text`` with ``other_columns`` row by row, replacing each column with a struct.

        The struct holds the text's ``fingerprint``, its length ``partition``, whether it is a
        ``match`` for ``text`` at the ``percent`` threshold, and if so their Jaccard similarity
        (``likeness``). Pairs more than one partition apart are skipped, and other comparisons stop
        early once a match is impossible. With ``measure_all``, pruned comparisons are completed so
        that every pair gets a similarity.

        A null text has an empty fingerprint. Two empty fingerprints have similarity 1 but do not
        match. Texts are never truncated, duplicate rows get identical results, other columns pass
        through, and empty input returns no rows.
        """
        text_columns = ["text", *other_columns]
        result_type = StructType.fromDDL(_COMPARISON_SCHEMA)
        fields = [
            StructField(f.name, result_type) if f.name in text_columns else f
            for f in rows.schema
        ]
        compare_batch = partial(self._compare_batch, text_columns, percent, measure_all)
        return map_text_batches(rows, compare_batch, StructType(fields))

    def near_duplicates(self, docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
        """Return each document's ``n_signatures``, ``n_links`` and its component's smallest id.

        Fingerprints with at least ``percent`` similarity are linked. They are partitioned by set
        size, and only pairs that pass the length and prefix filters are compared. The filters cause
        no false negatives.

        Null texts and texts without words have no signatures and are never linked. Duplicate rows
        are linked like duplicate texts, texts are never truncated, and empty input returns no rows.
        """
        components = SetSimilarityJoin(self.signatures, percent).classes(docs)
        return components.select(
            "key.doc_id",
            F.col("size").alias("n_signatures"),
            F.col("first.doc_id").alias("component_id"),
            "n_links",
        )

    def _further_anchors(self, words: RaggedArray, is_anchor: np.ndarray) -> np.ndarray:
        """Mark fallback anchors: the first word and local hash minima of each long anchorless span.

        This selects about every third word, and an edit only affects the selection near it.
        """
        text_indices = words.owners()
        hashes = words.values
        starts, lengths = find_runs(is_anchor, text_indices)
        is_long = lengths >= np.minimum(
            self.bare_words, words.sizes[text_indices[starts]]
        )
        is_selected = hashes <= np.roll(hashes, -1)
        is_selected[starts + lengths - 1] = True
        is_selected &= hashes <= np.roll(hashes, 1)
        is_selected[starts] = True
        return is_selected & np.repeat(is_long & ~is_anchor[starts], lengths)

    def _compare_batch(
        self,
        text_columns: list[str],
        percent: int,
        measure_all: bool,
        batch: pa.RecordBatch,
    ) -> pa.RecordBatch:
        sets_by_column = {name: self.signatures(batch[name]) for name in text_columns}
        for name, sets in sets_by_column.items():
            comparison = _compare_sets(
                sets_by_column["text"], sets, percent, measure_all
            )
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, comparison
            )
        return batch


class OverlapState(NamedTuple):
    """State of an incremental set intersection: the ``shared`` count and the ``unread`` members."""

    shared: int
    unread: np.ndarray
    longer: np.ndarray

    @classmethod
    def pruned(cls, left: np.ndarray, right: np.ndarray, needed: float) -> OverlapState:
        """Scan the smaller sorted set, stopping early once the overlap cannot reach ``needed``."""
        state = cls(0, *sorted((left, right), key=len))
        step = 0
        while (
            len(state.unread)
            and (slack := state.shared + len(state.unread) - needed) >= 0
        ):
            # The first step rules out unrelated sets; doubling limits the number of later steps.
            step = max(int(slack) + 1, 2 * step)
            state = state.read(step)
        return state

    def read(self, count: int) -> OverlapState:
        """Return the state after scanning the next ``count`` members."""
        probes, longer = self.unread[:count], self.longer
        match_count = np.count_nonzero(
            longer.take(longer.searchsorted(probes), mode="clip") == probes
        )
        return OverlapState(self.shared + match_count, self.unread[count:], longer)

    def finished(self) -> int:
        """Scan any remaining members and return the full intersection size."""
        return self.read(len(self.unread)).shared if len(self.unread) else self.shared


def _compare_sets(
    left: RaggedArray, right: RaggedArray, percent: int, measure_all: bool
) -> pa.StructArray:
    left_partitions, right_partitions = (
        _partitions(sets, percent) for sets in (left, right)
    )
    size_sums = left.sizes.astype(np.int64) + right.sizes
    min_overlap = np.maximum(-(-percent * size_sums // (100 + percent)), 1)
    min_overlap = np.where(
        abs(right_partitions - left_partitions) <= 1, min_overlap, np.inf
    )
    if right is left:
        overlap, is_match = left.sizes, left.sizes > 0
    else:
        states = list(map(OverlapState.pruned, left, right, min_overlap.tolist()))
        overlap = np.array([state.shared for state in states])
        is_match = overlap >= min_overlap
        if measure_all:
            overlap = np.array([state.finished() for state in states])
    similarity = np.divide(
        overlap, size_sums - overlap, out=np.ones(len(size_sums)), where=size_sums > 0
    )
    return to_struct_array(
        fingerprint=right.to_binary(),
        partition=right_partitions,
        match=is_match,
        likeness=pa.array(similarity, mask=~(is_match | measure_all)),
    )


def _partitions(sets: RaggedArray, percent: int) -> np.ndarray:
    return (np.log(np.maximum(sets.sizes, 1)) / partition_width(percent)).astype(
        np.int64
    )
