"""A character n-gram language model trained on the alphabetic words of a corpus.

The counts are stored in a Spark table. If its measured size is small enough, each task receives the
full table; otherwise a join supplies only the counts needed for that task's tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm.documents import map_text_batches, text_or_empty
from claimspark.llm.ragged import RaggedArray, sizes_to_offsets, find_runs
from claimspark.operators.joins import SizedTable

ORDER = 4
BOUNDARY = " "
START = BOUNDARY * (ORDER - 1)

_PUNCTUATION = ".,;:!?\"'()"
_UNSEEN_PROBABILITY = 1 / 1000
_BACKOFF_WEIGHT = 4.0
_CHARACTER_BITS = 16
_REPLACEMENT_CODE_POINT = 0xFFFD
_PROBABILITY_CACHE_SIZE = 200_000


@dataclass(frozen=True)
class CharacterCounts:
    """A materialized table of each packed ``ngram`` and its ``count``, with no pruning."""

    ngrams: SizedTable

    @classmethod
    def of(cls, docs: DataFrame) -> CharacterCounts:
        """Count character n-grams across all documents."""
        texts = docs.select(text_or_empty().alias("text"))
        counts = map_text_batches(texts, _count_ngrams, "ngram long, count long")
        return cls(
            SizedTable.of(counts.groupBy("ngram").agg(F.sum("count").alias("count")))
        )

    def model(self) -> CharacterModel:
        """Collect the counts into an in-memory model. Raise if they exceed the broadcast limit."""
        if not self.ngrams.is_small:
            raise ValueError("the character counts are too many to collect")
        ngrams, counts = (column.to_numpy() for column in self.ngrams.table.toArrow())
        return CharacterModel.of_ngrams(ngrams.view(np.uint64), counts)

    def endings(self) -> DataFrame:
        """Aggregate counts by packed suffix (``ending``).

        ``seen`` counts n-grams that end in the suffix; ``follow`` counts those whose context does.
        """
        ngram = F.col("ngram")
        count = F.col("count")
        zero = F.lit(0).cast("long")

        def build_suffix_struct(
            key: Column, length: int, ngram_count: Column, context_count: Column
        ) -> Column:
            mask = -(1 << _CHARACTER_BITS * (ORDER - length)) if length else 0
            suffix = key.bitwiseAND(F.lit(mask).cast("long")).alias("ending")
            return F.struct(
                suffix, ngram_count.alias("seen"), context_count.alias("follow")
            )

        context = F.shiftleft(ngram, _CHARACTER_BITS)
        suffix_structs = [
            build_suffix_struct(ngram, length + 1, count, zero)
            for length in range(ORDER)
        ]
        suffix_structs += [
            build_suffix_struct(context, length, zero, count) for length in range(ORDER)
        ]
        by_suffix = self.ngrams.table.select(
            F.inline(F.array(*suffix_structs))
        ).groupBy("ending")
        return by_suffix.agg(
            F.sum("seen").alias("seen"), F.sum("follow").alias("follow")
        )


class CharacterModel:
    """Next-character probabilities within a word, interpolated with lower-order n-grams."""

    def __init__(
        self,
        get_ngram_count: Callable[[str], int],
        get_context_count: Callable[[str], int],
    ) -> None:
        """Store the lookups that count n-grams and contexts ending in a given suffix."""
        self._seen = get_ngram_count
        self._follow = get_context_count
        self._chances: dict[str, float] = {}

    @classmethod
    def of_ngrams(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Build a full model from `packed` n-grams, using at most 32 bytes per n-gram."""
        contexts = ngrams << _CHARACTER_BITS
        return cls(
            _SuffixCounts(ngrams, counts).count, _SuffixCounts(contexts, counts).count
        )

    @classmethod
    def of_endings(cls, rows: Iterable[Mapping[str, int]]) -> CharacterModel:
        """Build a partial model from a subset of `CharacterCounts.endings` rows."""
        counts_by_suffix = {row["ending"]: (row["seen"], row["follow"]) for row in rows}

        def get_counts(suffix: str) -> tuple[int, int]:
            return counts_by_suffix.get(packed(suffix), (0, 0))

        return cls(
            lambda suffix: get_counts(suffix)[0], lambda suffix: get_counts(suffix)[1]
        )

    def cost(self, context: str, character: str) -> float:
        """Return the negative log probability of ``character`` given ``context``."""
        return -math.log(self._chance(context + character))

    def _chance(self, ngram: str) -> float:
        prob = self._chances.get(ngram)
        if prob is None:
            backoff_prob = (
                self._chance(ngram[1:]) if len(ngram) > 1 else _UNSEEN_PROBABILITY
            )
            smoothed_count = self._seen(ngram) + _BACKOFF_WEIGHT * backoff_prob
            prob = smoothed_count / (self._follow(ngram[:-1]) + _BACKOFF_WEIGHT)
            if len(self._chances) >= _PROBABILITY_CACHE_SIZE:
                self._chances.clear()
            self._chances[ngram] = prob
        return prob


class _SuffixCounts:
    """Counts of packed strings, sorted so that keys sharing a suffix are contiguous."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        run_starts, _ = find_runs(keys[order])
        self._keys = keys[order[run_starts]]
        self._before = sizes_to_offsets(counts[order])[np.append(run_starts, len(keys))]

    def count(self, suffix: str) -> int:
        """Return the total count of strings ending in ``suffix``."""
        min_key = packed(suffix) % 2**64
        max_key = min_key + 2 ** (_CHARACTER_BITS * (ORDER - len(suffix))) - 1
        start = self._keys.searchsorted(np.uint64(min_key))
        stop = self._keys.searchsorted(np.uint64(max_key), "right")
        return int(self._before[stop] - self._before[start])


def packed(suffix: str) -> int:
    """Pack an n-gram or suffix into a signed 64-bit integer, last character in the high bits."""
    indexed_chars = enumerate(suffix, start=ORDER - len(suffix))
    bits = sum(
        min(ord(char), _REPLACEMENT_CODE_POINT) << _CHARACTER_BITS * i
        for i, char in indexed_chars
    )
    return bits - (bits >> 63 << 64)


def required_suffixes(ngrams: Iterable[str]) -> list[int]:
    """Return the `packed` suffixes whose counts are needed to score these n-grams."""
    suffixes = {ngram[start:] for ngram in ngrams for start in range(ORDER)}
    return sorted(
        {packed(part) for suffix in suffixes for part in (suffix, suffix[:-1])}
    )


def code_points(strings: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all strings as one flat array."""
    text = RaggedArray.of_bytes(strings).values.tobytes().decode("utf-8", "replace")
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count a batch's n-grams, each packed as four 16-bit characters in one integer.

    Characters outside the Basic Multilingual Plane all map to U+FFFD.
    """
    token_counts = pc.ascii_split_whitespace(batch["text"]).flatten().value_counts()
    words = pc.utf8_lower(pc.ascii_trim(token_counts.field("values"), _PUNCTUATION))
    is_alpha = pc.utf8_is_alpha(words)
    padded = pc.binary_join_element_wise(
        START, words.filter(is_alpha).cast(pa.string()), BOUNDARY, ""
    )
    weights = np.repeat(
        token_counts.field("counts").filter(is_alpha), pc.utf8_length(padded)
    )

    code_units = np.minimum(code_points(padded), _REPLACEMENT_CODE_POINT).astype("<u2")
    ngrams = np.ndarray(
        max(len(code_units) - ORDER + 1, 0), "<i8", code_units, strides=(2,)
    )
    # An n-gram belongs to a word if it ends in a letter, or in the boundary after one.
    is_letter = code_units != ord(BOUNDARY)
    in_word = is_letter[ORDER - 1 :] | is_letter[ORDER - 2 : -1]
    encoded_ngrams = pc.dictionary_encode(ngrams[in_word])
    totals = np.bincount(encoded_ngrams.indices, weights[ORDER - 1 :][in_word]).astype(
        np.int64
    )
    return pa.record_batch({"ngram": encoded_ngrams.dictionary, "count": totals})
