"""Split batches of texts into words and compute 64-bit hashes of words and word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimspark.llm.ragged import RaggedArray, concat_ranges

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 64


@dataclass(frozen=True)
class WordSpans:
    """UTF-8 byte ranges of the words in a batch of texts, with offsets that group them by text."""

    text: RaggedArray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def marked(cls, text: RaggedArray, mask: np.ndarray) -> WordSpans:
        """Build spans from the maximal runs of bytes selected by ``mask`` within each text."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        non_empty = text.sizes > 0
        first = text.offsets[:-1][non_empty]
        last = text.offsets[1:][non_empty] - 1
        is_start[first], is_end[last] = mask[first], mask[last]
        starts = np.flatnonzero(is_start)
        return cls(
            text,
            starts,
            np.flatnonzero(is_end) + 1,
            np.searchsorted(starts, text.offsets),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Split texts on ASCII whitespace, without normalisation."""
        text = RaggedArray.of_bytes(texts)
        return cls.marked(text, ~is_space(text.values))

    @classmethod
    def normalized(cls, texts: pa.Array) -> WordSpans:
        """Split texts into lower-case alphanumeric runs, ignoring case and punctuation."""
        text = RaggedArray.of_bytes(pc.utf8_lower(texts))
        data = text.values
        mask = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
        # Exclude the punctuation blocks U+0080-00BF, U+2000-203F and U+3000-303F by lead bytes.
        two_byte_starts = np.flatnonzero(data[:-1] == 0xC2)
        three_byte_starts = np.flatnonzero(
            (data[:-2] >> 1 == 0xE2 >> 1) & (data[1:-1] == 0x80)
        )
        mask[two_byte_starts[:, None] + np.arange(2)] = False
        mask[three_byte_starts[:, None] + np.arange(3)] = False
        return cls.marked(text, mask)

    def hashes(self) -> RaggedArray:
        """Return the word hashes, with one row per text."""
        return RaggedArray(
            hash_slices(self.text.values, self.starts, self.stops), self.offsets
        )


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range from ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each slice of ``data`` eight bytes at a time, vectorised across all slices."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = stops - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.astype(np.uint64) * _GOLDEN_RATIO
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        remaining = sizes[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : stops[index]])
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash over windows of ``width`` hashes, by repeated doubling."""
    if len(hashes) < width:
        return hashes[:0]
    acc, current_width = hashes, 1
    for bit in f"{width:b}"[1:]:
        acc = (
            acc[:-current_width] * pow(_GOLDEN_RATIO, current_width, 2**64)
            + acc[current_width:]
        )
        current_width *= 2
        if bit == "1":
            acc = acc[:-1] * _GOLDEN_RATIO + hashes[current_width:]
            current_width += 1
    return mix64(acc)


def window_starts(words: RaggedArray, width: int) -> RaggedArray:
    """Return, per text, the start index in ``words.values`` of each window of ``width`` words."""
    counts = np.maximum(words.sizes - width + 1, 0)
    return RaggedArray.of_sizes(concat_ranges(words.offsets[:-1], counts), counts)


def ngrams(words: RaggedArray, width: int) -> RaggedArray:
    """Return, per text, the hash of each n-gram of ``width`` words, in order."""
    starts = window_starts(words, width)
    return RaggedArray(
        rolling_hashes(words.values, width)[starts.values], starts.offsets
    )


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return the distinct n-gram hashes of each text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    ngram_hashes = ngrams(words, width)
    sizes = words.sizes
    is_short = (sizes > 0) & (sizes < width)
    short_rows = np.flatnonzero(is_short)
    short_hashes = np.array(
        [rolling_hashes(words[row], sizes[row])[0] for row in short_rows], np.uint64
    )
    values = np.insert(
        ngram_hashes.values, ngram_hashes.offsets[short_rows], short_hashes
    )
    return RaggedArray.of_sizes(values, ngram_hashes.sizes + is_short).distinct()
