"""Split text at byte-level pre-token boundaries so that each distinct chunk is encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimspark.llm.memo import ArrowCache
from claimspark.llm.ragged import RaggedArray
from claimspark.llm.words import in_range, is_space

# Pre-tokenization pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_by_chunk(
    texts: pa.Array, cache: ArrowCache, encode: Callable[[pa.StringArray], pa.ListArray]
) -> RaggedArray:
    """Tokenize each text by applying ``encode`` to its chunks and concatenating the token IDs.

    A `SPLIT_PATTERN` match never crosses from non-whitespace to whitespace, or from a letter to a
    period or comma, and the pattern has no lookbehind. Splitting there preserves every match.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    data = text_bytes.values
    space_mask = is_space(text_bytes.values)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    # These UTF-8 lead bytes may start non-ASCII whitespace, so don't split after such characters.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] |= is_period_or_comma[1:] & in_range(data[:-1], "a", "z")
    is_boundary[text_bytes.offsets] = True

    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pc.dictionary_encode(RaggedArray(data, chunk_offsets).to_strings())
    ids = RaggedArray.of_lists(
        cache.map(chunks.dictionary, encode).take(chunks.indices)
    )
    return RaggedArray(
        ids.values, ids.offsets[np.searchsorted(chunk_offsets, text_bytes.offsets)]
    )
