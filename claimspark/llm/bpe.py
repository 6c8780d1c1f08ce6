"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens are already in the vocabulary and are resolved in batches with a minimal perfect
hash. The rest go through BPE merges, lowest rank first, using a heap over a linked list. This stays
O(n log n) even for a pre-token of a million bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm import memo
from claimspark.llm.chunks import SPLIT_PATTERN, encode_by_chunk
from claimspark.llm.documents import apply_text_udf, to_struct_array, with_struct_fields
from claimspark.llm.perfect_hash import PerfectHash
from claimspark.llm.ragged import RaggedArray, sizes_to_offsets
from claimspark.shipping import ship_library

_PRE_TOKENIZER_REGEX = regex.compile(SPLIT_PATTERN)
_DECODE_BATCH_ROWS = 512


class BytePairCodec:
    """BPE codec built from a token-to-rank mapping, without special tokens. Ranks are token IDs."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = dict(ranks)
        self._whole = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.array([*ranks.values(), -1], np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._memo = memo.ArrowCache()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token IDs."""
        return encode_by_chunk(texts, self._memo, self._encode_chunks)

    def decode(self, ids: RaggedArray) -> pa.BinaryArray:
        """Decode each row of token IDs to bytes. An out-of-vocabulary ID raises an error."""
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        token_bytes = RaggedArray.of_bytes(tokens)
        return RaggedArray(
            token_bytes.values, token_bytes.offsets[ids.offsets]
        ).to_binary()

    def merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to a pre-token and return its IDs. Tied pairs merge leftmost first."""
        size, get_rank = len(pre_token), self._ranks.get
        # Segments are indexed by start offset. One merged into its predecessor points past the end.
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pre_token[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, stop = heappop(merge_heap)
            middle = next_start[start]
            if middle >= stop or next_start[middle] != stop:
                continue
            next_start[start], next_start[middle], prev_start[stop] = (
                stop,
                size + 1,
                start,
            )
            if (
                start
                and (rank := get_rank(pre_token[prev_start[start] : stop])) is not None
            ):
                heappush(merge_heap, (rank, prev_start[start], stop))
            if (
                stop < size
                and (rank := get_rank(pre_token[start : next_start[stop]])) is not None
            ):
                heappush(merge_heap, (rank, start, next_start[stop]))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pre_token[start : next_start[start]]))
            start = next_start[start]
        return ids

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        split_chunks = list(
            map(_PRE_TOKENIZER_REGEX.findall, chunks.to_numpy(zero_copy_only=False))
        )
        pre_tokens = list(chain.from_iterable(split_chunks))
        vocab_ids = self._ids[
            self._whole.find(pa.array(pre_tokens, pa.string()).view(pa.binary()))
        ]
        ids, id_offsets = array("i"), [0]
        for pre_token, vocab_id in zip(pre_tokens, vocab_ids.tolist(), strict=True):
            if vocab_id < 0:
                ids.fromlist(self.merge(pre_token.encode()))
            else:
                ids.append(vocab_id)
            id_offsets.append(len(ids))
        chunk_offsets = sizes_to_offsets(
            np.fromiter(map(len, split_chunks), np.int64, len(split_chunks))
        )
        return RaggedArray(
            np.frombuffer(ids, np.int32), np.array(id_offsets)[chunk_offsets]
        ).to_lists()


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace the ``token_ids`` column. Null or empty text produces an empty array.

    Text is never truncated, duplicate rows are preserved, and empty input produces empty output.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    ids = apply_text_udf(
        lambda texts: broadcast_codec.value.encode(texts).to_lists(), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(rows: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null arrays decode to empty bytes."""
    broadcast_codec = rows.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_ROWS):
                yield broadcast_codec.value.decode(
                    RaggedArray.of_lists(ids[start : start + _DECODE_BATCH_ROWS])
                )

    ship_library(rows.sparkSession)
    return rows.withColumn(
        "decoded", F.arrow_udf(decode_batches, "binary")("token_ids")
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one UDF to avoid sending token IDs to the JVM and back in between."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_codec.value.encode(texts)
        return to_struct_array(
            token_ids=ids.to_lists(), decoded=broadcast_codec.value.decode(ids)
        )

    schema = "token_ids array<int>, decoded binary"
    return with_struct_fields(docs, apply_text_udf(encode_and_decode, schema))
