"""Read and write a corpus as one token id stream in patched frame-of-reference (PFOR) files.

A folder contains ordered ``part-N.pfor`` files and a Parquet ``manifest`` with the file, byte range
and stream offset of every segment. Each segment stores whole documents in this little-endian layout:

- the magic bytes ``PFOR`` and the document count
- per document: its id, a flag for whether the id is non-null, and its token count
- the token ids of all these documents, encoded with `pfor`
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimspark.llm import memo, part_files, pfor
from claimspark.llm.chunks import encode_by_chunk
from claimspark.llm.documents import slice_batches, text_or_empty
from claimspark.llm.ragged import RaggedArray
from claimspark.operators.ordering import with_running_total
from claimspark.sources.workspace import checkpoint

_MAGIC = b"PFOR"
_HEADER = np.dtype([("mark", "S4"), ("documents", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("tokens", "<u4")])
_BYTES_PER_READ_TASK = 16 * 1024**2


class TextEncoder:
    """Encoder backed by a ``tokenizers`` file. Special tokens in the input count as plain text."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_chunk = (
            not config["normalizer"] and byte_level.items() <= pre_tokenizer.items()
        )
        self._tokenizer: Tokenizer | None = None
        self._memo = memo.ArrowCache()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without truncation.

        Plain byte-level tokenizers use a cache to encode each distinct chunk only once.
        """
        if self._by_chunk:
            return encode_by_chunk(texts, self._memo, self._encode_each)
        return RaggedArray.of_lists(self._encode_each(texts))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        # A batch size of 1 stops the library from spawning threads on top of the executor's own.
        encode = self._tokenizer.encode_batch_fast
        batches = batched(texts.to_numpy(zero_copy_only=False), 1)
        ids = [encode(batch, add_special_tokens=False)[0].ids for batch in batches]
        return pa.array(ids, pa.list_(pa.int32()))


def write_token_files(
    docs: DataFrame, folder: str, encoder: TextEncoder, end_id: int
) -> None:
    """Write each text's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort last. Rows with duplicate
    ids are all written, ordered by text hash. Empty input produces a folder that reads back as an
    empty DataFrame. ``folder`` must be new or empty.
    """
    spark = docs.sparkSession
    uri = part_files.create_output_folder(spark, folder)
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, memo.SLICE_BYTES)
        if (first := next(slices, None)) is None:
            return
        segments = []
        with part_files.create_part(uri, ".pfor") as (name, stream):
            for batch in chain([first], slices):
                ids = encoder_bc.value.encode(batch["text"])
                ids = RaggedArray.of_sizes(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.sizes + 1
                )
                segment = {
                    "file": name,
                    "offset": stream.tell(),
                    "tokens": len(ids.values),
                }
                segments.append(
                    segment
                    | {"size": stream.write(_encode_segment(batch["doc_id"], ids))}
                )
        yield pa.RecordBatch.from_pylist(segments)

    df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    df = df.withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
    sort_keys = F.asc_nulls_last("doc_id"), "tie"
    # Append the input partition id to the range key so that heavily duplicated rows can span files.
    sorted_df = df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    manifest = sorted_df.mapInArrow(
        write_partition, "file string, offset long, tokens long, size long"
    )
    totals = with_running_total(checkpoint(manifest), "tokens", ["file", "offset"])
    start = (F.col("running_total") - F.col("tokens")).alias("start")
    totals.select(*manifest.columns, start).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the stream, and ``id_bytes``.

    ``id_bytes`` holds the token ids as little-endian uint32 values, ready for a training loader.
    """
    uri = part_files.shared_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, documents, packed in _read_segments(uri, batches):
            ids = RaggedArray.of_sizes(
                pfor.unpack(packed).view(np.int32), documents["tokens"]
            )
            doc_id = pa.array(documents["doc_id"].copy(), mask=documents["has_id"] == 0)
            columns = [doc_id, segment["start"] + ids.offsets[:-1], ids.to_binary()]
            yield pa.record_batch(columns, ["doc_id", "start", "id_bytes"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    n_tasks = (manifest.agg(F.sum("size")).first()[0] or 0) // _BYTES_PER_READ_TASK + 1
    return manifest.repartition(n_tasks).mapInArrow(
        read_partition, "doc_id long, start long, id_bytes binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``token_ids`` per segment.

    Segments are pruned using the manifest, and their block indexes select the blocks to decode.
    """
    uri = part_files.shared_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, _, packed in _read_segments(uri, batches):
            slice_start = max(start, segment["start"])
            ids = pfor.unpack(
                packed, slice_start - segment["start"], stop - segment["start"]
            )
            id_lists = RaggedArray.of_sizes(ids.view(np.int32), [len(ids)]).to_lists()
            yield pa.record_batch({"start": [slice_start], "token_ids": id_lists})

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("tokens") > start)
    segments = spark.read.parquet(f"{folder}/manifest").where(overlaps)
    repartitioned = segments.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned.mapInArrow(read_partition, "start long, token_ids array<int>")


def _encode_segment(doc_ids: pa.Array, token_ids: RaggedArray) -> bytes:
    documents = np.zeros(len(token_ids), _DOCUMENT)
    documents["doc_id"], documents["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    documents["tokens"] = token_ids.sizes
    header = np.array((_MAGIC, len(token_ids)), _HEADER)
    return header.tobytes() + documents.tobytes() + pfor.pack(token_ids.values)


def _read_segments(uri: str, manifest: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each manifest row with its segment's document metadata and packed token ids."""
    for segment in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with part_files.open_part(f"{uri}/{segment['file']}") as file:
            reader = pfor.ArrayReader(file.read_at(segment["size"], segment["offset"]))
        magic, n_documents = reader.take(_HEADER, 1)[0].item()
        if magic != _MAGIC:
            raise ValueError(
                f"{segment['file']} has no segment at byte {segment['offset']}"
            )
        yield segment, reader.take(_DOCUMENT, n_documents), reader.rest
