"""Serialise wide numeric rows as compressed Arrow batches, one batch per Spark row.

Transferring many columns to Python costs more than most of the computation on them. Packing incurs
that cost once, regardless of how many passes follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from claimspark.shipping import ship_library
from claimspark.sources.workspace import checkpoint

_PACKED_COLUMN = "packed_rows"


def store_packed(rows: DataFrame) -> DataFrame:
    """Pack and checkpoint rows, expanding the trailing feature array into one column per feature.

    Spark transfers one array to Python in less than half the time of the equivalent columns.
    """
    ship_library(rows.sparkSession)
    return checkpoint(rows.mapInArrow(_packed, f"{_PACKED_COLUMN} binary"))


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise packed batches, passing other batches through unchanged."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        if batch.column_names != [_PACKED_COLUMN]:
            yield batch
            continue
        for packed in batch[_PACKED_COLUMN]:
            yield from pa.ipc.open_stream(packed.as_buffer(), options=options)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in filter(len, batches):
        *columns, features = batch.columns
        columns.extend(features.flatten().to_numpy().reshape(len(batch), -1).T.copy())
        wide_batch = pa.record_batch(
            {str(i): column for i, column in enumerate(columns)}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, wide_batch.schema, options=options) as writer:
            writer.write_batch(wide_batch)
        yield pa.record_batch({_PACKED_COLUMN: [sink.getvalue().to_pybytes()]})
