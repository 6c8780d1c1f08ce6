"""Shuffle and group many small records, such as one per word, without a Spark row per record.

The records from one input slice are packed into one binary value per bucket. The bucket count
scales with the record count, and hot keys are deduplicated map-side, so each bucket fits in a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimspark import settings
from claimspark.llm.ragged import RaggedArray, find_runs

PACKED_SCHEMA = "bucket long, records binary"
RECORDS_PER_BUCKET = 500_000


class DuplicateHashTracker:
    """Tracks duplicate hashes within a task so that a hot key is shuffled only once."""

    def __init__(self) -> None:
        self._repeated_before = np.empty(0, np.uint64)

    def sort_out(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of a slice's hashes to emit and a boolean mask of all duplicates."""
        distinct, first_indices, inverse, counts = np.unique(
            hashes.view(np.uint64), True, True, True
        )
        was_emitted = np.isin(distinct, self._repeated_before, assume_unique=True)
        is_duplicate = was_emitted | (counts > 1)
        self._repeated_before = distinct[is_duplicate]
        return np.sort(first_indices[~was_emitted]), is_duplicate[inverse]


def bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return the number of buckets needed for an estimated record count."""
    return max(
        settings.SHUFFLE_PARTITIONS.get(spark),
        math.ceil(n_records / RECORDS_PER_BUCKET),
    )


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of the given dtype. Omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_by_bucket(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition records by ``hashes`` and pack each bucket into one binary value."""
    bucket_ids = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, sizes = find_runs(bucket_ids[order])
    payloads = RaggedArray.of_sizes(records.take(order), sizes).to_binary()
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), "records": payloads}
    )


def reduce_by_bucket(
    packed_df: DataFrame,
    dtype: np.dtype,
    reduce: Callable[[np.ndarray], pa.RecordBatch],
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Shuffle the packed records and call ``reduce`` once per bucket with all its records."""

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [reduce(RaggedArray.of_bytes(bucket["records"], dtype).values)]
        )

    return packed_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)
