"""Helpers for applying vectorized functions to texts and joining the results back to documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark.llm.ragged import run_start_mask
from claimspark.operators.joins import SizedTable, join_lookup
from claimspark.shipping import ship_library

# Approximate text size per vectorized call, to bound memory use. A single text is never split.
SLICE_BYTES = 1024**2
# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("hash"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each document."""
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def apply_text_udf(
    batch_fn: Callable[..., pa.Array],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    beside: Column | None = None,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to the text column and the optional ``beside`` column."""

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _iter_slices([texts], slice_bytes):
                yield batch_fn(texts[row_slice])

    def process_texts_with_values(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, values in batches:
            for row_slice in _iter_slices([texts], slice_bytes):
                yield batch_fn(texts[row_slice], values[row_slice])

    ship_library(SparkSession.active())
    udf_fn, extra_columns = (
        (process_texts, []) if beside is None else (process_texts_with_values, [beside])
    )
    # Mark as nondeterministic, or the optimizer duplicates the UDF in every filter on its result.
    return F.arrow_udf(udf_fn, schema).asNondeterministic()(
        text_or_empty(), *extra_columns
    )


def map_text_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to ``rows`` in record batches sized by `slice_batches`."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: map(batch_fn, slice_batches(batches, slice_bytes)), schema
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of string and binary data each."""
    for batch in batches:
        text_columns = [
            column for column in batch.columns if column.type in _TEXT_TYPES
        ]
        yield from (
            batch[row_slice] for row_slice in _iter_slices(text_columns, slice_bytes)
        )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array, for returning multiple values per text from `apply_text_udf`."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    temp_col = _temp_column_name()
    with_struct = docs.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup_columns(
    docs: DataFrame,
    lookup: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    key_fn: Callable[[], Column] = row_key,
) -> DataFrame:
    """Left join documents to ``lookup`` and add the columns returned by ``derive_columns``.

    ``lookup`` must be unique on ``key``. ``derive_columns`` receives the matching row as a struct,
    or null if there is no match.
    """
    key_col = _temp_column_name()
    match_col = _temp_column_name()
    value_struct = F.struct(*lookup.drop("key").columns).alias(match_col)
    keyed_lookup = lookup.select(F.col("key").alias(key_col), value_struct)
    joined = join_lookup(docs.withColumn(key_col, key_fn()), keyed_lookup, [key_col])
    return joined.withColumns(dict(derive_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``keys``."""
    keep_col = _temp_column_name()
    excluded = keys.select("key", F.lit(True).alias("listed")).distinct()
    return (
        with_lookup_columns(docs, excluded, lambda match: {keep_col: match.isNull()})
        .where(keep_col)
        .drop(keep_col)
    )


def deduplicate_rows(
    rows: DataFrame, dedup_key: Column, key_values: DataFrame
) -> DataFrame:
    """Deduplicate the wide DataFrame ``rows``, keeping one row per ``dedup_key``.

    ``key_values`` holds just the key of every row and should be cheap to scan. If few keys are
    duplicated, only the rows with those keys are shuffled.
    """
    key_col = _temp_column_name()
    counts = key_values.toDF(key_col).groupBy(key_col).count()
    duplicate_keys = SizedTable.of(counts.where(F.col("count") > 1).select(key_col))
    if duplicate_keys.is_empty:
        return rows
    keyed_rows = rows.withColumn(key_col, dedup_key)
    if not duplicate_keys.is_small:
        return keyed_rows.dropDuplicates([key_col]).drop(key_col)
    unique_rows = keyed_rows.join(duplicate_keys.hinted, key_col, "left_anti")
    duplicate_rows = keyed_rows.join(duplicate_keys.hinted, key_col, "left_semi")
    return unique_rows.union(duplicate_rows.dropDuplicates([key_col])).drop(key_col)


def _iter_slices(columns: list[pa.Array], slice_bytes: int) -> Iterator[slice]:
    row_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in columns
    )
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(row_bytes, dtype=np.int64) // slice_bytes)
    ).tolist()
    yield from (
        slice(start, stop) for start, stop in pairwise([*starts, len(row_bytes)])
    )
    # Workers are reused across tasks and would otherwise retain freed Arrow memory in later stages.
    pa.default_memory_pool().release_unused()


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex[:8]}"
