"""Seeded splits and folds based on hashed IDs, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.operators.columns import quoted
from claimspark.operators.joins import SALT
from claimspark.operators.ordering import split_skewed_groups
from claimspark.operators.selection import SplitBoundaries, Quotas
from claimspark.sources.workspace import stage

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SEED = 42
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2
FOLDS = 5

_FRACTION_BITS = 53


def uniform_hash(key: Column | str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def with_random_keys(
    df: DataFrame, key: str = "claim_id", seed: int = SEED
) -> DataFrame:
    """Add a 64-bit random key per row as ``draw``, unless that column already exists.

    Rows with a unique ``key`` hash that key. The others are grouped by content, counted and
    exploded with a copy index, so duplicates get independent random keys without a sort.
    """
    if "draw" in df.columns:
        return df
    unique_rows, duplicate_rows = split_skewed_groups(df, [key], max_rows=1)
    keyed_unique_rows = unique_rows.withColumn("draw", F.xxhash64(F.lit(seed), key))
    if duplicate_rows is None:
        return keyed_unique_rows
    data_cols = [quoted(name) for name in df.columns if name != SALT]
    copies = _explode_duplicates(
        duplicate_rows.groupBy(data_cols).agg(F.count("*").alias("_copies"))
    )
    random_key = F.xxhash64(F.lit(seed), F.to_json(F.struct(*data_cols)), "_copy")
    salt_cols = [random_key.alias(SALT)] if SALT in df.columns else []
    return keyed_unique_rows.unionByName(
        copies.select(*data_cols, random_key.alias("draw"), *salt_cols)
    )


def split_by_key(
    df: DataFrame, key: Column | str, test: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, assigning all rows of a key to the test set with probability ``test``."""
    return df.withColumn(
        "split", F.when(uniform_hash(key, seed) < test, TEST).otherwise(TRAIN)
    )


def split_by_row(
    df: DataFrame, key: str = "claim_id", test: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, assigning each row to the test set with probability ``test``.

    Duplicate rows are assigned independently.
    """
    return split_by_key(with_random_keys(df, key, seed), "draw", test, seed)


def split_by_label(
    df: DataFrame,
    key: str = "claim_id",
    label: str = "label",
    test: float = TEST_SHARE,
    validation: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Apply an exact stratified split, adding ``draw``, ``split`` and per-label row counts.

    ``test`` is a fraction of each label's rows and ``validation`` a fraction of the remainder, each
    rounded to the nearest row. The rows are materialized once, unsorted. Each row's split is then
    determined by comparing its random key with two cutoffs.
    """

    def compute_sizes(totals: Mapping[Hashable, int]) -> Quotas:
        return {
            label_value: _split_sizes(rows, test, validation)
            for label_value, rows in totals.items()
        }

    rows = stage(with_random_keys(df, key, seed))
    boundaries = SplitBoundaries.of(rows, F.col(label), F.col("draw"), compute_sizes)
    split_cols = {
        "label_rows": boundaries.rows([0, 1, 2]),
        "label_test_rows": boundaries.rows([2]),
        "label_validation_rows": boundaries.rows([1]),
        "split": F.lit([TRAIN, VALIDATION, TEST])[boundaries.pile()],
    }
    return rows.withColumns(split_cols)


def stratified_fold_boundaries(
    rows: DataFrame, num_folds: int = FOLDS
) -> SplitBoundaries:
    """Compute boundaries that divide each label into equal folds.

    Any remainder goes to the first folds. ``rows`` must be materialized and have a ``draw`` column.
    """

    def compute_sizes(totals: Mapping[Hashable, int]) -> Quotas:
        offsets = range(num_folds - 1, -1, -1)
        return {
            label_value: [(size + offset) // num_folds for offset in offsets]
            for label_value, size in totals.items()
        }

    return SplitBoundaries.of(rows, F.col("label"), F.col("draw"), compute_sizes)


def stratified_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample exactly ``size`` rows, preserving the proportions of labels 0 and 1.

    ``rows`` must be materialized, have a ``draw`` column and contain more than ``size`` rows.
    """

    def compute_sizes(totals: Mapping[Hashable, int]) -> Quotas:
        num_positives = -(-size * totals.get(1, 0) // sum(totals.values()))
        return {
            label_value: [num_positives if label_value else size - num_positives]
            for label_value in totals
        }

    # Splits and folds are ranges of `draw`, so rehash it to sample across all of them.
    return rows.where(
        SplitBoundaries.of(
            rows, F.col("label"), F.xxhash64("draw"), compute_sizes
        ).pile()
        == 0
    )


def fold_by_key(key: str, num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Return a 0-based fold index shared by all rows of a key, independent of `split_by_key`."""
    return F.floor(uniform_hash(key, seed + 1) * num_folds).cast("int")


def part(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the named split."""
    return df.where(F.col("split") == split_name)


def _split_sizes(rows: int, test: float, validation: float) -> tuple[int, int, int]:
    test_size = int(rows * test + 0.5)
    validation_size = int((rows - test_size) * validation + 0.5)
    return rows - test_size - validation_size, validation_size, test_size


def _explode_duplicates(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, indexed by ``_copy``, spreading large counts over tasks."""
    chunk_size = settings.MAX_KEY_ROWS.get(row_counts.sparkSession)
    chunk_start = F.col("_copy")
    chunks = row_counts.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies", F.lit(chunk_size)))
    )
    # Each task writes a file. With many small files, the large ones get packed into few read tasks.
    repartitioned = chunks.repartition(
        row_counts.sparkSession.sparkContext.defaultParallelism
    )
    chunk_end = F.least(chunk_start + chunk_size - 1, "_copies")
    return repartitioned.withColumn(
        "_copy", F.explode(F.sequence(chunk_start, chunk_end))
    )
