"""Many-to-one joins that tolerate heavily skewed join keys.

A lookup table is sized and broadcast if it is small, which makes skew irrelevant. A large one uses
a shuffle join with the skewed keys salted. Adaptive query execution (AQE) alone is not enough: it
detects skew from compressed sizes, which hide duplicate claims, and it skips skew optimization if
a later step could reuse the join's partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from claimspark import settings
from claimspark.functions.values import coalesce_zero
from claimspark.operators.columns import reorder_columns, quoted, rename_columns
from claimspark.sources import filesystem
from claimspark.sources.workspace import checkpoint

SALT = "_row_salt"

# Skew detection expects to sample this many rows for a key that is exactly at the row limit.
_SAMPLED_ROWS_AT_LIMIT = 100
# Salt buckets are hash-partitioned, which is balanced only if each partition gets several.
_SALT_BUCKETS_PER_PARTITION = 4
# Files are assumed to expand at least this much when read, so large ones need not be measured.
_MIN_EXPANSION_FACTOR = 4
# Shuffle partitioning for tables with fewer columns is left to AQE.
_WIDE_TABLE_THRESHOLD = 20


@dataclass(frozen=True)
class SizedTable:
    """A materialized table and whether it is known to fit within the broadcast limit."""

    table: DataFrame
    is_small: bool
    is_empty: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> SizedTable:
        """Checkpoint ``df`` and estimate its size in the same pass."""
        observation = Observation()
        checkpointed = checkpoint(df.observe(observation, _total_bytes(df)))
        size = observation.get["bytes"]
        return cls(
            checkpointed,
            size <= settings.MAX_BROADCAST_BYTES.get(df.sparkSession),
            not size,
        )

    @classmethod
    def of_files(cls, table: DataFrame) -> SizedTable:
        """Estimate a file-backed table's size, skipping the scan if its files are too large."""
        spark = table.sparkSession
        limit = settings.MAX_BROADCAST_BYTES.get(table.sparkSession)
        if not filesystem.files_within_size_limit(
            spark, table.inputFiles(), limit // _MIN_EXPANSION_FACTOR
        ):
            return cls(table, False)
        # The files are small, so read them in a single task to avoid a shuffle for the sum.
        return cls(
            table, table.coalesce(1).agg(_total_bytes(table)).first()[0] <= limit
        )

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small."""
        return F.broadcast(self.table) if self.is_small else self.table

    def renamed(self, *names: str) -> SizedTable:
        """Return a copy with the columns renamed to ``names``."""
        return replace(self, table=self.table.toDF(*names))

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Join this table to ``rows`` with a broadcast join or a skew-aware shuffle join.

        Skewed keys are detected in ``origin``. If ``rows`` is the result of earlier joins, pass its
        source DataFrame so that skew detection does not recompute them.
        """
        table = _rename_conflicting_columns(self.table, rows, keys)
        if self.is_small:
            return reorder_columns(
                rows.join(F.broadcast(table), list(keys), how), rows.columns
            )
        return _salted_join(
            rows, table, list(keys), how, rows if origin is None else origin
        )

    def look_up(
        self, rows: DataFrame, output_cols: Mapping[str, str], origin: DataFrame
    ) -> DataFrame:
        """Look up several columns in this key-value table, adding an output column for each."""
        for key, output_col in output_cols.items():
            if self.is_small:
                # A distinct join key name avoids re-projecting the many other columns.
                lookup = F.broadcast(self.table.toDF(f"{output_col}_key", output_col))
                rows = rows.join(
                    lookup, F.col(key) == F.col(f"{output_col}_key"), "left"
                )
            else:
                rows = self.renamed(key, output_col).join_to(rows, [key], origin=origin)
        return rows.drop(*(f"{output_col}_key" for output_col in output_cols.values()))


def with_salt(df: DataFrame) -> DataFrame:
    """Add a `SALT` column to rows read directly from storage, for reuse across chained joins.

    A row's position in its file split is stable across retries and unique even among duplicates,
    so a skewed key is distributed as evenly in the last join as in the first.
    """
    if SALT in df.columns:
        return df
    return df.withColumn(SALT, F.monotonically_increasing_id())


def spread_for(
    df: DataFrame, keys: Sequence[str], rows: int, columns: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` if sorting this many wide rows needs more partitions.

    Wide rows take several times their shuffle size in memory. AQE sees only the shuffle size and
    never adds partitions, so sorts spill as the input grows.
    """
    spark = df.sparkSession
    required = -(-rows * columns // settings.MAX_TASK_CELLS.get(spark))
    configured = settings.SHUFFLE_PARTITIONS.get(spark)
    if columns < _WIDE_TABLE_THRESHOLD or required <= min(
        configured, spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(max(required, configured), *map(quoted, keys))


def left_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join without skew handling, for a broadcast ``table`` or evenly distributed keys."""
    return reorder_columns(rows.join(table, list(keys), "left"), rows.columns)


def join_dimension(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join a file-backed dimension table using `SizedTable.join_to`."""
    return SizedTable.of_files(table).join_to(rows, keys, how, origin)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Left join a derived table, such as an aggregate, using `SizedTable.join_to`."""
    return SizedTable.of(lookup).join_to(rows, keys, "left", origin)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` and add a broadcast hint if it fits within the broadcast limit."""
    return SizedTable.of(table).hinted


def _rename_conflicting_columns(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Suffix non-key columns found on both sides: the table's ``note`` becomes ``note_of_<key>``."""
    conflicts = set(table.columns).intersection(rows.columns).difference(keys)
    return rename_columns(table, {name: f"{name}_of_{keys[-1]}" for name in conflicts})


def _total_bytes(table: DataFrame) -> Column:
    field_sizes = (
        _bytes_sql(quoted(field.name), field.dataType) for field in table.schema
    )
    return coalesce_zero(F.sum(F.expr(" + ".join(["32L", *field_sizes])))).alias(
        "bytes"
    )


def _bytes_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that estimates a value's size: an 8-byte slot plus any variable-length data."""
    if isinstance(dtype, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        field_sizes = (
            _bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(dtype, ArrayType):
        item_size = _bytes_sql("item", dtype.elementType)
        return f"24 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
    return "8"


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, origin: DataFrame
) -> DataFrame:
    skewed_keys, row_count = _find_skewed_keys(origin, keys)
    # The left side adopts the table's partitioning unless already partitioned by the join keys.
    repartition = partial(spread_for, rows=row_count, columns=len(rows.columns))
    if skewed_keys.is_empty:
        return reorder_columns(
            rows.join(repartition(table, keys), keys, how), rows.columns
        )

    n_buckets = F.coalesce("_pieces", F.lit(1))
    # Fall back to the input partition ID, which is also stable on retry and separates duplicates.
    salt = F.xxhash64(SALT) if SALT in rows.columns else F.spark_partition_id()
    # Null keys never match, so their rows can go to any partition.
    has_null_key = F.expr(" or ".join(f"{quoted(key)} is null" for key in keys))
    bucket = F.when(has_null_key, salt).otherwise(F.pmod(salt, n_buckets))
    salted = rows.join(skewed_keys.hinted, keys, "left").withColumn("_piece", bucket)
    all_buckets = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    replicated = table.join(skewed_keys.hinted, keys, "left").withColumn(
        "_piece", all_buckets
    )
    join_keys = [*keys, "_piece"]
    joined = salted.drop("_pieces").join(
        repartition(replicated.drop("_pieces"), join_keys), join_keys, how
    )
    return reorder_columns(joined.drop("_piece"), rows.columns)


def _find_skewed_keys(rows: DataFrame, keys: list[str]) -> tuple[SizedTable, int]:
    """Find keys with too many rows for one task, with their salt bucket counts in ``_pieces``.

    Also return the total row count, estimated from the same sample.
    """
    spark = rows.sparkSession
    limit = settings.MAX_KEY_ROWS.get(spark)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    counts = rows.select(keys).sample(fraction, seed=0).groupBy(keys).count()
    observation = Observation()
    counts = counts.observe(observation, coalesce_zero(F.sum("count")).alias("rows"))
    required_buckets = F.ceil(F.col("count") / (fraction * limit))
    max_buckets = _SALT_BUCKETS_PER_PARTITION * settings.SHUFFLE_PARTITIONS.get(spark)
    n_buckets = F.least(required_buckets, F.lit(max_buckets)).alias("_pieces")
    skewed_keys = SizedTable.of(
        counts.where(required_buckets > 1).select(*keys, n_buckets)
    )
    return skewed_keys, round(observation.get["rows"] / fraction)
