"""Label encoding and one-hot encoding for string and categorical columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.functions.values import folded_literal, indicator
from claimspark.operators.checks import DataQualityError
from claimspark.operators.columns import reorder_columns
from claimspark.operators.joins import SALT, SizedTable, join_lookup, with_salt
from claimspark.operators.ordering import with_row_number, with_running_total
from claimspark.sources.workspace import checkpoint, stage

MAX_INLINE_VALUES = 64
MAX_INLINE_BYTES = 16 * 1024
# Maximum size that one-hot column names may add to a schema: about 25,000 short names.
MAX_SCHEMA_BYTES = 1024**2

_ENTRY_OVERHEAD_BYTES = 32
# Encoding columns separately and joining back only helps if they are a small share of all columns.
_MAX_SEPARATE_ENCODING_RATIO = 0.2


class _VocabularyStats(NamedTuple):
    """A vocabulary's cardinality, byte size and leading entries that are small enough to inline."""

    values: int
    bytes: int
    first_codes: Mapping[str, int]


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each distinct ``value`` per column a ``code``: its zero-based rank, with nulls last.

    The vocabularies stay distributed because ID columns have about as many distinct values as rows.
    """
    # Group by column index, which is much cheaper to hash than the column name.
    long_df = df.select(F.posexplode(F.array(*columns)).alias("column_name", "value"))
    counts_df = long_df.groupBy("column_name", "value").agg(
        F.count("*").alias("frequency")
    )
    names = folded_literal(list(columns), "array<string>")
    named_counts = counts_df.withColumn("column_name", names[F.col("column_name")])
    ranked_df = with_row_number(named_counts, ["value"], ["column_name"])
    return ranked_df.select(
        "column_name", (F.col("position") - 1).alias("code"), "value", "frequency"
    )


def get_non_broadcast_columns(vocabularies: DataFrame) -> list[str]:
    """Return the columns whose vocabulary is too large for `label_encode` to broadcast."""
    size = F.sum(F.octet_length("value") + _ENTRY_OVERHEAD_BYTES)
    sizes = (
        vocabularies.dropna(subset="value").groupBy("column_name").agg(size).collect()
    )
    broadcast_limit = settings.MAX_BROADCAST_BYTES.get(vocabularies.sparkSession)
    return sorted(
        name for name, size in sizes if size > max(broadcast_limit, MAX_INLINE_BYTES)
    )


def label_encode(
    df: DataFrame, vocabularies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their vocabulary codes. ``df`` must be materialized or salted.

    Nulls and unseen values get the code after the last known value. The strategy depends on
    vocabulary size: tiny ones are inlined as literals, small ones are broadcast, and large ones
    use a shuffle join with hot keys salted. Wide rows are shuffled only once, regardless of the
    number of large vocabularies.
    """
    vocab_df = vocabularies.where(F.isnotnull("value"))
    entry_bytes = F.octet_length("value") + _ENTRY_OVERHEAD_BYTES
    can_inline = (F.col("code") < MAX_INLINE_VALUES) & (entry_bytes <= MAX_INLINE_BYTES)
    first_codes = F.map_from_entries(
        F.collect_list(F.when(can_inline, F.struct("value", "code")))
    )
    stats_rows = (
        vocab_df.groupBy("column_name")
        .agg(F.count("*"), F.sum(entry_bytes), first_codes)
        .collect()
    )
    stats = dict.fromkeys(columns, _VocabularyStats(0, 0, {}))
    stats |= {
        name: _VocabularyStats(*fields) for name, *fields in stats_rows if name in stats
    }
    inline_maps = {
        name: col_stats.first_codes
        for name, col_stats in stats.items()
        if col_stats.values <= MAX_INLINE_VALUES and col_stats.bytes <= MAX_INLINE_BYTES
    }
    broadcast_limit = settings.MAX_BROADCAST_BYTES.get(df.sparkSession)

    def encode(
        rows: DataFrame, names: Sequence[str], source_df: DataFrame
    ) -> DataFrame:
        for name in names:
            entries = vocab_df.where(F.col("column_name") == name).select(
                "value", "code"
            )
            table = SizedTable(
                entries.toDF(name, "_code"), stats[name].bytes <= broadcast_limit
            )
            code = F.coalesce("_code", F.lit(stats[name].values))
            rows = (
                table.join_to(rows, [name], origin=source_df)
                .withColumn(name, code)
                .drop("_code")
            )
        return rows

    # Join small vocabularies first to reduce row size before a large one triggers a shuffle.
    join_cols = sorted(
        stats.keys() - inline_maps.keys(), key=lambda name: (stats[name].bytes, name)
    )
    shuffle_cols = [name for name in join_cols if stats[name].bytes > broadcast_limit]
    encoded_df = (
        _encode_inline(with_salt(df), inline_maps) if inline_maps else with_salt(df)
    )
    if 1 < len(shuffle_cols) <= len(df.columns) * _MAX_SEPARATE_ENCODING_RATIO:
        encoded_df = encode(
            encoded_df, [name for name in join_cols if name not in shuffle_cols], df
        )
        encoded_df = _encode_combinations(encoded_df, shuffle_cols, df, encode)
    else:
        encoded_df = encode(encoded_df, join_cols, df)
    return reorder_columns(encoded_df.drop(SALT), df.columns)


def _encode_combinations(
    rows: DataFrame,
    names: Sequence[str],
    source_df: DataFrame,
    encode: Callable[[DataFrame, Sequence[str], DataFrame], DataFrame],
) -> DataFrame:
    """Encode distinct value combinations and join them back, shuffling the wide rows only once."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*names)
    distinct_df = stage(source_df.select(*names).distinct())
    encoded_df = encode(
        with_salt(distinct_df).withColumn("_values", join_key), names, distinct_df
    )
    table = SizedTable(encoded_df.select("_values", *names), False)
    keyed_df = rows.withColumn("_values", join_key).drop(*names)
    joined_df = table.join_to(
        keyed_df, ["_values"], origin=source_df.withColumn("_values", join_key)
    )
    return joined_df.drop("_values")


def _encode_inline(
    df: DataFrame, mappings: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    code_maps = folded_literal(list(mappings.values()), "array<map<string,bigint>>")

    def look_up_code(value: Column, index: Column) -> Column:
        return F.coalesce(
            F.try_element_at(code_maps[index], value), F.size(code_maps[index])
        )

    # One expression per column would generate a method too long for the JVM to compile.
    encoded_df = df.withColumn("_codes", F.transform(F.array(*mappings), look_up_code))
    codes = {name: F.expr(f"_codes[{index}]") for index, name in enumerate(mappings)}
    return encoded_df.withColumns(codes).drop("_codes")


def one_hot_flags(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Replace ``column`` with a one-hot array, ``output_col``, ordered by ascending non-null value.

    Nulls encode as all zeros. The distinct values stay distributed, and each row gets its array
    position through a join.
    """
    # The struct makes the join null-safe, so null rows also get an array of the correct length.
    keyed_df = df.withColumn("_value", F.struct(column))
    distinct_df = keyed_df.select(column, "_value").distinct()
    distinct_df = distinct_df.withColumn("_flags", F.isnotnull(column).cast("int"))
    positions_df = with_running_total(distinct_df, "_flags", [column]).selectExpr(
        "_value",
        "_flags",
        "int(running_total - _flags) AS _before",
        "int(group_total - running_total) AS _after",
    )
    segments = {"_before": 0, "_flags": 1, "_after": 0}
    flags = F.concat(
        *(F.array_repeat(F.lit(flag), count) for count, flag in segments.items())
    )
    joined_df = join_lookup(keyed_df, positions_df, ["_value"])
    return joined_df.withColumn(output_col, flags).drop(
        *{column} - {output_col}, "_value", *segments
    )


def one_hot(df: DataFrame, column: str) -> tuple[DataFrame, list[str]]:
    """Replace ``column`` with one 0/1 indicator column per distinct non-null value.

    Returns the DataFrame and the new column names in ascending value order. Raises before
    collecting the values if the names would exceed `MAX_SCHEMA_BYTES`. Prefer `label_encode` for
    high-cardinality columns such as IDs.
    """
    distinct_df = checkpoint(df.select(column).dropna().distinct())
    name_bytes = (
        F.octet_length(F.col(column).cast("string"))
        + len(column)
        + _ENTRY_OVERHEAD_BYTES
    )
    cardinality, schema_bytes = distinct_df.agg(F.count("*"), F.sum(name_bytes)).first()
    if cardinality and schema_bytes > MAX_SCHEMA_BYTES:
        raise DataQualityError(
            f"{column} has too many values for a column each: {cardinality}"
        )
    values = sorted(value for (value,) in distinct_df.collect())
    indicators = {
        f"{column}_{value}": indicator(F.col(column), value) for value in values
    }
    return df.withColumns(indicators).drop(column), list(indicators)
