"""Row numbers, running totals and lags over groups of any size.

A window sends a whole group to one task, which fails for skewed keys such as a label, a column name
or a high-volume patient. These operators range-partition instead, so a large group spans many
independently processed partitions. An offset table per partition and group combines the totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.functions.values import coalesce_zero
from claimspark.operators.joins import SizedTable, left_join, join_lookup, spread_for
from claimspark.operators.rows import sort_keys
from claimspark.sources.workspace import checkpoint

_SLICE_KEYS = ("_group", "_slice")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    position: str = "position",
    group_rows: str | None = None,
) -> DataFrame:
    """Number the rows of each ``by`` group consecutively from 1, like ``row_number``.

    Tied rows get consecutive numbers in arbitrary order. ``group_rows`` names an optional output
    column for the group's row count.
    """
    sorted_df = _sorted_slices(df, order_by, by)
    counts = sorted_df.groupBy(*_SLICE_KEYS).agg(
        F.count("*").alias("rows"), F.min("_serial").alias("_first")
    )
    new_cols = {
        position: F.col("_before_rows") + F.col("_serial") - F.col("_first") + 1
    }
    if group_rows:
        new_cols[group_rows] = F.col("_all_rows")
    numbered = join_lookup(
        sorted_df, _with_offsets(counts, ["rows"]), _SLICE_KEYS
    ).withColumns(new_cols)
    return numbered.drop(*_SLICE_KEYS, "_serial", "_first", "_before_rows", "_all_rows")


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_col``, and its ``group_total``."""
    return with_running_totals(
        df, {value_col: ("running_total", "group_total")}, order_by, by
    )


def with_running_totals(
    df: DataFrame,
    columns: Mapping[str, tuple[str, str]],
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total and a group total for each column, under the two names it maps to."""
    sorted_df = _sorted_slices(df, order_by, by)
    subtotals = sorted_df.groupBy(*_SLICE_KEYS).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    window = Window.partitionBy(*_SLICE_KEYS).orderBy("_serial")
    summed = sorted_df.withColumns(
        {f"_within_{name}": F.sum(name).over(window) for name in columns}
    )
    totals = []
    for name, (running_col, total_col) in columns.items():
        totals.append(
            (F.col(f"_before_{name}") + F.col(f"_within_{name}")).alias(running_col)
        )
        totals.append(F.col(f"_all_{name}").alias(total_col))
    offsets = _with_offsets(subtotals, list(columns))
    return join_lookup(summed, offsets, _SLICE_KEYS).select(*df.columns, *totals)


def with_lag(
    df: DataFrame,
    column: str,
    order_by: Sequence[str | Column],
    by: Sequence[str],
    output_col: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with the previous row's value of ``column`` within each ``by`` group.

    Regular groups use a plain window. Groups too large for one task are numbered across range
    partitions and self-joined on the previous row number. These skewed groups are detected in
    ``origin``, as in `split_skewed_groups`.
    """
    lag = F.lag(column).over(Window.partitionBy(*by).orderBy(sort_keys(order_by)))
    max_rows = settings.MAX_KEY_ROWS.get(df.sparkSession)
    observation = Observation()
    regular_df, skewed_df = split_skewed_groups(df, by, max_rows, origin, observation)
    regular_df = spread_for(regular_df, by, observation.get["rows"], len(df.columns))
    if skewed_df is None:
        return regular_df.withColumn(output_col, lag)

    numbered = with_row_number(skewed_df, order_by, by, "_turn").withColumn(
        "_key", F.struct(*by)
    )
    shifted = numbered.select(
        "_key", (F.col("_turn") + 1).alias("_turn"), F.col(column).alias(output_col)
    )
    lagged = left_join(numbered, shifted, ["_key", "_turn"]).drop("_key", "_turn")
    return regular_df.withColumn(output_col, lag).unionByName(lagged)


def split_skewed_groups(
    df: DataFrame,
    by: Sequence[str],
    max_rows: int,
    origin: DataFrame | None = None,
    observation: Observation | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and larger ones (``None`` if absent).

    Skew detection reads only the ``by`` columns. If ``df`` is the result of earlier joins, pass its
    source DataFrame as ``origin`` to avoid recomputing them.
    ``observation`` records the total row count as ``rows`` in the same pass.
    """
    key = F.struct(*by).alias("_key")
    counts = (df if origin is None else origin).groupBy(*by).count()
    if observation is not None:
        counts = counts.observe(
            observation, coalesce_zero(F.sum("count")).alias("rows")
        )
    skewed_keys = SizedTable.of(counts.where(F.col("count") > max_rows).select(key))
    if skewed_keys.is_empty:
        return df, None
    keyed = df.select("*", key)
    hinted_keys = skewed_keys.hinted
    return (
        keyed.join(hinted_keys, "_key", "left_anti").drop("_key"),
        keyed.join(hinted_keys, "_key", "left_semi").drop("_key"),
    )


def top_per_group(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``rank``.

    For ``k`` up to 1000, Spark applies the limit to each input partition before the shuffle, so the
    window receives at most ``k`` rows per partition rather than the whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(sort_keys(order_by)))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _sorted_slices(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str]
) -> DataFrame:
    keys = sort_keys([*by, *order_by])
    # Append the input partition ID to the range key so rows with equal keys can span partitions.
    tagged = df.withColumn("_origin", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(*keys, "_origin").drop("_origin")
    sorted_df = partitioned.sortWithinPartitions(*keys).withColumn(
        "_slice", F.spark_partition_id()
    )
    group_key = F.struct(*by) if by else F.lit(0)
    helper_cols = {"_group": group_key, "_serial": F.monotonically_increasing_id()}
    # Range boundaries and row IDs are nondeterministic, so checkpoint before they are read twice.
    return checkpoint(sorted_df.withColumns(helper_cols))


def _with_offsets(subtotals: DataFrame, columns: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy("_group")
    preceding = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        f"_before_{name}": coalesce_zero(F.sum(name).over(preceding))
        for name in columns
    }
    group_totals = {f"_all_{name}": F.sum(name).over(group_window) for name in columns}
    return subtotals.withColumns(offsets | group_totals).drop(*columns)
