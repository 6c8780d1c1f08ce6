"""Operators to tag, union, deduplicate and preview rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimspark.operators.columns import reorder_columns
from claimspark.schema import APPENDED, INPATIENT, LABELLED, OUTPATIENT, UNLABELLED


def tag_rows(df: DataFrame, tag_col: str, value: object) -> DataFrame:
    """Prepend a literal column that identifies the source of the rows."""
    return df.select(F.lit(value).alias(tag_col), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, dfs_by_tag: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, recording each one's mapping key in ``tag_col``."""
    return union_all(tag_rows(df, tag_col, tag) for tag, df in dfs_by_tag.items())


def union_claim_types(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Union inpatient and outpatient claims, adding a ``claim_type`` column."""
    return union_tagged("claim_type", {INPATIENT: inpatient, OUTPATIENT: outpatient})


def append_cohorts(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union the labelled and unlabelled cohorts of a table, adding a ``cohort`` column."""
    return union_tagged("cohort", {LABELLED: labelled, UNLABELLED: unlabelled})


def expand_cohort_scopes(df: DataFrame) -> DataFrame:
    """Replace ``cohort`` with ``scope``, emitting each row for its cohort and for both combined."""
    return df.withColumn("scope", F.explode(F.array("cohort", F.lit(APPENDED)))).drop(
        "cohort"
    )


def drop_duplicate_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop the ``ignore`` columns and deduplicate the rows. Nulls compare as equal."""
    return df.drop(*ignore).distinct()


def sort_keys(keys: Sequence[str | Column], ascending: bool = True) -> list[Column]:
    """Build nulls-last sort expressions from column names. Column keys pass through unchanged."""
    sort_fn = F.asc_nulls_last if ascending else F.desc_nulls_last
    return [sort_fn(key) if isinstance(key, str) else key for key in keys]


def sort_rows(
    df: DataFrame, keys: Sequence[str | Column], ascending: bool = True
) -> DataFrame:
    """Sort by several keys, nulls last."""
    return df.orderBy(sort_keys(keys, ascending))


def head(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position`` column."""
    # The limit produces a single sorted partition, so the generated IDs are consecutive from 0.
    top_rows = sort_rows(df, order_by).limit(n).coalesce(1)
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it launches no tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def fill_missing_combinations(
    report: DataFrame, dimensions: Mapping[str, Sequence[str]], zero: Sequence[str] = ()
) -> DataFrame:
    """Return a report row for every combination of ``dimensions``, including those without data.

    Added rows have 0 in the ``zero`` columns and null in the others.
    """
    schema = ", ".join(f"{dimension} string" for dimension in dimensions)
    combinations = literal_table(
        report.sparkSession, product(*dimensions.values()), schema
    )
    completed = reorder_columns(
        combinations.join(report, list(dimensions), "left"), report.columns
    )
    return completed.fillna(0, subset=list(zero)) if zero else completed
