"""Select, drop, rename and reshape columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from claimspark.functions.dates import parse_date
from claimspark.schema import DATE_COLUMNS

ColumnKind = Literal["categorical", "numeric", "date", "other"]

_KINDS = ((StringType, "categorical"), (NumericType, "numeric"), (DateType, "date"))
# Exceeds the partition count of any stage, so coalescing to it never merges partitions.
_MAX_PARTITIONS = 10_000_000


def column_kind(data_type: DataType) -> ColumnKind:
    """Map a Spark data type to the column kind used for profiling."""
    return next((kind for base, kind in _KINDS if isinstance(data_type, base)), "other")


def columns_of_kind(
    df: DataFrame, kind: ColumnKind, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of columns of the given kind, in schema order."""
    fields = (field for field in df.schema if field.name not in exclude)
    return [field.name for field in fields if column_kind(field.dataType) == kind]


def matching_columns(
    df: DataFrame, names: Sequence[str] = (), contains: Sequence[str] = ()
) -> list[str]:
    """Return column names that are listed in ``names`` or match a substring in ``contains``."""
    return [
        name
        for name in df.columns
        if name in names or any(part in name for part in contains)
    ]


def select_columns(
    df: DataFrame, names: Sequence[str] = (), contains: Sequence[str] = ()
) -> DataFrame:
    """Select columns by exact name or substring."""
    return df.select(matching_columns(df, names, contains))


def select_by_type(df: DataFrame, kind: ColumnKind) -> DataFrame:
    """Select columns of the given kind."""
    return df.select(columns_of_kind(df, kind))


def drop_columns(
    df: DataFrame, names: Sequence[str] = (), contains: Sequence[str] = ()
) -> DataFrame:
    """Drop columns by exact name or substring."""
    return df.drop(*matching_columns(df, names, contains))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single projection, ignoring any that are missing."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def reorder_columns(df: DataFrame, leading_cols: Iterable[str]) -> DataFrame:
    """Move ``leading_cols`` to the front in the given order, ignoring any that are missing."""
    existing = df.columns
    ordered = dict.fromkeys(
        [*(name for name in leading_cols if name in existing), *existing]
    )
    return df if list(ordered) == existing else df.selectExpr(*map(quoted, ordered))


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing rows or partitions.

    Spark fuses adjacent operators into one method, and the JVM does not JIT-compile methods over
    8,000 bytes. Wide rows quickly reach that limit. A no-op coalesce ends the codegen stage.
    """
    return df.coalesce(_MAX_PARTITIONS)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`{}`".format(name.replace("`", "``"))


def parse_dates(
    df: DataFrame, columns: Sequence[str] = DATE_COLUMNS, fmt: str | None = None
) -> DataFrame:
    """Parse any string columns listed in ``columns`` as dates; invalid values become null."""
    string_cols = [
        name for name in columns_of_kind(df, "categorical") if name in columns
    ]
    return df.withColumns({name: parse_date(F.col(name), fmt) for name in string_cols})


def melt(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``by``, ``column_name`` and ``value``.

    Long format lets one aggregation cover any number of columns in a single scan.
    """
    if as_type:
        cols_to_cast = [
            name for name, dtype in df.dtypes if name in columns and dtype != as_type
        ]
        df = df.withColumns({name: F.col(name).cast(as_type) for name in cols_to_cast})
    return df.unpivot(list(by), list(columns), "column_name", "value")
