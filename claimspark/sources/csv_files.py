"""Read external CSV files with headers, and write CSV exports that round-trip."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark import settings
from claimspark.functions.dates import parse_date
from claimspark.operators.columns import quoted
from claimspark.operators.rows import union_all
from claimspark.sources.csv_records import (
    FILE_PATH_COLUMN,
    find_files_with_unclosed_quotes,
    reassemble_multiline_records,
)

# Strings treated as null in external files.
NULL_TOKENS = ("", "NA", "NULL", "nan", "NaN", "<NA>")

_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
# Candidate types for inference, narrowest first, and the patterns their values must match.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal(38,0)": _INTEGER_PATTERN,
    "double": r"(?i)\A\s*[+-]?((\d++\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*\z",
    "boolean": r"(?i)\A(true|false)\z",
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "timestamp": r"\A\d{4}-\d\d-\d\d(\z|[ T]\d\d:)",
}
_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+")


def snake_case(header: str) -> str:
    """Convert a header to snake case, e.g. ``IPAnnualDeductibleAmt`` to ``ip_annual_...``."""
    return _WORD_BOUNDARY.sub("_", header.strip()).lower()


def null_if_token(column: Column) -> Column:
    """Replace values listed in `NULL_TOKENS` with null."""
    return F.when(~column.isin(*NULL_TOKENS), column)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV for exploration using `infer_types`. Numeric codes lose their leading zeros."""
    df = _read_normalized_csv(spark, path)
    return _cast_columns(df, infer_types(df))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits each string column. All-null columns remain strings.

    Each value gets a bitmask of compatible types, and a single aggregation ANDs them per column.
    """
    melted_df = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("at", "cell")
    )
    value = F.col("cell")
    type_checks = (
        value.rlike(pattern) & _try_cast(value, dtype).isNotNull()
        for dtype, pattern in _TYPE_PATTERNS.items()
    )
    type_mask = sum(
        F.shiftleft(check.cast("int"), bit) for bit, check in enumerate(type_checks)
    )
    column_masks = dict(
        melted_df.dropna().groupBy("at").agg(F.bit_and(type_mask)).collect()
    )

    def get_narrowest_type(type_mask: int) -> str:
        return next(
            (dtype for bit, dtype in enumerate(_TYPE_PATTERNS) if type_mask >> bit & 1),
            "string",
        )

    return {
        name: get_narrowest_type(column_masks.get(index, 0))
        for index, name in enumerate(df.columns)
    }


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header as strings, in parallel even with multiline values.

    A file is only limited to a single task if stray quotes prevent finding record boundaries by
    counting quotes. Line breaks within a value are normalized to line feeds.
    """
    unclosed_quote_files = find_files_with_unclosed_quotes(spark, path)
    file_path = F.col(FILE_PATH_COLUMN)

    def read(whole_files: bool) -> DataFrame:
        return spark.read.options(**_RFC_4180_OPTIONS).csv(
            path, multiLine=whole_files, enforceSchema=False
        )

    if not unclosed_quote_files:
        return read(whole_files=False)
    multiline_df = read(whole_files=True)
    well_formed_files = [
        name for name, is_well_formed in unclosed_quote_files.items() if is_well_formed
    ]
    dfs = [
        multiline_df.where(
            file_path.isin(list(unclosed_quote_files.keys() - well_formed_files))
        )
    ]
    if len(unclosed_quote_files) < len(multiline_df.inputFiles()):
        dfs.append(
            read(whole_files=False).where(~file_path.isin(list(unclosed_quote_files)))
        )
    if well_formed_files:
        records_df = reassemble_multiline_records(
            spark.read.text(path).where(file_path.isin(well_formed_files))
        )
        dfs.append(_parse_records(records_df, multiline_df.columns))
    return union_all(dfs)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    date_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV and cast columns to their declared types by name, regardless of column order.

    Undeclared columns remain strings, and values that cannot be cast become null.
    """
    return _cast_columns(
        _read_normalized_csv(spark, path),
        {**column_types, **dict.fromkeys(date_columns, "date")},
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header and RFC 4180 quoting, preserving whitespace.

    Values may contain line breaks, so the files are not splittable on read. Large partitions are
    therefore written as multiple files.
    """
    rows_per_file = settings.CSV_ROWS_PER_FILE.get(df.sparkSession)
    df.write.options(**_RFC_4180_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path, mode=mode, lineSep="\n"
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output. All values round-trip except empty strings, which become null."""
    reader = spark.read.options(**_RFC_4180_OPTIONS).schema(schema)
    return reader.csv(path, multiLine=True, lineSep="\n", mode="FAILFAST")


def _read_normalized_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV as strings, converting headers to snake case and null tokens to null."""
    df = read_csv_as_strings(spark, path)
    df = df.toDF(*map(snake_case, df.columns))
    return df.withColumns({name: null_if_token(F.col(name)) for name in df.columns})


def _cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    cast_exprs = {
        name: _try_cast(F.col(name), column_types.get(name, "string"))
        for name in df.columns
    }
    return df.withColumns(cast_exprs)


def _try_cast(column: Column, dtype: str) -> Column:
    return parse_date(column) if dtype == "date" else column.try_cast(dtype)


def _parse_records(records_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse raw CSV records, validating each file's header against ``column_names``."""
    fields = [f"_c{index}" for index in range(len(column_names))]
    options = {name: str(value) for name, value in _RFC_4180_OPTIONS.items()}
    parsed_record = F.from_csv(
        "record", ", ".join(f"{field} string" for field in fields), options
    )
    actual_header = F.array(
        *(F.coalesce(F.lower(f"cells.{field}"), F.lit(field)) for field in fields)
    )
    header_matches = actual_header == F.lit([name.lower() for name in column_names])
    header_error = F.raise_error(F.concat(F.lit("CSV headers differ: "), "record"))
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    # Exploding prevents the optimizer from reparsing the record for every field access.
    parsed_df = records_df.withColumn("cells", F.explode(F.array(parsed_record)))
    return parsed_df.where(is_data).select("cells.*").toDF(*column_names)
