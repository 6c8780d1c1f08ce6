"""Detect record boundaries in multiline CSV files, in parallel across file splits.

Quotes come in pairs, so a multiline record runs from one line with an odd quote count to the next
such line. A task that starts mid-file only needs the number of odd-parity lines before its split.
This is a prefix sum over per-split counts, and halving the running count gives each multiline
record its index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.operators.joins import join_lookup
from claimspark.sources.workspace import stage

FILE_PATH_COLUMN = "_metadata.file_path"

_SPLIT_KEYS = ["file", "split"]
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
# Matches the first line of a record when that line ends inside a quoted field.
_MULTILINE_START_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"|[^",]*+),)*+{_UNCLOSED_FIELD_PATTERN}\z'
)


def find_files_with_unclosed_quotes(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map each file that has odd-parity lines to whether those lines pair up per RFC 4180."""
    if not settings.CSV_LINE_BREAKS.get(spark):
        return {}
    odd_lines = (
        spark.read.text(path)
        .select(F.col(FILE_PATH_COLUMN).alias("file"), "value")
        .where(_quote_parity() == 1)
    )
    line_count = F.count("*")
    start_count = F.count_if(F.col("value").rlike(_MULTILINE_START_PATTERN))
    # Safe to collect: one row per file, and Spark already holds the file listing in memory.
    return dict(
        odd_lines.groupBy("file")
        .agg((line_count % 2 == 0) & (2 * start_count >= line_count))
        .collect()
    )


def reassemble_multiline_records(text_df: DataFrame) -> DataFrame:
    """Reassemble lines from a text source into CSV records, as ``record`` and ``is_header``.

    Only splits that overlap a multiline record are shuffled. Blank lines are dropped.
    """
    metadata_fields = {"file": FILE_PATH_COLUMN, "split": "_metadata.file_block_start"}
    with_metadata = text_df.select(
        *(F.col(field).alias(name) for name, field in metadata_fields.items()), "value"
    )
    # Split boundaries depend on cluster size, so materialize the lines before reading them twice.
    lines = stage(
        with_metadata.withColumns(
            {"line": F.monotonically_increasing_id(), "odd": _quote_parity()}
        )
    )
    lines = join_lookup(lines, _compute_split_metadata(lines), _SPLIT_KEYS)

    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    running_odd_count = F.col("odd_before") + F.sum("odd").over(split_window)
    candidate_lines = stage(
        lines.where("is_touched").withColumn("odd_lines", running_odd_count)
    )
    is_multiline = (F.col("odd") == 1) | (F.col("odd_lines") % 2 == 1)
    single_line_df = lines.where("NOT is_touched").unionByName(
        candidate_lines.where(~is_multiline).drop("odd_lines")
    )
    single_line_df = single_line_df.select(
        F.col("value").alias("record"), _is_header().alias("is_header")
    )
    return single_line_df.where(F.trim("record") != "").union(
        _concat_record_lines(candidate_lines.where(is_multiline))
    )


def _quote_parity() -> Column:
    return (
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    ) % 2


def _is_header() -> Column:
    return F.col("line") == F.col("header_line")


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    first_nonblank_line = F.min(F.when(F.trim("value") != "", F.col("line"))).alias(
        "first"
    )
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        F.sum("odd").alias("odd"), first_nonblank_line
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_odd_count = F.sum("odd").over(file_window) - F.col("odd")
    return splits.select(
        *_SPLIT_KEYS,
        preceding_odd_count.alias("odd_before"),
        ((F.col("odd") > 0) | (preceding_odd_count % 2 == 1)).alias("is_touched"),
        F.first("first", ignorenulls=True).over(file_window).alias("header_line"),
    )


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "value")))[
        "value"
    ]
    records = lines.groupBy("file", F.ceil(F.col("odd_lines") / 2)).agg(
        sorted_lines.alias("lines"), F.bool_or(_is_header()).alias("is_header")
    )
    record = F.when(
        F.col("lines")[0].rlike(_MULTILINE_START_PATTERN), F.array_join("lines", "\n")
    )
    quote_error = F.raise_error(
        F.concat(F.lit("a stray quote hides where records end in "), "file")
    )
    return records.select(record.otherwise(quote_error).alias("record"), "is_header")
