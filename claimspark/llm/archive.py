"""A content-addressed archive of WARC records.

The archive directory contains two Parquet tables. ``payloads`` stores deduplicated payloads, keyed
by SHA-256 ``address``. ``headers`` stores each record's exact header bytes and payload address.
Joining on ``address`` reconstructs the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.documents import deduplicate_rows
from claimspark.operators.checks import require_no_rows
from claimspark.operators.joins import SizedTable, join_dimension

_PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "7"}
_CORRUPT_PAYLOAD_MESSAGE = "missing or damaged payload"


def store_records(records: DataFrame, archive_dir: str) -> None:
    """Write ``header`` and ``payload`` rows to a new archive directory.

    Null payloads are stored as empty bytes, and duplicate records are preserved. Empty input
    produces a valid empty archive.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed_df = records.select(
        "header", payload.alias("payload"), content_address(payload).alias("address")
    )
    headers = hashed_df.select(
        "header", "address", F.crc32("payload").alias("checksum")
    )
    headers.write.options(**_PARQUET_OPTIONS).parquet(f"{archive_dir}/headers")

    addresses = records.sparkSession.read.parquet(f"{archive_dir}/headers").select(
        "address"
    )
    payloads = deduplicate_rows(
        hashed_df.select("address", "payload"), F.col("address"), addresses
    )
    payloads.write.options(**_PARQUET_OPTIONS).parquet(f"{archive_dir}/payloads")


def load_records(
    spark: SparkSession, archive_dir: str, header_filter: Column | None = None
) -> DataFrame:
    """Load each record's ``header`` and ``payload``, applying ``header_filter`` if given.

    Each payload is verified against its address and its record's checksum; a missing or corrupt
    payload raises an error. If the headers are small enough to broadcast, the payloads are not
    shuffled.
    """
    headers, payloads = (
        spark.read.parquet(f"{archive_dir}/{name}") for name in ("headers", "payloads")
    )
    selected_headers = (
        SizedTable.of_files(headers)
        if header_filter is None
        else SizedTable.of(headers.where(header_filter))
    )
    addresses = selected_headers.table.select("address").distinct()
    require_no_rows(
        addresses.join(payloads, "address", "left_anti"), _CORRUPT_PAYLOAD_MESSAGE
    )
    if selected_headers.is_small:
        joined_df = payloads.join(selected_headers.hinted, "address")
    else:
        joined_df = join_dimension(selected_headers.table, payloads, ["address"])
    payload = F.col("payload")
    is_valid = (content_address(payload) == F.col("address")) & (
        F.crc32(payload) == F.col("checksum")
    )
    corruption_error = F.raise_error(
        F.concat_ws(" ", F.lit(_CORRUPT_PAYLOAD_MESSAGE), F.hex("address"))
    )
    return joined_df.select(
        "header", F.when(is_valid, payload).otherwise(corruption_error).alias("payload")
    )


def content_address(payload: Column) -> Column:
    """Return the payload's 32-byte SHA-256 digest."""
    return F.unhex(F.sha2(payload, 256))
