"""Build WARC 1.1 (ISO 28500) records from pages, and read and write WARC files.

Each record is a row with two binary columns. ``header`` holds the raw bytes before the payload,
including the HTTP headers, and ``payload`` holds the rest of the content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm import part_files
from claimspark.llm.archive import content_address
from claimspark.llm.documents import SLICE_BYTES
from claimspark.llm.ragged import RaggedArray
from claimspark.operators.joins import join_dimension, join_lookup
from claimspark.sources import filesystem
from claimspark.sources.workspace import stage

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_RECORD_STRUCT = pa.struct([("header", pa.binary()), ("payload", pa.binary())])


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in upper-case base32, the conventional WARC header format."""

    def to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.transform(F.array(F.sha1(payload)), to_base32)[0]


def field(name: str) -> Column:
    """Extract a WARC field's value from ``header``, or null if it is missing or empty."""
    fields = F.substring_index(F.col("header").cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def build_page_records(
    pages: DataFrame, date: str = UNKNOWN_DATE, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one record per ``page_id, url, html`` row, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the others get revisit records. Null ids sort last, the URL breaks ties,
    and duplicate rows produce duplicate records. Null HTML is treated as empty, and a missing URL
    falls back to a URN built from the page id.
    """
    page_id = F.col("page_id").cast("long")
    url = F.coalesce(
        F.nullif("url", F.lit("")), F.concat_ws(":", F.lit("urn:page"), page_id)
    )
    for character in " \r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    df = pages.select(
        F.struct(F.isnull("page_id"), page_id.alias("id"), url.alias("url")).alias(
            "page"
        ),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("address", content_address(F.col("payload")))

    by_address = df.where(F.length("payload") >= min_revisit_bytes).groupBy("address")
    originals = by_address.agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )
    df = join_lookup(
        df, originals.where(F.col("copies") > 1).drop("copies"), ["address"]
    )
    is_revisit = F.coalesce(F.col("page") != F.col("original"), F.lit(False))

    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Page-ID": F.col("page.id"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), payload_digest(F.col("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return df.select(header.cast("binary").alias("header"), payload.alias("payload"))


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per page record.

    The columns are ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``. Size
    and digest are computed from the payload. Revisits use the payload of the referenced response.
    """
    fields = stage(
        records.select(
            field("WARC-Page-ID").cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest(F.col("payload")).alias("payload_digest"),
            field("WARC-Type").alias("record_type"),
            field("WARC-Target-URI").alias("url"),
            F.coalesce(field("WARC-Refers-To"), field("WARC-Record-ID")).alias(
                "response"
            ),
        )
    )
    payload_cols = "payload_bytes", "payload_digest"
    responses = fields.where(F.col("record_type") == "response")
    responses = responses.select(
        "response", F.col("page_id").alias("original"), *payload_cols
    )
    resolved = join_dimension(
        fields.drop(*payload_cols), responses.distinct(), ["response"]
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return resolved.select("page_id", *payload_cols, "record_type", refers_to, "url")


def write_warc(records: DataFrame, folder: str, level: int = 6) -> int:
    """Write one ``.warc.gz`` file per partition to a new folder and return the record count.

    Each record is a separate gzip member, compressed at ``level``.
    """
    uri = part_files.create_output_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_written = 0
        with part_files.create_part(uri, ".warc.gz") as (_, stream):
            for batch in batches:
                for header, payload in zip(
                    *map(RaggedArray.of_bytes, batch.columns), strict=True
                ):
                    stream.write(
                        gzip.compress(
                            b"".join((header, payload, _RECORD_TERMINATOR)),
                            level,
                            mtime=0,
                        )
                    )
                n_written += len(batch)
        yield pa.record_batch({"records": [n_written]})

    counts = records.select("header", "payload").mapInArrow(
        write_partition, "records long"
    )
    total = counts.agg(F.sum("records")).first()[0] or 0
    filesystem.create_file(records.sparkSession, f"{folder}/_SUCCESS")
    return total


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files in a folder, streaming each file.

    A malformed or truncated record raises an error.
    """
    part_files.shared_uri(spark, folder)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with part_files.open_part(quote(path, safe=":/@")) as file:
                stream = (
                    pa.CompressedInputStream(file, "gzip")
                    if path.endswith(".gz")
                    else file
                )
                yield from _batch_records(
                    parse_records(io.BufferedReader(stream, SLICE_BYTES))
                )

    return (
        reader.load(folder)
        .select("path")
        .mapInArrow(read_partition, "header binary, payload binary")
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed stream."""
    while version := stream.readline():
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        fields = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(fields)
        if not version.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC record: {fields[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError(f"truncated WARC record: {fields[:200]!r}")
        http_header, separator, payload = block.partition(_RECORD_TERMINATOR)
        yield (
            (fields + http_header + separator, payload)
            if _HTTP_CONTENT_TYPE.search(fields)
            else (fields, block)
        )


def _batch_records(records: Iterator[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += sum(map(len, record))
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_STRUCT))
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_STRUCT))


def _record_id(page_col: str) -> Column:
    """Build a name-based UUID from a page and its payload, so it is stable across task retries."""
    digest = F.sha2(
        F.concat_ws(
            " ", F.col(page_col)["id"], F.col(page_col)["url"], F.hex("address")
        ),
        256,
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
