"""Streaming sinks that append or upsert to Parquet tables.

Each job processes all available data and then stops. Its checkpoint is stored in its output
directory, so a scheduled rerun or retry with the same directory processes only new files.
No watermarks are used: claims are filed months late, and none may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimspark.operators.rows import literal_table
from claimspark.operators.upsert import latest_per_key
from claimspark.sources import filesystem
from claimspark.sources.change_log import ChangeLog
from claimspark.sources.outputs import get_latest_output, get_or_publish

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def append_to_table(stream: DataFrame, output_dir: str) -> DataFrame:
    """Append the stream's rows to a Parquet table exactly once, and return the full table."""
    table_path = f"{output_dir}/table"
    _run_to_completion(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", table_path),
        output_dir,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)


def append_batches(
    stream: DataFrame, transform: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Transform and append each micro-batch exactly once, and return the full table.

    A micro-batch is a static DataFrame, so its joins can detect and salt skewed keys. Each batch is
    published under its batch ID, so one that is replayed after a failure is not written again.
    """
    spark = stream.sparkSession
    table_path = f"{output_dir}/batches"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_or_publish(
            spark,
            f"{table_path}/{batch_id}",
            lambda out: out.write("rows", transform(batch_df)),
        )

    _run_to_completion(spark, stream.writeStream.foreachBatch(write_batch), output_dir)
    batch_outputs = [
        get_latest_output(spark, f"{table_path}/{name}")
        for name in filesystem.list_names(spark, table_path)
    ]
    if not batch_outputs:
        return transform(_empty_like(stream))
    return spark.read.parquet(*(output.path("rows") for output in batch_outputs))


def upsert_to_table(
    stream: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return the latest row for each key.

    Each micro-batch appends only its updated rows to a change log, tagged with its batch ID. The
    highest ID per key takes precedence, so replaying a batch after a failure is idempotent.
    """
    spark = stream.sparkSession
    keep_latest = partial(latest_per_key, keys=keys, version=["batch"])
    change_log = ChangeLog(spark, f"{output_dir}/changes", {"rows": keep_latest})

    def write_changes(batch_df: DataFrame, batch_id: int) -> None:
        with change_log.batch() as output:
            output.write(
                "rows", batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
            )

    _run_to_completion(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(write_changes),
        output_dir,
    )
    return (
        change_log.current("rows").drop("batch")
        if change_log.live()
        else _empty_like(stream)
    )


def _empty_like(stream: DataFrame) -> DataFrame:
    return literal_table(stream.sparkSession, [], stream.schema.toDDL())


def _run_to_completion(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        availableNow=True
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep unbounded state off-heap, unless a state store is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
