"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimspark.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _create_temp_folder(spark, f"file://{tempfile.gettempdir()}")


def _create_temp_folder(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = f"{parent_dir.rstrip('/')}/claimspark-{uuid.uuid4().hex}"
    filesystem.make_temp_folder(spark, temp_dir)
    return temp_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return _create_temp_folder(spark, get_checkpoint_folder(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving partitions and their row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    Prefer this to `checkpoint` for wide DataFrames: downstream steps benefit from column pruning,
    and row counts come from file footers.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
