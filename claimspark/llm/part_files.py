"""Read and write binary part files from tasks, in a directory shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from claimspark.shipping import ship_library
from claimspark.sources import filesystem


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be absent or empty, and return its URI for use in tasks."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    return shared_uri(spark, folder)


def shared_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder`` for use in tasks."""
    ship_library(spark)
    return filesystem.qualify_path(spark, folder).rstrip("/")


@contextmanager
def create_part(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the name of the current task's part file and an output stream for it.

    Data is written to a hidden temporary file that is renamed on success. A failed task attempt
    therefore leaves nothing visible to readers, and a retry overwrites the same partition's file.
    """
    name = f"part-{TaskContext.get().partitionId():07d}{suffix}"
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024**2
    ) as stream:
        yield name, stream
    fs.move(temp_path, f"{path}/{name}")


def open_part(uri: str) -> pa.NativeFile:
    """Open a part file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
