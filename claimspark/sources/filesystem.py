"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and authority, for use on any node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file and its parent directories. Fail if the file already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a small file atomically, so readers never see a partial write."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/_{name}.{uuid.uuid4().hex}"
    create_file(spark, temp_path, content)
    (filesystem, source), (_, target) = _resolve(spark, temp_path), _resolve(
        spark, path
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    context.rename(source, target, options)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**31 - 1) -> bytes:
    """Read up to ``max_bytes`` from the start of a small file."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes))


def files_within_size_limit(
    spark: SparkSession, uris: Iterable[str], max_bytes: int
) -> bool:
    """Return whether the files total at most ``max_bytes``, short-circuiting once exceeded."""
    resolved = (_resolve(spark, unquote(uri)) for uri in uris)
    sizes = (filesystem.getFileStatus(path).getLen() for filesystem, path in resolved)
    return all(total <= max_bytes for total in accumulate(sizes))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    filesystem, hadoop_path = _resolve(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
