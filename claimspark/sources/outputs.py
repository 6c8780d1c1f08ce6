"""Versioned job outputs that are published atomically.

Each run writes its tables and models to a new version directory and commits it by writing a
completion marker last. Readers use the latest committed version, so interrupted runs and failed
validations do not affect them, and data stays available while a job runs. Cleanup of old versions
is left to the storage retention policy.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimspark.sources import filesystem
from claimspark.sources.workspace import create_scratch_folder

_VERSION_NAME = re.compile(r"v\d{8}")
_POINTER = re.compile(rb"(v\d{8}/[^\n]+)\n")
_MAX_POINTER_BYTES = 1024
_STARTED = "_STARTED"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Output:
    """The output directory of a single run, containing its named tables and models."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the artifact ``name``."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table written by this run."""
        return self.spark.read.parquet(self.path(name))

    def write_json(self, name: str, value: object) -> None:
        """Write a small object, such as settings, as JSON without running a Spark job."""
        filesystem.create_file(
            self.spark, self.path(f"{name}.json"), json.dumps(value).encode()
        )

    def read_json(self, name: str) -> Any:
        """Read an object written by `write_json`."""
        return json.loads(filesystem.read_bytes(self.spark, self.path(f"{name}.json")))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a scratch directory for callers that only need the DataFrame."""
    return output_dir or create_scratch_folder(spark)


@contextmanager
def publish(spark: SparkSession, output_dir: str | None) -> Iterator[Output]:
    """Yield a new output version and commit it only if the block exits without an error."""
    root = resolve_output_folder(spark, output_dir)
    next_version = 1 + max(
        (int(name[1:]) for name in _list_versions(spark, root)), default=0
    )
    output = Output(spark, f"{root}/v{next_version:08d}")
    # The marker reserves the version number: if two runs race for it, one fails here.
    filesystem.create_file(spark, output.path(_STARTED))
    yield output
    filesystem.create_file(spark, output.path(_COMPLETE))


def get_or_publish(
    spark: SparkSession, output_dir: str, build: Callable[[Output], object]
) -> Output:
    """Return the latest output in ``output_dir``, building it if none exists. Restarts reuse it."""
    if not any(newest_first(spark, output_dir)):
        with publish(spark, output_dir) as output:
            build(output)
    return get_latest_output(spark, output_dir)


def newest_first(spark: SparkSession, output_dir: str) -> Iterator[Output]:
    """Lazily yield the committed outputs in ``output_dir``, newest first."""
    for version in reversed(_list_versions(spark, output_dir)):
        output = Output(spark, f"{output_dir}/{version}")
        if filesystem.exists(spark, output.path(_COMPLETE)):
            yield output


def published(spark: SparkSession, output_dir: str) -> list[Output]:
    """Return all committed outputs in ``output_dir``, oldest first."""
    return list(newest_first(spark, output_dir))[::-1]


def get_latest_output(spark: SparkSession, output_dir: str) -> Output:
    """Return the latest committed output in ``output_dir``."""
    for output in newest_first(spark, output_dir):
        return output
    raise FileNotFoundError(f"no complete output in {output_dir}")


def write_pointers(output: Output, names: Sequence[str]) -> None:
    """Write ``<output_dir>/<name>`` pointers to a committed output's artifacts, for external tools.

    Each pointer is a one-line text file containing the artifact's path relative to ``output_dir``.
    Existing pointers are overwritten; any other file or directory at those paths raises an error.
    """
    root, _, version = output.folder.rpartition("/")
    for path in (f"{root}/{name}" for name in names):
        if filesystem.exists(output.spark, path) and not _read_pointer_target(
            output.spark, path
        ):
            raise FileExistsError(f"{path} is not a pointer to an earlier output")
    for name in names:
        filesystem.write_atomically(
            output.spark, f"{root}/{name}", f"{version}/{name}\n".encode()
        )


def follow(spark: SparkSession, output_dir: str, name: str) -> str:
    """Resolve a pointer written by `write_pointers` to its target path."""
    if not (target := _read_pointer_target(spark, f"{output_dir}/{name}")):
        raise FileNotFoundError(f"no pointer called {name} in {output_dir}")
    return f"{output_dir}/{target}"


def _read_pointer_target(spark: SparkSession, path: str) -> str | None:
    if not filesystem.is_file(spark, path):
        return None
    match = _POINTER.fullmatch(filesystem.read_bytes(spark, path, _MAX_POINTER_BYTES))
    return match and match[1].decode()


def _list_versions(spark: SparkSession, output_dir: str) -> list[str]:
    return list(
        filter(_VERSION_NAME.fullmatch, filesystem.list_names(spark, output_dir))
    )
