"""Distribute this library to Python workers on executors where it is not installed."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from claimspark.sources import filesystem
from claimspark.sources.workspace import create_scratch_folder

_PACKAGE = Path(__file__).parent
_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the package once per application, unless it was submitted as an archive."""
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        path = f"{create_scratch_folder(spark)}/{_PACKAGE.name}-sources.zip"
        filesystem.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)
