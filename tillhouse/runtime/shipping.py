"""Distribute this package to executors so their Python workers can import it."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.runtime.filesystem import FileSystem, join_path
from tillhouse.runtime.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    This is a no-op when the package runs from an archive, which was already submitted with the job.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        path = join_path(
            create_scratch_folder(spark, "code"), f"{_PACKAGE_DIR.name}-source.zip"
        )
        FileSystem(spark).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)
