"""Scratch space in the cluster's shared checkpoint folder.

Data written here survives executor loss and is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.filesystem import FileSystem, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created by ``materialize`` within the innermost ``releases_intermediates`` job.
_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_scratch_root()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder accessible to all executors."""
    return FileSystem(spark).make_temporary_folder(
        _shared_scratch_root(spark), f"tillhouse-{label}"
    )


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` and return a DataFrame backed by the written files."""
    path = join_path(folder, name)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch space and read it back, truncating its lineage.

    Unlike a cache or an RDD checkpoint, a Parquet table lets downstream plans prune columns and
    choose join strategies based on its actual size.
    """
    folder = create_scratch_folder(rows.sparkSession, "stage")
    _intermediates.get([]).append(folder)
    return write_table(rows, folder, "rows")


def releases_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        folders: list[str] = []
        token = _intermediates.set(folders)
        try:
            df = job(*args, **kwargs)
        finally:
            _intermediates.reset(token)
        result_df = materialize(df)
        fs = FileSystem(df.sparkSession)
        for folder in folders:
            fs.remove_temporary_folder(folder)
        return result_df

    return wrapper
