"""Intermediate tables materialized in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage and has a known size, so Spark
broadcasts it only if it is actually small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.files import ManagedFolder

_working_folders: list[ManagedFolder] = []


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temp folder for local mode, where tasks share a machine. It is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="wakeline-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _get_local_temp_folder().name
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/wakeline", purpose)


class WorkingTable:
    """An intermediate table rewritten on each iteration; only the latest version is retained."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self.folder: ManagedFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, self._purpose)
        _working_folders.append(folder)
        rows.write.parquet(folder.path)
        if self.folder:
            self.folder.remove()
        self.folder = folder
        return spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a working table and read it back, so reuse avoids recomputation."""
    return WorkingTable(purpose).save(rows)


@contextmanager
def removing_working_tables(keep: WorkingTable | None = None) -> Iterator[None]:
    """Delete working tables created in the block, except `keep`. Consume them before it exits."""
    initial_count = len(_working_folders)
    try:
        yield
    finally:
        created_folders, _working_folders[initial_count:] = (
            _working_folders[initial_count:],
            [],
        )
        for folder in created_folders:
            if keep and folder is keep.folder:
                _working_folders.append(folder)
            else:
                folder.remove()
