"""Temporary working folders that are shared by all executors and survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPED_WORKING_FOLDERS: ContextVar[list[_WorkingFolder]] = ContextVar(
    "working_folders"
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def create_working_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing ``working_scope`` or application exits."""
    folder = _WorkingFolder(spark)
    _SCOPED_WORKING_FOLDERS.get([]).append(folder)
    return folder.root


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to a working folder and reading them back.

    Unlike ``checkpoint()``, Parquet supports column pruning and gives Spark size statistics.

    Pass ``spark`` to move a micro-batch out of its streaming session, where adaptive query
    execution is disabled for stateful streams.
    """
    spark = spark or rows.sparkSession
    folder = create_working_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def working_scope() -> Iterator[None]:
    """Delete the block's working folders on exit so that long-running jobs do not leak storage."""
    created_folders: list[_WorkingFolder] = []
    token = _SCOPED_WORKING_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_WORKING_FOLDERS.reset(token)
        for folder in created_folders:
            folder.remove()


class _WorkingFolder(HadoopFileSystem):
    """A new, uniquely named temporary folder, and therefore the only kind that is ever deleted."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "work"))
        self.make_folder("")
        self._system.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._at(""))
        self._system.delete(self._at(""), True)
