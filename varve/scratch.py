"""Checkpoint and stage intermediate results in shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from varve.errors import DestinationError
from varve.sources.storage import Storage, escape_glob

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

Stager = Callable[..., DataFrame]

_owned_dirs: list[str] = []


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="varve-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise DestinationError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    return _get_local_temp_dir().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    base_dir = _owned_dirs[-1] if _owned_dirs else scratch_root(spark)
    return f"{base_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect staging from all threads to a new directory that is deleted when the context exits."""
    _owned_dirs.append(scratch_path(spark, "run"))
    try:
        yield
    finally:
        Storage(spark).remove(_owned_dirs.pop())


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage with a reliable checkpoint."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet, optionally partitioned by `partition_by`, and read it back.

    Unlike a checkpoint, the result has size statistics, so Spark can decide whether to broadcast it in a later join.
    """
    return _write_and_read_back(
        df, scratch_path(df.sparkSession, "stage"), partition_by
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like `stage` that writes to a new temporary directory.

    The directory is deleted when the context exits, so results needed afterwards must be staged elsewhere.
    """
    work_dir = scratch_path(spark, "work")
    try:
        yield lambda df, partition_by=None: _write_and_read_back(
            df, f"{work_dir}/{uuid.uuid4().hex}", partition_by
        )
    finally:
        Storage(spark).remove(work_dir)


class AppendOnlyStagingTable:
    """A staging table that writes each append to a new subdirectory, so existing rows are never rewritten."""

    def __init__(self, spark: SparkSession):
        self._folder = scratch_path(spark, "stage")
        self._reader = spark.read

    def add(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the appended rows, read back from storage."""
        self._reader.schema(df.schema)
        return _write_and_read_back(df, f"{self._folder}/{uuid.uuid4().hex}", None)

    def read(self) -> DataFrame:
        return self._reader.parquet(escape_glob(self._folder), recursiveFileLookup=True)


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: str | None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
