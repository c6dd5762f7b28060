"""Write a few large output partitions, such as months or years, without sorting first.

By default each task sorts all its rows by the partition column. The rows are uncompressed during the sort and take
about 20 times their Parquet size, in memory and again on disk when the sort spills. With concurrent output writers,
a task keeps one file open per partition and buffers only encoded pages.
"""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.text import column_named
from varve.lake.partitions import partitioned_write_parallelism
from varve.operators.sizing import MEGABYTE, estimate_num_partitions

# A task that reaches this many output partitions falls back to sorting its remaining rows.
MAX_OPEN_FILES = 24
# Maximum input split size (unless a row group is larger), and the Parquet block size buffered per output file.
TASK_BYTES = 32 * MEGABYTE

_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_SPLITS = "spark.sql.files.maxPartitionBytes"

_lock = threading.Lock()
_active_writes: list[SparkSession] = []
_conf_restore_stack = ExitStack()


def write_partitioned(
    rows: DataFrame, path: str, by: str, compression: str | None = None
) -> None:
    """Write `rows` as Parquet to the new directory `path`, partitioned by the column `by`."""
    with _partitioned_write_conf(rows.sparkSession):
        rows.write.option("parquet.block.size", TASK_BYTES).parquet(
            path, partitionBy=by, compression=compression
        )


def range_partition_for_write(rows: DataFrame, by: str) -> DataFrame:
    """Range-partition `rows` for a write to many partitions, such as days. The task count scales with input size.

    The remaining columns act as tiebreakers, which spreads a skewed partition across several tasks.
    """
    num_partitions = max(
        estimate_num_partitions(rows) or 0,
        partitioned_write_parallelism(rows.sparkSession),
    )
    return rows.repartitionByRange(
        num_partitions, *map(column_named, [by, *rows.drop(by).columns])
    )


def limit_partitions_per_task(rows: DataFrame, by: str) -> DataFrame:
    """Repartition `rows` if any task would write enough output partitions to trigger a sort.

    Use this when the cardinality of `by` is unknown; the check costs an extra scan of that column. Small input
    splits alone do not bound the sort, because row groups are never split. Inputs that are small or of unknown
    size are returned unchanged.
    """
    if not estimate_num_partitions(rows):
        return rows
    task_partitions_df = rows.select(
        F.spark_partition_id().alias("task"), column_named(by).alias("folder")
    ).distinct()
    overloaded_tasks_df = (
        task_partitions_df.groupBy("task")
        .count()
        .filter(F.col("count") >= MAX_OPEN_FILES)
    )
    with _partitioned_write_conf(rows.sparkSession):
        return (
            rows
            if overloaded_tasks_df.isEmpty()
            else range_partition_for_write(rows, by)
        )


@contextmanager
def _partitioned_write_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow `MAX_OPEN_FILES` writers per task and cap input splits at `TASK_BYTES`.

    The original settings are restored when the last concurrent write finishes.
    """
    try:
        with _lock:
            _active_writes.append(spark)
            if spark.conf.get(_WRITERS, None) != str(MAX_OPEN_FILES):
                _override_conf(spark, _WRITERS, MAX_OPEN_FILES)
            if (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
                > TASK_BYTES
            ):
                _override_conf(spark, _SPLITS, TASK_BYTES)
        yield
    finally:
        with _lock:
            _active_writes.remove(spark)
            if not _active_writes:
                _conf_restore_stack.close()


def _override_conf(spark: SparkSession, key: str, value: int) -> None:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    if previous_value is None:
        _conf_restore_stack.callback(spark.conf.unset, key)
    else:
        _conf_restore_stack.callback(spark.conf.set, key, previous_value)
