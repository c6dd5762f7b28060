"""Size-based broadcast and partitioning decisions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.text import column_named
from varve.scratch import stage

MEGABYTE = 1024 * 1024
# Broadcast threshold in Parquet bytes. The in-memory hash table is several times larger.
BROADCAST_BYTES = 10 * MEGABYTE
# Target and maximum Parquet bytes per aggregation task. The rows can be up to 40x larger in memory.
GROUP_BYTES = 4 * MEGABYTE
MAX_GROUP_BYTES = 32 * MEGABYTE
# Shuffle bypass-merge threshold: up to this many partitions Spark writes rows directly; above it, it buffers them.
UNBUFFERED_TASKS = 200

_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate without running a job. An unknown size is reported as very large."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is known to be small; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def materialise_for_size_estimate(df: DataFrame) -> DataFrame:
    """Stage `df` if it looks too large to broadcast, so the decision uses its actual size instead of its source's."""
    return df if fits_broadcast(df) else stage(df)


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], in_ranges: bool = False
) -> DataFrame:
    """Repartition by a nearly unique `key` before grouping on it, scaling the partition count to the input size.

    Otherwise Spark partially aggregates each input split in memory, which saves nothing when most rows are
    distinct. The aggregation reuses this shuffle and holds one entry per key regardless of the number of
    duplicates. Inputs that are small or of unknown size are returned unchanged.

    `in_ranges` uses range partitioning, which takes an extra scan to find the boundaries but co-locates similar keys.
    """
    num_partitions = estimate_num_partitions(rows)
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    return (
        repartition(num_partitions, *map(column_named, key)) if num_partitions else rows
    )


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Estimate the partitions needed for each to fit in memory. Returns None for a small or unknown input size."""
    size_bytes = _input_bytes(rows)
    if not GROUP_BYTES < size_bytes < _UNKNOWN_BYTES:
        return None
    target_count = min(math.ceil(size_bytes / GROUP_BYTES), UNBUFFERED_TASKS)
    return max(
        target_count,
        math.ceil(size_bytes / MAX_GROUP_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's source tables. Unlike the output estimate, it is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
