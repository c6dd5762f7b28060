"""Top-k selection, ranking and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.functions.text import all_of
from varve.scratch import checkpoint

Order = Sequence[Column | str]

# Maximum number of rows to rank in a single task.
ONE_TASK_ROWS = 100_000


def top(rows: DataFrame, order: Order, k: int, position: str) -> DataFrame:
    """Return the top `k` rows, numbered from 1. Each task emits only its local top `k`."""
    top_k = rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_k.withColumn(position, (F.monotonically_increasing_id() + 1).cast("int"))


def rank_all(rows: DataFrame, order: Order, position: str, at_most: int) -> DataFrame:
    """Assign global row numbers starting at 1.

    `at_most` must be a guaranteed upper bound on the row count. It determines whether ranking runs in one task.
    """
    if at_most <= ONE_TASK_ROWS:
        return top(rows, order, at_most, position)
    return running_total(rows, order, F.lit(1), position).withColumn(
        position, F.col(position).cast("int")
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, k: int, position: str
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1. For small `k`, Spark applies the limit before the shuffle."""
    ranked = rows.withColumn(
        position, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(position) <= k)


def running_total(
    rows: DataFrame, order: Order, amount: Column, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of `amount` per group, without sorting a whole group in one task.

    Rows are range-partitioned on the sort order. Each partition is summed independently, then offset by the total
    of the preceding partitions. The checkpoint pins the range boundaries, which Spark would otherwise resample.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *by,
            "_range",
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + F.sum(amount).over(running_window)
    return partitioned.join(offsets, [*by, "_range"]).select(
        *rows.columns, total.alias(name)
    )


def preview(
    rows: DataFrame,
    count: int = 5,
    order: Order = (),
    keys: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Return the first `count` rows, optionally sorted and filtered to the column values listed in `keys`."""
    if count < 0:
        raise InvalidRequestError("The row count of a preview cannot be negative.")
    filtered = rows.filter(
        all_of(F.col(name).isin(list(values)) for name, values in (keys or {}).items())
    )
    return (filtered.orderBy(*order) if order else filtered).limit(count)
