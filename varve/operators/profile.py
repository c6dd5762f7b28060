"""Data profiling for any table: completeness, duplicates, cardinality and numeric distributions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from varve.errors import InvalidRequestError
from varve.functions.text import column_named, is_non_empty
from varve.operators.ranking import running_total
from varve.operators.sizing import repartition_by_key
from varve.scratch import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2**14 registers give a standard error of about 0.8% in a sketch of at most 16 KB.
SKETCH_PRECISION = 14
SKETCH_MERGE_BUCKETS = 256


def profile_columns(
    df: DataFrame,
    metrics_fn: Callable[[Column], Mapping[str, Column]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per column with its name, position, data type and the aggregates built by `metrics_fn`."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            *(
                metric.alias(metric_name)
                for metric_name, metric in metrics_fn(column_named(name)).items()
            ),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
        if columns is None or name in columns
    ]
    return df.agg(F.array(*profiles).alias("_profiles")).select(F.inline("_profiles"))


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's data type and its null and non-null counts."""

    def count_nulls(column: Column) -> dict[str, Column]:
        total, non_null = F.count("*"), F.count(column)
        return {
            "row_count": total,
            "null_count": total - non_null,
            "non_null_count": non_null,
        }

    return profile_columns(df, count_nulls).drop("column_no")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return a one-row summary of exact duplicate rows, using null-safe equality."""
    frequency = F.col("_copies")
    total = F.coalesce(F.sum(frequency), F.lit(0))
    repartitioned = repartition_by_key(df, df.columns)
    groups = repartitioned.groupBy(*map(column_named, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return groups.agg(
        total.alias("row_count"),
        F.count("*").alias("distinct_rows"),
        (total - F.count("*")).alias("duplicates"),
        F.count_if(frequency > 1).alias("repeated_groups"),
    )


def key_coverage(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the counts of all rows, rows with a non-empty key, and distinct non-empty keys."""
    valid_key = F.when(is_non_empty(key), F.col(key))
    return df.agg(
        F.count("*").alias("row_count"),
        F.count(valid_key).alias("with_key"),
        F.countDistinct(valid_key).alias("keys"),
    )


def estimate_distinct(
    df: DataFrame, by: str, combinations: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate distinct counts of column combinations per `by` group, plus a grand total row with a null `by`.

    The grand total merges the groups' HyperLogLog sketches, so the input is scanned once.
    """

    def hash_columns(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so include null flags to distinguish (a, null) from (null, a).
        return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))

    # Merge the per-task sketches in two stages so that a large group does not send them all to one reducer.
    partial_sketches = df.groupBy(
        by, (F.spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("_merger")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(hash_columns(cols), SKETCH_PRECISION).alias(name)
            for name, cols in combinations.items()
        ),
    )
    merge_exprs = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in combinations),
    ]
    group_sketches = checkpoint(partial_sketches.groupBy(by).agg(*merge_exprs))
    sketches = group_sketches.unionByName(
        group_sketches.agg(*merge_exprs), allowMissingColumns=True
    )
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in combinations}
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each numeric column's count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    All statistics are computed from a distributed histogram of value counts. Spark's exact `percentile`
    would collect all of a column's distinct values in a single task.
    """
    names = list(
        columns
        or (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
    )
    if not names:
        raise InvalidRequestError("There is no numeric column to describe.")
    value = F.col("value")
    frequency = F.col("copies")
    count = F.col("value_count")
    histogram = checkpoint(
        df.select(*(column_named(name).cast("double").alias(name) for name in names))
        .unpivot([], None, "column_name", "value")
        .filter(value.isNotNull() & ~F.isnan(value))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    totals = histogram.groupBy("column_name").agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (count - 1) * probability
        lower = F.min(F.when(F.col("seen") > F.floor(position), value))
        upper = F.min(F.when(F.col("seen") > F.ceil(position), value))
        return lower + (upper - lower) * (position - F.floor(position))

    # `totals` and `stats` are safe to broadcast: each has one row per profiled column.
    stats = (
        running_total(histogram, ["value"], frequency, "seen", by=["column_name"])
        .join(F.broadcast(totals), "column_name")
        .groupBy("column_name", "value_count", "mean")
        .agg(
            F.sqrt(
                F.try_divide(F.sum(frequency * (value - F.col("mean")) ** 2), count - 1)
            ).alias("std_dev"),
            F.min(value).alias("minimum"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("maximum"),
        )
    )
    all_columns = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(names)).alias("column_name")
    )
    return all_columns.join(F.broadcast(stats), "column_name", "left").fillna(
        {"value_count": 0}
    )
