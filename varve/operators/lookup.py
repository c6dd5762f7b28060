"""Lookup joins for large tables that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.text import is_non_empty
from varve.operators.sizing import fits_broadcast, materialise_for_size_estimate

SALT_BUCKETS = 16


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to the lookup `table`, which must have at most one row per join key.

    A small table is broadcast to avoid shuffling `rows`; a potentially large one is materialised first to measure
    its size. If it is too large, the join is salted, and adaptive execution can split partitions that remain skewed.
    """
    table = materialise_for_size_estimate(table)
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), join_keys, how)
    # Salt by partition ID: a row hash would not spread exact duplicates, and a random salt is unstable on retry.
    salted = rows.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def distinct_keys(
    rows: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct non-empty values across `columns` in a single scan."""
    values = F.col(columns[0]) if len(columns) == 1 else F.explode(F.array(*columns))
    return (
        rows.select(values.alias(output_col))
        .filter(is_non_empty(output_col))
        .distinct()
    )


def flag_registered(
    rows: DataFrame, column: str, registry: DataFrame, registry_key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether `column` matches a registry key. Null and empty values never match."""
    registered_keys = distinct_keys(registry, [registry_key], column).withColumn(
        flag_col, F.lit(True)
    )
    return lookup(rows, registered_keys, column).select(
        *rows.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )
