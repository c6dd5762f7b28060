"""Upserts, row-level diffs and row count reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.frames import union_all, union_labelled
from varve.operators.sizing import repartition_by_key


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    only_held: str = "kept",
) -> DataFrame:
    """Upsert `incoming` into `existing`, replacing matched rows in full. Keys must be unique and non-null in each.

    Adds an `action` column: `inserted`, `updated`, `unchanged`, or the `only_held` label for keys missing
    from `incoming`.
    """
    value_columns = [name for name in existing.columns if name not in key]
    old, new = F.col("_old"), F.col("_new")
    joined = existing.select(*key, F.struct(*value_columns).alias("_old")).join(
        incoming.select(*key, F.struct(*value_columns).alias("_new")), list(key), "full"
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), only_held)
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        *key, F.coalesce(new, old).alias("_row"), action.alias("action")
    )
    return merged.select(*key, "_row.*", "action")


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between `left` and `right`, using null-safe equality.

    `surplus` is the count in `left` minus the count in `right`.
    """
    signed = repartition_by_key(
        union_labelled({1: left, -1: right}, "_sign"), left.columns
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("_sign").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its `row_count`."""
    return union_labelled(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        label_col,
    )


def reconcile_counts(
    checks: Mapping[str, tuple[Sequence[DataFrame], DataFrame]],
) -> DataFrame:
    """Compare the total source row count with the target row count for each named check."""

    def count_rows(sources: Sequence[DataFrame], target: DataFrame) -> DataFrame:
        sides = {
            True: union_all(source.select() for source in sources),
            False: target.select(),
        }
        return union_labelled(sides, "_expected").agg(
            F.count_if("_expected").alias("expected_rows"),
            F.count_if(~F.col("_expected")).alias("actual_rows"),
        )

    counts = union_labelled(
        {name: count_rows(*sides) for name, sides in checks.items()}, "check_name"
    )
    return counts.withColumn(
        "difference", F.col("expected_rows") - F.col("actual_rows")
    )
