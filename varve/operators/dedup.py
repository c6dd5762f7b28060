"""Deduplication by key.

Both variants use aggregates, so duplicates are combined map-side and a hot key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`. Nulls sort first and strings sort by code point."""
    return _deduplicate(F.min, df, key, order_by)


def deduplicate_keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, sorted by `order_by`. Nulls sort first and strings sort by code point."""
    return _deduplicate(F.max, df, key, order_by)


def _deduplicate(
    agg: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    # Break ties on the remaining columns so the result is deterministic regardless of partitioning or retries.
    tiebreakers = [name for name in df.columns if name not in {*key, *order_by}]
    deduplicated = df.groupBy(*key).agg(
        agg(F.struct(*order_by, *tiebreakers)).alias("_kept")
    )
    return deduplicated.select(*key, "_kept.*").select(*df.columns)
