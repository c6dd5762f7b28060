"""Bounded training samples that do not depend on partitioning."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SampleLimit:
    """Upper limits on a sample's row count (`rows`) and total text size (`text_bytes`)."""

    rows: int
    text_bytes: int


def sample_texts(df: DataFrame, limit: SampleLimit) -> DataFrame:
    """Return as many distinct rows as fit within the limit, choosing those with the smallest hashes.

    Only hashes and sizes are sorted. Rows whose `text` alone exceeds 10% of the byte limit are skipped.
    """
    row_hash = F.xxhash64(*df.columns)
    size = F.octet_length("text")
    eligible = df.filter(size <= limit.text_bytes // 10)
    hash_cutoff, total_bytes = None, 0
    for row in (
        eligible.select(row_hash.alias("draw"), size.alias("size"))
        .distinct()
        .orderBy("draw")
        .take(limit.rows)
    ):
        total_bytes += row.size
        if total_bytes <= limit.text_bytes:
            hash_cutoff = row.draw
    return eligible.filter(row_hash <= F.lit(hash_cutoff)).distinct()
