"""Compare a table's versions, for example to verify that a reload is idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.lake.versions import Version, VersionedTable
from varve.operators.compare import diff_rows
from varve.operators.frames import union_all


def compare_versions(table: VersionedTable, load_time_column: str) -> DataFrame:
    """Read each version and report its row count, min and max of `load_time_column`, and `same_as_previous`.

    Two versions match if they contain the same rows, including duplicates, ignoring `load_time_column`. The
    row-level diff is skipped when the recorded row counts or schemas already differ.
    """
    current = table.version()
    versions = [table.version(number) for number in table.numbers()]

    def matches_previous(previous: Version | None, candidate: Version) -> Column:
        if previous is None:
            return F.lit(None).cast("boolean")
        if (previous.rows_written, previous.schema) != (
            candidate.rows_written,
            candidate.schema,
        ):
            return F.lit(False)
        old_df, new_df = (
            table.read(version.number).drop(load_time_column)
            for version in (previous, candidate)
        )
        return diff_rows(old_df, new_df).agg(F.count("*") == 0).scalar()

    def summarize_version(previous: Version | None, version: Version) -> DataFrame:
        df = table.read(version.number).agg(
            F.lit(version.number).alias("version"),
            F.lit(version.operation).alias("operation"),
            F.count("*").alias("row_count"),
            F.min(load_time_column).alias("first_loaded"),
            F.max(load_time_column).alias("last_loaded"),
        )
        return df.withColumns(
            {
                "same_as_previous": matches_previous(previous, version),
                "is_current": F.lit(version == current),
            }
        )

    return union_all(map(summarize_version, [None, *versions], versions))
