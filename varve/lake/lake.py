"""A data lake: a root directory with one subdirectory per layer and one for the event logs."""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from varve.errors import DataQualityError, MissingInputError
from varve.lake.catalog import TableSpec, quoted, register_table
from varve.lake.partitions import COMPRESSION
from varve.lake.versions import Version, VersionedTable
from varve.scratch import scratch_path
from varve.sources.parquet import Location
from varve.sources.storage import Storage
from varve.sources.tables import read_table, table_path


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.storage = Storage(spark)
        self.root = self.storage.absolute(str(root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "lake"))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.spark, self.path(spec.layer, spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a published table."""
        return self.table(spec).read()

    def publish(
        self,
        spec: TableSpec,
        df: DataFrame,
        expected_rows: int | None = None,
        split_by: str | Column | None = None,
    ) -> DataFrame:
        """Write `df` as a new table version, register it and its metadata in the catalog, and return the stored data.

        If the write fails or its row count does not match `expected_rows`, the previous version stays current.
        See `VersionedTable.draft` for `split_by`.
        """
        draft = self.table(spec).draft(df, "full_refresh", split_by)
        if expected_rows is not None and draft.rows_written != expected_rows:
            raise DataQualityError(
                f"{spec.qualified_name} would have {draft.rows_written} rows instead of {expected_rows}."
            )
        return self.commit(spec, draft)

    def commit(self, spec: TableSpec, draft: Version) -> DataFrame:
        """Commit and register a draft version that has already been written."""
        table = self.table(spec)
        table.commit(draft, {"spec": asdict(spec)})
        self.expose(table)
        return table.read()

    def expose(self, table: VersionedTable) -> None:
        """Register a published table's current version in the catalog, using the spec stored in its commit record."""
        version = table.version()
        spec = TableSpec(**version.details["spec"])
        self.register(
            spec, table.location(version), version.schema, [version.partition_by]
        )

    def register(
        self,
        spec: TableSpec,
        location: Location,
        schema: StructType,
        partition_by: Collection = (),
    ) -> None:
        """Register `location` as an external table. The layer database has a separate directory, so it owns no data."""
        sql_args = {"folder": self.path("_catalog", spec.layer)}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(spec.layer)} LOCATION :folder",
            args=sql_args,
        )
        register_table(self.spark, spec, location, schema, partition_by)

    def append_log(self, name: str, events_df: DataFrame) -> None:
        """Append events to the log `name`, which has the same schema as the input table of that name."""
        events_df.write.parquet(
            table_path(self.path("logs"), name), mode="append", compression=COMPRESSION
        )

    def read_log(self, name: str) -> DataFrame:
        if not self.storage.exists(table_path(self.path("logs"), name)):
            raise MissingInputError(f"{self.root} has no log {name} yet.")
        return read_table(self.spark, self.path("logs"), name)
