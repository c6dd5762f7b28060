"""Versioned tables with atomic commits and time travel.

Overwriting a Parquet directory deletes the old data before the new data exists. Here each write goes to its own
directory and becomes visible only once a commit record in `_versions` references it, so readers always get a
complete snapshot and a failed run leaves the current version intact. Nothing is ever deleted.

A table can be written in parts: logical partitions, such as months, that are not exposed as a column. A new version
then reuses the unchanged parts of the previous version.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.errors import MissingInputError
from varve.lake.folders import limit_partitions_per_task, write_partitioned
from varve.lake.partitions import COMPRESSION
from varve.lake.runs import utc_now
from varve.operators.frames import literal_frame
from varve.sources.parquet import PARQUET_FILTER_OPTIONS, Location
from varve.sources.storage import Storage

_PART = "part"


@dataclass(frozen=True)
class Version:
    """Metadata for one write. `number` is assigned on commit; `details` holds arbitrary writer metadata.

    Data is stored in `folder` (partitioned by `partition_by`, if set), or in the directories listed in `parts`.
    """

    folder: str
    operation: str
    written_at: str
    rows_written: int
    schema_json: dict
    number: int | None = None
    details: dict = field(default_factory=dict)
    partition_by: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)

    def keeping(self, parts: Mapping[str, list[str]]) -> "Version":
        """Return a copy of this version that also references the directories of the given existing `parts`."""
        merged_parts = {
            part: [*parts.get(part, ()), *folders]
            for part, folders in self.parts.items()
        }
        return replace(self, parts={**parts, **merged_parts})


class VersionedTable:
    """A versioned table stored under a single directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._storage = Storage(spark)
        self._newest: Version | None = None

    def numbers(self) -> list[int]:
        """List the committed version numbers in ascending order."""
        commit_files = self._storage.children(f"{self.path}/_versions")
        return sorted(int(entry.name.removesuffix(".json")) for entry in commit_files)

    def current(self) -> Version | None:
        """Return the latest version, if any. The commit log is listed once; later calls only check for new commits."""
        if self._newest is None and (numbers := self.numbers()):
            self._newest = self._record(numbers[-1])
        while self._newest and self._storage.exists(
            self._record_path(self._newest.number + 1)
        ):
            self._newest = self._record(self._newest.number + 1)
        return self._newest

    def version(self, number: int | None = None) -> Version:
        """Return the metadata for a version, defaulting to the current one."""
        current = self.current()
        if current is None:
            raise MissingInputError(f"No table has been published at {self.path}.")
        if number is not None and not self._storage.exists(self._record_path(number)):
            raise MissingInputError(f"{self.path} has no version {number}.")
        return current if number is None else self._record(number)

    def location(
        self, version: Version, parts: Collection[str] | None = None
    ) -> Location:
        """Return the location of a version's data, optionally limited to the given `parts`."""
        if not version.parts:
            return Location(f"{self.path}/{version.folder}")
        selected_parts = (
            version.parts if parts is None else version.parts.keys() & parts
        )
        folders = sorted(
            folder for part in selected_parts for folder in version.parts[part]
        )
        # Recursive lookup disables partition discovery, so the part name does not become a column.
        return Location(
            self.path,
            folders,
            {**PARQUET_FILTER_OPTIONS, "recursiveFileLookup": "true"},
        )

    def read(
        self, number: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally limited to the given `parts`."""
        version = self.version(number)
        df = self.location(version, parts).read(self.spark, version.schema)
        return df.select(*version.schema.names) if version.partition_by else df

    def history(self) -> DataFrame:
        """Return one row per version with its write timestamp, operation and number of rows written."""
        versions = map(self._record, self.numbers())
        rows = [
            (
                v.number,
                datetime.fromisoformat(v.written_at),
                v.operation,
                v.rows_written,
            )
            for v in versions
        ]
        schema = "version int, written_at timestamp_ntz, operation string, rows_written bigint"
        return literal_frame(self.spark, rows, schema)

    def draft(
        self,
        df: DataFrame,
        operation: str,
        split_by: str | Column | None = None,
        rebalanced: bool = False,
    ) -> Version:
        """Stage `df` in a new directory that is invisible to readers until committed.

        `split_by` is a partition column name, or an expression that returns each row's part name as a plain string.
        Set `rebalanced` if `df` is already rebalanced by part. Its tasks are then small enough to sort, which suits
        writes with many small parts.
        """
        # The underscore prefix hides the data from direct scans of the table directory, which would mix versions.
        folder = f"_data/{uuid.uuid4().hex}"
        observation = Observation()
        path = f"{self.path}/{folder}"
        has_parts = isinstance(split_by, Column)
        output_df = df.withColumn(_PART, split_by) if has_parts else df
        if has_parts and not rebalanced:
            output_df = limit_partitions_per_task(output_df, _PART)
        observed_df = output_df.observe(observation, F.count("*").alias("rows"))
        partition_column = _PART if has_parts else split_by
        if partition_column and not rebalanced:
            write_partitioned(observed_df, path, partition_column, COMPRESSION)
        else:
            observed_df.write.parquet(
                path, partitionBy=partition_column, compression=COMPRESSION
            )

        schema = df.schema.toNullable().jsonValue()
        draft = Version(
            folder, operation, utc_now().isoformat(), observation.get["rows"], schema
        )
        if not has_parts:
            return replace(draft, partition_by=split_by)
        part_dirs = (entry.name for entry in self._storage.children(path))
        return replace(
            draft,
            parts={
                name.removeprefix(f"{_PART}="): [f"{folder}/{name}"]
                for name in part_dirs
            },
        )

    def commit(self, draft: Version, details: dict | None = None) -> Version:
        """Commit a draft as the current version."""
        current = self.current()
        version = replace(
            draft, number=current.number + 1 if current else 0, details=details or {}
        )
        self._storage.create_text(
            self._record_path(version.number), json.dumps(asdict(version))
        )
        return version

    def _record(self, number: int) -> Version:
        return Version(**json.loads(self._storage.read_text(self._record_path(number))))

    def _record_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"
