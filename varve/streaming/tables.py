"""Sink tables with exactly-once micro-batch writes.

A committed batch is skipped if Spark replays it after a restart; a partially written batch is never visible.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.errors import DestinationError
from varve.lake.lake import Lake
from varve.lake.partitions import COMPRESSION
from varve.lake.versions import VersionedTable
from varve.operators.frames import literal_frame
from varve.sources.parquet import read_dataset

MAX_DIRS_PER_PARTITION = 4


class StreamTable:
    """A versioned table whose partitions (e.g. days) batches append to or overwrite. Batch n commits version n.

    `partition_expr` must be a calendar period or a constant. Directories per partition are capped, so a batch
    reads one commit record and a bounded number of directories, regardless of how many batches preceded it.
    """

    def __init__(
        self,
        lake: Lake,
        path: str,
        schema: StructType,
        partition_expr: Column | None = None,
    ):
        self._versions = VersionedTable(lake.spark, path)
        self._schema = schema.toNullable()
        self._part = (
            F.lit("all")
            if partition_expr is None
            else F.coalesce(partition_expr.cast("string"), F.lit("unknown"))
        )

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the partitions in `parts`."""
        if not self._stored():
            return literal_frame(self._versions.spark, [], self._schema)
        return self._versions.read(parts=parts)

    def count_by_part(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` per table partition."""
        return dict(df.groupBy(self._part).count().collect())

    def append(self, batch_id: int, df: DataFrame, parts: Collection[str]) -> None:
        """Append `df`, whose rows belong to `parts`, compacting any of those partitions at the directory limit."""
        partition_dirs = self._stored()
        parts_to_compact = [
            part
            for part in parts
            if len(partition_dirs.get(part, ())) >= MAX_DIRS_PER_PARTITION
        ]
        self.replace(
            batch_id,
            df.select(*self._schema.names).union(self.read(parts_to_compact)),
            parts_to_compact,
        )

    def replace(
        self, batch_id: int, df: DataFrame, parts: Collection[str] | None = None
    ) -> None:
        """Atomically drop `parts` (default: all partitions) and add `df`. No-op if the batch is already committed."""
        current_version = self._versions.current()
        last_batch_id = current_version.number if current_version else -1
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise _checkpoint_mismatch_error(self._versions.path)
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced_df = (
            df.withColumn("_part", self._part)
            .hint("rebalance", "_part")
            .select(*self._schema.names)
        )
        retained = (
            {}
            if parts is None
            else {
                part: paths
                for part, paths in self._stored().items()
                if part not in parts
            }
        )
        self._versions.commit(
            self._versions.draft(
                rebalanced_df, "stream_batch", self._part, rebalanced=True
            ).keeping(retained)
        )

    def _stored(self) -> dict[str, list[str]]:
        current_version = self._versions.current()
        return current_version.parts if current_version else {}


class StreamLog:
    """An append-only table, such as a quarantine. Each batch writes its own directory without reading the others."""

    def __init__(self, lake: Lake, path: str, schema: StructType):
        self._lake = lake
        self._path = path
        self._schema = schema.toNullable()

    def read(self) -> DataFrame:
        if not self._lake.storage.exists(self._path):
            return literal_frame(self._lake.spark, [], self._schema)
        return read_dataset(self._lake.spark, self._path, self._schema).select(
            *self._schema.names
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        storage = self._lake.storage
        staging_path = f"{self._path}/_{uuid.uuid4().hex}"
        if storage.exists(self._folder(batch_id + 1)):
            raise _checkpoint_mismatch_error(self._path)
        if not storage.exists(self._folder(batch_id)):
            df.select(*self._schema.names).write.parquet(
                staging_path, compression=COMPRESSION
            )
            storage.move(staging_path, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"


def _checkpoint_mismatch_error(path: str) -> DestinationError:
    return DestinationError(
        f"{path} does not match its stream's checkpoint, so one of them was lost."
    )
