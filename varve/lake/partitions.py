"""Parquet datasets with dynamic partition overwrite.

Data is first written to a hidden staging directory. Each existing partition is then moved to `_replaced`, where it
is retained as a backup, and the staged partition is renamed into place. On failure, the renames are rolled back. If
the process crashes between a partition's two renames, readers fall back to the backup and the next write restores it.
"""

import uuid
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.errors import DestinationError
from varve.operators.frames import literal_frame
from varve.sources.parquet import PARQUET_FILTER_OPTIONS, Location
from varve.sources.storage import Storage, escape_glob

COMPRESSION = "zstd"
# Spark's placeholder for a null value in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_INCOMING, _REPLACED = "_incoming", "_replaced"


def partitioned_write_parallelism(spark: SparkSession) -> int:
    """Return the task count for writing many small partitions. Data size is ignored, as it does not drive the cost."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def locate_partitions(storage: Storage, path: str) -> Location:
    """Return the location of the current data for the dataset at `path`, including orphaned partitions."""
    orphan_paths = _find_orphaned_partitions(storage, path).values()
    return (
        Location(path, ["", *orphan_paths], _base_path_options(path))
        if orphan_paths
        else Location(path)
    )


@dataclass(frozen=True)
class PartitionedDataset:
    """A directory of Hive-style `column=value` partitions with a declared schema. Supports one writer at a time."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return Storage(self.spark).exists(self.path)

    def folders(self) -> list[str]:
        """List the partition directories, relative to the dataset root."""
        storage = Storage(self.spark)
        return sorted(
            [
                *self._folders_in(storage, self.path),
                *_find_orphaned_partitions(storage, self.path),
            ]
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df` and return the number of rows written."""
        storage = Storage(self.spark)
        write_id = uuid.uuid4().hex
        if storage.is_file(self.path):
            raise DestinationError(f"{self.path} is a file, not a folder.")
        staging_path = f"{self.path}/{_INCOMING}/{write_id}"
        observation = Observation()
        observed_df = df.select(*StructType.fromDDL(self.schema).names).observe(
            observation, F.count("*").alias("rows")
        )
        sorted_df = observed_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        try:
            sorted_df.write.parquet(
                staging_path,
                partitionBy=list(self.partition_by),
                compression=COMPRESSION,
            )
            self._swap_in(storage, staging_path, f"{self.path}/{_REPLACED}/{write_id}")
        finally:
            # If the rollback also failed, keep the staging directory: readers need it to locate the backup.
            if not _find_orphans_for_write(storage, self.path, write_id):
                storage.remove(staging_path)
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read the full dataset, or return an empty DataFrame if it has not been written yet."""
        if not self.exists():
            return literal_frame(self.spark, [], self.schema)
        df = locate_partitions(Storage(self.spark), self.path).read(
            self.spark, self.schema
        )
        return df.select(*StructType.fromDDL(self.schema).names)

    def read_folders(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partition directories, relative to the dataset root, without listing other partitions."""
        storage = Storage(self.spark)
        orphans = _find_orphaned_partitions(storage, self.path)
        paths = (orphans.get(partition, partition) for partition in partitions)
        existing = [path for path in paths if storage.exists(f"{self.path}/{path}")]
        return Location(
            self.path, existing, _base_path_options(self.path) if existing else {}
        ).read(self.spark, self.schema)

    def _swap_in(self, storage: Storage, staging_path: str, backup_path: str) -> None:
        for partition, orphan_path in _find_orphaned_partitions(
            storage, self.path
        ).items():
            storage.move(f"{self.path}/{orphan_path}", f"{self.path}/{partition}")
        with ExitStack() as rollback:
            for partition in self._folders_in(storage, staging_path):
                current_path = f"{self.path}/{partition}"
                backup_moves = (
                    [(current_path, f"{backup_path}/{partition}")]
                    if storage.exists(current_path)
                    else []
                )
                for source, target in (
                    *backup_moves,
                    (f"{staging_path}/{partition}", current_path),
                ):
                    storage.move(source, target)
                    rollback.callback(storage.move, target, source)
            rollback.pop_all()

    def _folders_in(self, storage: Storage, root: str) -> list[str]:
        entries = storage.glob(
            "/".join([escape_glob(root), *(f"{name}=*" for name in self.partition_by)])
        )
        return [
            "/".join(entry.path.split("/")[-len(self.partition_by) :])
            for entry in entries
        ]


def _base_path_options(path: str) -> dict[str, str]:
    """Return reader options that enable partition discovery for directories anywhere under the dataset root."""
    return {
        **PARQUET_FILTER_OPTIONS,
        "basePath": path,
        "ignoreInvalidPartitionPaths": "true",
    }


def _find_orphaned_partitions(storage: Storage, path: str) -> dict[str, str]:
    """Map each partition that an interrupted write backed up but did not replace to its relative backup path."""
    write_ids = (entry.name for entry in storage.children(f"{path}/{_INCOMING}"))
    orphans = (
        (partition, write_id)
        for write_id in write_ids
        for partition in _find_orphans_for_write(storage, path, write_id)
    )
    return {
        partition: f"{_REPLACED}/{write_id}/{partition}"
        for partition, write_id in orphans
    }


def _find_orphans_for_write(
    storage: Storage, path: str, write_id: str, parent: str = ""
) -> list[str]:
    def list_partitions(root: str) -> set[str]:
        return {
            f"{parent}{entry.name}"
            for entry in storage.children(f"{root}/{parent}")
            if entry.is_partition
        }

    orphans = []
    for partition in list_partitions(
        f"{path}/{_REPLACED}/{write_id}"
    ) & list_partitions(f"{path}/{_INCOMING}/{write_id}"):
        nested_orphans = _find_orphans_for_write(
            storage, path, write_id, f"{partition}/"
        )
        orphans += (
            nested_orphans
            if nested_orphans or storage.exists(f"{path}/{partition}")
            else [partition]
        )
    return orphans
