"""Discover a lake's datasets from its directory layout and register them as `layer.name` SQL tables."""

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.errors import DestinationError, MissingInputError
from varve.lake.catalog import LAYERS, TableSpec, quoted
from varve.lake.lake import Lake
from varve.lake.partitions import locate_partitions
from varve.lake.versions import VersionedTable
from varve.operators.frames import literal_frame, union_all
from varve.sources.parquet import PARQUET_FILTER_OPTIONS, Location, dataset_schema

DEFAULT_DATASET_NAME = "data"

_SUMMARY_SCHEMA = "layer string, dataset string, qualified_name string, row_count bigint, column_count int"


@dataclass(frozen=True)
class Dataset:
    layer: str
    name: str
    path: str

    @property
    def table_name(self) -> str:
        """The sanitized SQL table name. The catalog allows only ASCII letters, digits and underscores."""
        return re.sub(r"\W", "_", self.name, flags=re.ASCII)


def discover_datasets(lake: Lake) -> list[Dataset]:
    """Return a dataset for each layer subdirectory containing Parquet, plus `data` for files outside of those."""
    if not lake.storage.exists(lake.root):
        raise MissingInputError(f"There is no lake at {lake.root}.")
    return [dataset for layer in LAYERS for dataset in _discover_layer(lake, layer)]


def register_datasets(lake: Lake) -> list[Dataset]:
    """Register every dataset as an external table. Calling it again picks up new datasets and files."""
    datasets = discover_datasets(lake)
    for dataset in datasets:
        table = VersionedTable(lake.spark, dataset.path)
        if table.current():
            lake.expose(table)
            continue
        location = _resolve_location(lake, dataset)
        lake.register(
            TableSpec(dataset.layer, dataset.table_name),
            location,
            dataset_schema(lake.spark, location),
        )
    return datasets


def describe_datasets(lake: Lake) -> DataFrame:
    """Register the datasets and return each one's row and column counts, queried through the catalog."""

    def describe_dataset(dataset: Dataset) -> DataFrame:
        df = lake.spark.sql(
            f"SELECT * FROM {quoted(dataset.layer, dataset.table_name)}"
        )
        return df.agg(
            F.lit(dataset.layer).alias("layer"),
            F.lit(dataset.name).alias("dataset"),
            F.lit(f"{dataset.layer}.{dataset.table_name}").alias("qualified_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return union_all(
        [
            literal_frame(lake.spark, [], _SUMMARY_SCHEMA),
            *map(describe_dataset, register_datasets(lake)),
        ]
    )


def _discover_layer(lake: Lake, layer: str) -> list[Dataset]:
    storage, path = lake.storage, lake.path(layer)
    folders = [
        entry
        for entry in storage.children(path)
        if entry.is_folder and not entry.is_partition
    ]
    datasets = [
        Dataset(layer, folder.name, folder.path)
        for folder in folders
        if _has_data(lake, folder.path)
    ]
    if storage.loose_parquet(path) or (not datasets and storage.first_parquet(path)):
        datasets.append(Dataset(layer, DEFAULT_DATASET_NAME, path))

    name_counts = Counter(dataset.table_name.lower() for dataset in datasets)
    conflicting_names = [
        dataset.name
        for dataset in datasets
        if name_counts[dataset.table_name.lower()] > 1
    ]
    if conflicting_names:
        raise DestinationError(
            f"Datasets in {layer} would share a name in SQL: {', '.join(conflicting_names)}"
        )
    return datasets


def _has_data(lake: Lake, path: str) -> bool:
    current_version = VersionedTable(lake.spark, path).current()
    return bool(
        current_version
        or locate_partitions(lake.storage, path).first_file(lake.storage)
    )


def _resolve_location(lake: Lake, dataset: Dataset) -> Location:
    """Return the location to read the dataset from.

    Spark ignores top-level files next to partition directories, so a mixed layout is read recursively, without
    partition columns.
    """
    storage = lake.storage
    if storage.loose_parquet(dataset.path) and any(
        entry.is_partition for entry in storage.children(dataset.path)
    ):
        return Location(
            dataset.path,
            options={**PARQUET_FILTER_OPTIONS, "recursiveFileLookup": "true"},
        )
    return locate_partitions(storage, dataset.path)
