"""Schemas, storage locations and readers for the Bronze, Silver and Gold quote datasets."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.lake.catalog import TableSpec
from varve.lake.lake import Lake
from varve.lake.partitions import NULL_PARTITION, PartitionedDataset, locate_partitions
from varve.operators.frames import literal_frame
from varve.quotes.bronze import latest_snapshot
from varve.quotes.silver import BRONZE_FILE_COLUMN
from varve.quotes.years import require_years
from varve.sources.storage import escape_glob

QUOTE_SCHEMA = """year int, ticker string, data_pregao date, tipo_mercado string, preco_abertura decimal(18,2),
    preco_maximo decimal(18,2), preco_minimo decimal(18,2), preco_fechamento decimal(18,2),
    volume_total decimal(18,2), entity_id string, _bronze_ingested_at timestamp_ntz, _raw_source_file string"""

_BRONZE_SCHEMA = """_source_file string, _ingested_at timestamp_ntz, line_no bigint, content string, year int,
    _ingested_date string, _dag_run_id string"""
_SILVER_SCHEMA = f"{QUOTE_SCHEMA}, {BRONZE_FILE_COLUMN} string, _ingested_at timestamp_ntz, _dag_run_id string"
_GOLD_SCHEMA = """ticker string, timeframe string, time date, tipo_mercado string, open decimal(18,2),
    high decimal(18,2), low decimal(18,2), close decimal(18,2), volume_total decimal(28,2),
    _ingested_at timestamp_ntz, _dag_run_id string"""


def bronze_dataset(lake: Lake) -> PartitionedDataset:
    return PartitionedDataset(
        lake.spark,
        lake.path("bronze", "cotacoes"),
        _BRONZE_SCHEMA,
        ("year", "_ingested_date"),
    )


def silver_dataset(lake: Lake) -> PartitionedDataset:
    return PartitionedDataset(
        lake.spark, lake.path("silver", "cotacoes"), _SILVER_SCHEMA, ("year",)
    )


def gold_dataset(lake: Lake) -> PartitionedDataset:
    path = lake.path("gold", "candles")
    return PartitionedDataset(
        lake.spark, path, _GOLD_SCHEMA, ("ticker",), sort_by=("timeframe", "time")
    )


def latest_bronze_partitions(lake: Lake) -> dict[int, str]:
    """Map each year to the partition directory of its latest snapshot."""
    dataset = bronze_dataset(lake)
    year_dirs = [
        entry.name for entry in lake.storage.glob(f"{escape_glob(dataset.path)}/year=*")
    ]
    # Snapshot paths sort chronologically and after their parent year directory, so the last one is the latest.
    matches = (
        (re.match(r"year=(\d+)", path), path)
        for path in sorted([*year_dirs, *dataset.folders()])
    )
    return {int(year_match[1]): path for year_match, path in matches if year_match}


def read_latest_bronze(lake: Lake, years: Collection[int] | None = None) -> DataFrame:
    """Read each year's latest snapshot, adding each row's Parquet file path. Older snapshots are not scanned.

    Years in the legacy layout, with files directly under the year directory rather than partitioned by load, are
    read in full. Raises `MissingInputError` if a requested year is not in Bronze.
    """
    dataset = bronze_dataset(lake)
    latest_partitions = latest_bronze_partitions(lake)
    require_years(years or (), latest_partitions, "Bronze")

    selected_dirs = [
        latest_partitions[year]
        for year in (latest_partitions if years is None else years)
    ]
    snapshot_dirs = [path for path in selected_dirs if "/" in path]
    legacy_dirs = [path for path in selected_dirs if "/" not in path]

    def read_partitions(paths: list[str]) -> DataFrame:
        return dataset.read_folders(paths).withColumn(
            BRONZE_FILE_COLUMN, F.col("_metadata.file_path")
        )

    # Partition values have only second precision, so the exact load time picks the latest load within a partition.
    latest = latest_snapshot(read_partitions(snapshot_dirs))
    return latest.unionByName(read_partitions(legacy_dirs)) if legacy_dirs else latest


def read_colocated_loads(lake: Lake, lines: DataFrame) -> DataFrame:
    """Read existing rows from other loads in the partitions that `lines` will be written to.

    Loads can share a partition because partition values have only second precision.
    """
    load_key = ["year", "_ingested_date", "_ingested_at"]
    # Safe to collect: one row per snapshot being written.
    loads = lines.select(*load_key).distinct().collect()

    def format_partition_path(*values: object) -> str:
        return "year={}/_ingested_date={}".format(
            *(NULL_PARTITION if value is None else value for value in values)
        )

    existing = bronze_dataset(lake).read_folders(
        {format_partition_path(year, date) for year, date, _ in loads}
    )
    incoming = literal_frame(lake.spark, loads, lines.select(*load_key).schema)
    return existing.join(
        incoming,
        [existing[name].eqNullSafe(incoming[name]) for name in load_key],
        "left_anti",
    )


def register_gold(lake: Lake) -> None:
    """Register the `gold.candles` table with its declared schema, even if the dataset is empty."""
    spec = TableSpec(
        "gold",
        "candles",
        "Daily (1d) and monthly (1m) price candles of spot-market tickers.",
    )
    dataset = gold_dataset(lake)
    location = locate_partitions(lake.storage, dataset.path)
    lake.register(
        spec, location, StructType.fromDDL(dataset.schema), dataset.partition_by
    )


def register_temp_views(lake: Lake) -> None:
    """Register the stored quotes as the temp views `bronze`, `silver` and `cotacoes` (an alias of `silver`)."""
    for name, get_dataset in (
        ("bronze", bronze_dataset),
        ("silver", silver_dataset),
        ("cotacoes", silver_dataset),
    ):
        get_dataset(lake).read().createOrReplaceTempView(name)
