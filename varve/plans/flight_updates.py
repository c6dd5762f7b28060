"""Incremental updates to an existing lake from newly landed flight and registry files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.concurrency import run_concurrently
from varve.flights.audits import count_rows_per_airport
from varve.flights.bronze import Landing, extract_file_month
from varve.flights.registries import upsert_airport_snapshot
from varve.flights.tables import BRONZE_FLIGHTS, MERGED_AIRPORTS
from varve.lake.lake import Lake
from varve.lake.runs import Run
from varve.plans.flights import (
    REGISTRY_FILES,
    BronzeTables,
    filter_valid_flight_files,
    load_bronze_registry,
    rebuild,
    store_bronze_flights,
)
from varve.scratch import checkpoint


def update_lake(lake: Lake, landing: Landing, run: Run) -> DataFrame:
    """Merge the landed files into Bronze, rebuild all layers from the stored Bronze, and return the wide table.

    Each table change is committed atomically as a new version, so the update is idempotent and safe to restart.
    """
    merge_landing(lake, landing)
    return rebuild(lake, BronzeTables.from_lake(lake), run)


def merge_landing(lake: Lake, landing: Landing) -> DataFrame:
    """Merge the landed months into Bronze, overwrite each registry that has a valid file, and return the flights."""
    flights, *_ = run_concurrently(
        lake.spark,
        lambda: merge_landed_months(lake, landing.lines),
        *(
            partial(load_bronze_registry, lake, *registry, landing.registries)
            for registry in REGISTRY_FILES
        ),
    )
    return flights


def merge_landed_months(lake: Lake, lines: DataFrame) -> DataFrame:
    """Overwrite the Bronze month partitions that have landed rows in one commit, and return the stored table.

    Other months' files are left in place. Rows from a file without a month go to a partition keyed by source file
    and ingestion time, so they overwrite nothing else and are not duplicated when merged again. If no rows
    landed, the stored version stays current.
    """
    table = lake.table(BRONZE_FLIGHTS)
    current_version = table.current()
    if current_version and current_version.rows_written and not current_version.parts:
        # One-time migration: partition an unpartitioned table by month.
        store_bronze_flights(lake, table.read())
    existing_parts = table.version().parts if current_version else {}

    ingestion_id = F.sha2(
        F.concat_ws("@", "_arquivo_origem", F.col("_ingerido_em").cast("string")), 256
    )
    partition_key = F.coalesce(
        extract_file_month(), F.concat(F.lit("none-"), ingestion_id)
    )
    draft = table.draft(
        filter_valid_flight_files(lines), "month_merge", split_by=partition_key
    )
    if current_version and not draft.rows_written:
        return table.read()
    unchanged_parts = {
        part: folders
        for part, folders in existing_parts.items()
        if part not in draft.parts
    }
    return lake.commit(BRONZE_FLIGHTS, draft.keeping(unchanged_parts))


def merge_airports(
    lake: Lake, existing: DataFrame, snapshot: DataFrame, flights: DataFrame
) -> DataFrame:
    """Upsert `snapshot` into `existing`, publish the result, and return each airport's action and flight row count.

    Both inputs must have one row per ICAO code. The published table can be passed as `existing` for the next snapshot.
    """
    merged = checkpoint(upsert_airport_snapshot(existing, snapshot))
    lake.publish(
        MERGED_AIRPORTS,
        merged.select(
            *snapshot.columns, (F.col("action") == "retired").alias("retired")
        ),
    )
    changes = merged.select("icao", "action", *snapshot.drop("icao").columns)
    return changes.join(count_rows_per_airport(flights), "icao", "left").fillna(
        {"flight_rows": 0}
    )
