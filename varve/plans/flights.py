"""Load flights and their registries into Bronze, Silver and Gold.

Each step publishes a new version of one table and returns the stored data. A version becomes visible only once it is
complete, so an interrupted run leaves no partially written table and can be recovered by rerunning it.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.concurrency import run_concurrently
from varve.errors import DataQualityError
from varve.flights import tables
from varve.flights.bronze import (
    AIRPORT_FILE,
    FLIGHT_LAYOUT,
    FOREIGN_CARRIER_FILE,
    NATIONAL_CARRIER_FILE,
    Landing,
    RegistryFileSpec,
    bronze_rows,
    extract_file_month,
)
from varve.flights.contract import build_quarantine, count_rule_results
from varve.flights.gold import (
    build_airport_dimension,
    build_fact,
    build_wide,
    deduplicate_and_partition_legs,
    with_ratings,
)
from varve.flights.registries import (
    REGISTRY_TABLES,
    Registries,
    build_default_operation_codes,
    parse_airports,
    union_carriers,
)
from varve.flights.silver import parse_flights
from varve.governance.lineage import build_lineage_events
from varve.governance.quality_log import build_progress_event
from varve.lake.catalog import TableSpec
from varve.lake.lake import Lake
from varve.lake.runs import Run
from varve.operators.compare import reconcile_counts
from varve.operators.frames import literal_frame
from varve.sources.csv_lines import CsvFiles
from varve.sources.tables import read_table

log = logging.getLogger(__name__)

# Bronze registry tables and their source files.
REGISTRY_FILES = (
    (tables.BRONZE_AIRPORTS, AIRPORT_FILE),
    (tables.BRONZE_NATIONAL, NATIONAL_CARRIER_FILE),
    (tables.BRONZE_FOREIGN, FOREIGN_CARRIER_FILE),
)


@dataclass(frozen=True)
class BronzeTables:
    """The Bronze source tables for the Silver layer."""

    flights: DataFrame
    airports: DataFrame
    national: DataFrame
    foreign: DataFrame
    codes: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "BronzeTables":
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("flight_legs", *REGISTRY_TABLES)
            )
        )

    @classmethod
    def from_lake(cls, lake: Lake) -> "BronzeTables":
        return cls(*map(lake.read, tables.BRONZE_TABLES))


def run_all(
    lake: Lake, landing: Landing, run: Run, codes: DataFrame | None = None
) -> DataFrame:
    """Load landed files into all layers, check the data contract, record lineage, and return the wide table."""
    return rebuild(
        lake,
        load_bronze(
            lake,
            landing,
            build_default_operation_codes(lake.spark) if codes is None else codes,
        ),
        run,
    )


def rebuild(lake: Lake, bronze: BronzeTables, run: Run) -> DataFrame:
    """Run every step of `run_all` downstream of Bronze."""
    silver, registries = load_silver(lake, bronze, run)
    wide, *_ = run_concurrently(
        lake.spark,
        lambda: load_gold(lake, silver, registries, run),
        lambda: check_contract(lake, silver, registries, run),
        lambda: load_quarantine(lake, silver, registries, run),
    )
    _record_lineage(
        lake,
        (
            *tables.BRONZE_TABLES,
            *tables.SILVER_TABLES,
            tables.QUARANTINE,
            *tables.GOLD_TABLES,
        ),
        run,
    )
    return wide


def rebuild_silver(lake: Lake, run: Run) -> DataFrame:
    """Rebuild Silver, the rule counts and the quarantine from stored Bronze, and return the Silver flights."""
    silver, registries = load_silver(lake, BronzeTables.from_lake(lake), run)
    run_concurrently(
        lake.spark,
        lambda: check_contract(lake, silver, registries, run),
        lambda: load_quarantine(lake, silver, registries, run),
    )
    _record_lineage(lake, (*tables.SILVER_TABLES, tables.QUARANTINE), run)
    return silver


def rebuild_gold(lake: Lake, run: Run) -> DataFrame:
    """Rebuild Gold from stored Silver and return the wide table."""
    registries = Registries(
        *map(
            lake.read,
            (tables.SILVER_AIRPORTS, tables.SILVER_CARRIERS, tables.SILVER_CODES),
        )
    )
    wide = load_gold(lake, lake.read(tables.SILVER_FLIGHTS), registries, run)
    _record_lineage(lake, tables.GOLD_TABLES, run)
    return wide


def _record_lineage(lake: Lake, output_tables: Iterable[TableSpec], run: Run) -> None:
    lake.append_log(
        "lineage_events",
        build_lineage_events(lake.spark, tables.DOMAIN, output_tables, run),
    )


def load_silver_and_gold(lake: Lake, bronze: BronzeTables, run: Run) -> DataFrame:
    """Rebuild Silver and Gold from existing Bronze, skipping the data contract, and return the wide table."""
    silver, registries = load_silver(lake, bronze, run)
    return load_gold(lake, silver, registries, run)


# Bronze


def load_bronze(lake: Lake, landing: Landing, codes: DataFrame) -> BronzeTables:
    flights = _prepare_replacement_flights(lake, landing.lines)
    bronze_dfs = run_concurrently(
        lake.spark,
        lambda: store_bronze_flights(lake, flights),
        *(
            partial(_resolve_latest_registry, lake, *registry, landing.registries)
            for registry in REGISTRY_FILES
        ),
        lambda: lake.publish(tables.BRONZE_CODES, codes),
    )
    return BronzeTables(*bronze_dfs)


def store_bronze(lake: Lake, bronze: BronzeTables) -> None:
    """Publish externally loaded tables to the Bronze layer."""
    run_concurrently(
        lake.spark,
        lambda: store_bronze_flights(lake, bronze.flights),
        lambda: lake.publish(tables.BRONZE_AIRPORTS, bronze.airports),
        lambda: lake.publish(tables.BRONZE_NATIONAL, bronze.national),
        lambda: lake.publish(tables.BRONZE_FOREIGN, bronze.foreign),
        lambda: lake.publish(tables.BRONZE_CODES, bronze.codes),
    )


def filter_valid_flight_files(lines: DataFrame) -> DataFrame:
    """Return Bronze rows from flight files with a complete header, logging a warning for each rejected file."""
    files = CsvFiles(lines, FLIGHT_LAYOUT)
    rejected_files = (
        files.check().filter(~F.col("accepted")).select("file_name", "missing_columns")
    )
    for file_name, missing_columns in rejected_files.toLocalIterator():
        log.warning(
            "%s is not loaded: its header lacks %s.", file_name, missing_columns
        )
    return bronze_rows(files)


def load_bronze_flights(lake: Lake, lines: DataFrame) -> DataFrame:
    """Overwrite Bronze flights with the landed files. A delivery with no valid records never overwrites data."""
    return store_bronze_flights(lake, _prepare_replacement_flights(lake, lines))


def store_bronze_flights(lake: Lake, rows: DataFrame) -> DataFrame:
    """Publish the rows partitioned by file month, so that later merges rewrite only the affected months."""
    return lake.publish(
        tables.BRONZE_FLIGHTS,
        rows,
        split_by=F.coalesce(extract_file_month(), F.lit("none")),
    )


def _prepare_replacement_flights(lake: Lake, lines: DataFrame) -> DataFrame:
    valid_df = filter_valid_flight_files(lines)
    target_table = lake.table(tables.BRONZE_FLIGHTS)
    if (
        target_table.current()
        and valid_df.isEmpty()
        and not target_table.read().isEmpty()
    ):
        raise DataQualityError(
            "No landed flight file has a complete header and a record; the stored tables stay."
        )
    return valid_df


def load_bronze_registry(
    lake: Lake, table: TableSpec, file: RegistryFileSpec, registries: DataFrame
) -> DataFrame:
    """Publish and return one registry. If its file is missing or rejected, warn and return no rows without writing."""
    csv_files = file.open(registries)
    header_check = csv_files.check().select("accepted", "missing_columns").first()
    if not (header_check and header_check.accepted):
        reason = (
            f"its header lacks {header_check.missing_columns}"
            if header_check
            else "it has not landed"
        )
        log.warning("%s is not loaded: %s.", file.file_name, reason)
        return file.rows(csv_files).limit(0)
    return lake.publish(table, file.rows(csv_files))


def _resolve_latest_registry(
    lake: Lake, table: TableSpec, file: RegistryFileSpec, registries: DataFrame
) -> DataFrame:
    """Load the landed registry, falling back to the stored version or an empty table so that flights can still load."""
    landed_df = load_bronze_registry(lake, table, file, registries)
    return (
        lake.read(table)
        if lake.table(table).current()
        else lake.publish(table, landed_df)
    )


def load_manifest(lake: Lake, landing: Landing) -> DataFrame:
    """Publish the size and checksum of every landed file, and return them with the totals on each row."""
    manifest = lake.publish(tables.MANIFEST, landing.manifest())
    totals = manifest.agg(
        F.struct(
            F.count("*").alias("total_files"), F.sum("size_bytes").alias("total_bytes")
        )
    )
    return manifest.withColumn("totals", totals.scalar()).select(
        *manifest.columns, "totals.*"
    )


# Silver. Each table preserves its source rows and is published only if the row counts match.


def load_silver(
    lake: Lake, bronze: BronzeTables, run: Run
) -> tuple[DataFrame, Registries]:
    flights, *registries = run_concurrently(
        lake.spark,
        lambda: load_silver_flights(lake, bronze.flights, run),
        lambda: load_silver_airports(lake, bronze.airports, run),
        lambda: load_silver_carriers(lake, bronze.national, bronze.foreign, run),
        lambda: _publish_silver(
            lake, tables.SILVER_CODES, bronze.codes, [bronze.codes], run
        ),
    )
    return flights, Registries(*registries)


def load_silver_flights(lake: Lake, bronze: DataFrame, run: Run) -> DataFrame:
    return _publish_silver(
        lake, tables.SILVER_FLIGHTS, parse_flights(bronze), [bronze], run
    )


def load_silver_airports(lake: Lake, bronze: DataFrame, run: Run) -> DataFrame:
    return _publish_silver(
        lake, tables.SILVER_AIRPORTS, parse_airports(bronze), [bronze], run
    )


def load_silver_carriers(
    lake: Lake, national: DataFrame, foreign: DataFrame, run: Run
) -> DataFrame:
    return _publish_silver(
        lake,
        tables.SILVER_CARRIERS,
        union_carriers(national, foreign),
        [national, foreign],
        run,
    )


def _publish_silver(
    lake: Lake, table: TableSpec, rows: DataFrame, sources: list[DataFrame], run: Run
) -> DataFrame:
    expected_rows = sum(source.count() for source in sources)
    return lake.publish(
        table, rows.withColumn("_transformado_em", run.time), expected_rows
    )


# Data contract. Violations only log warnings: Gold reads all of Silver, including rows that fail a rule.


def check_contract(
    lake: Lake, silver: DataFrame, registries: Registries, run: Run
) -> DataFrame:
    """Count the rows that pass and fail each rule, and append the counts to the lake's quality log."""
    results_df = count_rule_results(silver, registries)
    rule_results = results_df.collect()
    for result in rule_results:
        if result.reprovadas:
            log.warning(
                "%d flight rows fail the rule %s.", result.reprovadas, result.regra
            )
    counts = literal_frame(lake.spark, rule_results, results_df.schema)
    lake.append_log(
        "quality_events",
        build_progress_event(counts, tables.SILVER_FLIGHTS.qualified_name, run),
    )
    return counts


def load_quarantine(
    lake: Lake, silver: DataFrame, registries: Registries, run: Run
) -> DataFrame:
    return lake.publish(
        tables.QUARANTINE,
        build_quarantine(silver, registries).withColumn("_quarentenado_em", run.time),
    )


# Gold


def load_gold(
    lake: Lake, silver: DataFrame, registries: Registries, run: Run
) -> DataFrame:
    fact, dimension = run_concurrently(
        lake.spark,
        lambda: load_fact(lake, silver, registries, run),
        lambda: load_airport_dimension(lake, silver, registries.airports, run),
    )
    return load_wide(lake, fact, dimension, run, expected_rows=fact.count())


def load_airport_dimension(
    lake: Lake, flights: DataFrame, airports: DataFrame, run: Run
) -> DataFrame:
    return lake.publish(
        tables.AIRPORT_DIMENSION,
        _with_processed_at(build_airport_dimension(flights, airports), run),
    )


def load_fact(
    lake: Lake, silver: DataFrame, registries: Registries, run: Run
) -> DataFrame:
    fact = build_fact(with_ratings(deduplicate_and_partition_legs(silver)), registries)
    return lake.publish(tables.FACT, _with_processed_at(fact, run))


def load_wide(
    lake: Lake,
    fact: DataFrame,
    airports: DataFrame,
    run: Run,
    expected_rows: int | None = None,
) -> DataFrame:
    wide = _with_processed_at(build_wide(fact, airports), run)
    return lake.publish(tables.WIDE, wide, expected_rows, split_by="mes_referencia")


def _with_processed_at(rows: DataFrame, run: Run) -> DataFrame:
    return rows.withColumn("_processado_em", run.time)


def reconcile_layers(lake: Lake, bronze: BronzeTables) -> DataFrame:
    """Reconcile the row counts of stored Silver and Gold flight tables with their sources, and log mismatches."""
    silver = lake.read(tables.SILVER_FLIGHTS)
    fact = lake.read(tables.FACT)
    table_sources = (
        (tables.SILVER_FLIGHTS, [bronze.flights]),
        (tables.SILVER_CARRIERS, [bronze.national, bronze.foreign]),
        (tables.SILVER_AIRPORTS, [bronze.airports]),
        (tables.SILVER_CODES, [bronze.codes]),
        (tables.FACT, [deduplicate_and_partition_legs(silver)]),
        (tables.WIDE, [fact]),
    )
    reconciliation_df = reconcile_counts(
        {table.name: (sources, lake.read(table)) for table, sources in table_sources}
    )
    table_counts = reconciliation_df.collect()
    for name, expected, actual, difference in table_counts:
        if difference:
            log.error("%s has %d rows where %d are expected.", name, actual, expected)
    return literal_frame(lake.spark, table_counts, reconciliation_df.schema)
