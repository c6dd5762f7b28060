"""Batch jobs that run on the input tables in `data_dir`.

Each job writes to `lake` (by default, a new lake in the session's scratch directory) and reads its result back.
The run timestamp is stored with the rows but dropped from results, so that results are comparable across runs.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.flights import inputs, tables
from varve.flights.bronze import (
    AIRPORT_FILE,
    FOREIGN_CARRIER_FILE,
    NATIONAL_CARRIER_FILE,
    Landing,
)
from varve.flights.gold import (
    build_fact,
    deduplicate_and_partition_legs,
    get_registered_airports,
    with_ratings,
)
from varve.flights.registries import Registries, deduplicate_airports, parse_airports
from varve.governance.documentation import audit_tables
from varve.lake.export import export_json
from varve.lake.lake import Lake
from varve.lake.runs import Run
from varve.lake.sql import DEFAULT_ROW_CAP, run_query
from varve.operators.frames import union_labelled
from varve.plans import flight_updates, flights, quote_updates, quotes
from varve.plans.quote_gates import run_with_gates
from varve.quotes.bronze import latest_snapshot
from varve.quotes.candles import CANDLE_KEY, CANDLE_VALUES, gold_candles
from varve.quotes.datasets import (
    bronze_dataset,
    gold_dataset,
    register_gold,
    silver_dataset,
)
from varve.quotes.explorer import CandleWindow, look_up_candles
from varve.quotes.inputs import current_quotes, read_raw_lines
from varve.quotes.raw import Delivery
from varve.quotes.silver import QUOTE_COLUMNS
from varve.sources.tables import read_table

WATCHLIST = (
    ("ZEFA3", CandleWindow(year=2025)),
    ("ZEFA3", CandleWindow("1M", start=date(2021, 3, 1), end=date(2024, 6, 1))),
    ("ZEFA4", CandleWindow(limit=100)),
    ("NADA3", CandleWindow()),
)

LARGEST_CANDLES_SQL = """
    SELECT ticker, time, close, volume_total
    FROM gold.candles
    WHERE timeframe = :timeframe
    ORDER BY volume_total DESC, ticker, time
"""


def _read_flight_silver(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Registries]:
    return inputs.load_silver(spark, data_dir), Registries.from_tables(spark, data_dir)


# Quotes


def quotes_gated_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the full quote pipeline with quality gates and return the status of each year."""
    lake = lake or Lake.scratch(spark)
    return run_with_gates(
        lake, Delivery.from_tables(spark, data_dir), Run.start()
    ).drop("reason")


def quotes_lake_update(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply all deliveries to one lake in order and return per-year statuses and layer statistics after each run."""
    lake = lake or Lake.scratch(spark)
    return quote_updates.apply_deliveries(
        lake, Delivery.from_tables(spark, data_dir)
    ).drop("reason")


def quotes_manual_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load Bronze, Silver and Gold without quality gates and return a summary of each layer."""
    lake = lake or Lake.scratch(spark)
    return quotes.run_without_gates(
        lake, read_table(spark, data_dir, "quote_lines"), Run.start()
    )


def quotes_bronze_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest all delivered lines into Bronze, with one snapshot per year and load."""
    lake = lake or Lake.scratch(spark)
    quotes.load_bronze(lake, read_table(spark, data_dir, "quote_lines"), Run.start())
    return bronze_dataset(lake).read()


def quotes_silver_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each year's latest load to Silver as typed quotes, deduplicated by ticker, day and market."""
    lake = lake or Lake.scratch(spark)
    quotes.store_silver(
        lake, latest_snapshot(read_raw_lines(spark, data_dir)), Run.start()
    )
    return silver_dataset(lake).read().select(*QUOTE_COLUMNS)


def quotes_silver_reload(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay all loads into Silver in order, overwriting accepted years and leaving rejected years unchanged."""
    lake = lake or Lake.scratch(spark)
    quotes.replay_loads(lake, read_raw_lines(spark, data_dir), Run.start())
    return silver_dataset(lake).read().select(*QUOTE_COLUMNS)


def candles_gold_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build daily and monthly candles for every spot-market ticker from stored Silver."""
    lake = lake or Lake.scratch(spark)
    quotes_silver_load(spark, data_dir, lake)
    quotes.load_gold(lake, Run.start())
    return gold_dataset(lake).read().select(*CANDLE_KEY, "tipo_mercado", *CANDLE_VALUES)


# Serving candles


def candles_window(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    requests: Sequence[tuple[str, CandleWindow]] = WATCHLIST,
) -> DataFrame:
    """Look up Gold candles for each (ticker, window) request and label the results with `request_no`."""
    lake = lake or Lake.scratch(spark)
    quotes.store_gold(lake, current_quotes(spark, data_dir), Run.start())
    results = {
        request_no: look_up_candles(lake, *request)
        for request_no, request in enumerate(requests, 1)
    }
    combined_df = union_labelled(results, "request_no")
    return combined_df.select(
        "request_no", "time", "row_no", "ticker", "timeframe", *CANDLE_VALUES
    )


def lake_sql_query(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    sql: str = LARGEST_CANDLES_SQL,
    parameters: Mapping[str, object] | None = None,
    max_rows: int = DEFAULT_ROW_CAP,
) -> DataFrame:
    """Run a read-only query on `gold.candles`, limited to `max_rows`. Defaults to daily candles sorted by volume."""
    lake = lake or Lake.scratch(spark)
    quotes.store_gold(lake, current_quotes(spark, data_dir), Run.start())
    register_gold(lake)
    return run_query(spark, sql, parameters or {"timeframe": "1d"}, max_rows).rows


def candles_json_export(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export all candles losslessly as JSON Lines and return each stored line with the key parsed from it."""
    lake = lake or Lake.scratch(spark)
    candles = gold_candles(current_quotes(spark, data_dir)).select(
        *CANDLE_KEY, *CANDLE_VALUES
    )
    lines = export_json(candles, lake.path("exports", "candles", Run.start().id))
    key = F.from_json("json_line", candles.select(*CANDLE_KEY).schema)
    return lines.withColumn("key", key).select("key.*", "json_line")


# Flights


def flights_full_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the full flight pipeline from landed files, including the data contract, and return the wide table."""
    lake = lake or Lake.scratch(spark)
    landing = Landing.from_tables(spark, data_dir)
    codes = read_table(spark, data_dir, "operation_codes")
    return flights.run_all(lake, landing, Run.start(), codes).drop("_processado_em")


def flights_lake_update(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the landed months and registries into Bronze, rebuild downstream layers, and return the wide table."""
    lake = lake or Lake.scratch(spark)
    flights.store_bronze(lake, flights.BronzeTables.from_tables(spark, data_dir))
    return flight_updates.update_lake(
        lake, Landing.from_tables(spark, data_dir), Run.start()
    ).drop("_processado_em")


def file_manifest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """List every landed flight and registry file with its size and checksum, plus overall totals."""
    lake = lake or Lake.scratch(spark)
    return flights.load_manifest(lake, Landing.from_tables(spark, data_dir))


def flights_bronze_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the landed flight files into Bronze, keeping all fields as strings."""
    lake = lake or Lake.scratch(spark)
    return flights.load_bronze_flights(
        lake, read_table(spark, data_dir, "flight_csv_lines")
    )


def airports_bronze_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the Latin-1 airport registry into Bronze. Returns no rows if its file is missing or rejected."""
    lake = lake or Lake.scratch(spark)
    files = read_table(spark, data_dir, "registry_files")
    return flights.load_bronze_registry(
        lake, tables.BRONZE_AIRPORTS, AIRPORT_FILE, files
    )


def carriers_bronze_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the two carrier registries into separate Bronze tables and return their union."""
    lake = lake or Lake.scratch(spark)
    files = read_table(spark, data_dir, "registry_files")
    national = flights.load_bronze_registry(
        lake, tables.BRONZE_NATIONAL, NATIONAL_CARRIER_FILE, files
    )
    return national.unionByName(
        flights.load_bronze_registry(
            lake, tables.BRONZE_FOREIGN, FOREIGN_CARRIER_FILE, files
        )
    )


def flights_month_replace(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the landed files into Bronze flights, overwriting republished months and appending new ones."""
    lake = lake or Lake.scratch(spark)
    flights.store_bronze_flights(lake, inputs.read_bronze(spark, data_dir))
    return flight_updates.merge_landed_months(
        lake, read_table(spark, data_dir, "flight_csv_lines")
    )


def airport_registry_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the landed version into the airport registry and report the flight rows affected by each change."""
    lake = lake or Lake.scratch(spark)
    landed_df = AIRPORT_FILE.rows(
        AIRPORT_FILE.open(read_table(spark, data_dir, "registry_files"))
    )
    versions = (
        deduplicate_airports(parse_airports(df))
        for df in (read_table(spark, data_dir, "airports"), landed_df)
    )
    return flight_updates.merge_airports(
        lake, *versions, inputs.read_bronze(spark, data_dir)
    )


def flights_silver_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load Bronze flights into Silver row for row, with typed columns and derived dates, times of day and delays."""
    lake = lake or Lake.scratch(spark)
    bronze = inputs.read_bronze(spark, data_dir)
    return flights.load_silver_flights(lake, bronze, Run.start()).drop(
        "_transformado_em"
    )


def airports_silver_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the airport registry into Silver with a numeric altitude and clearer column names."""
    lake = lake or Lake.scratch(spark)
    bronze = read_table(spark, data_dir, "airports")
    return flights.load_silver_airports(lake, bronze, Run.start()).drop(
        "_transformado_em"
    )


def carriers_silver_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Union both carrier registries into one Silver table, tagging each row with its source registry."""
    lake = lake or Lake.scratch(spark)
    carrier_dfs = (
        read_table(spark, data_dir, name)
        for name in ("carriers_national", "carriers_foreign")
    )
    return flights.load_silver_carriers(lake, *carrier_dfs, Run.start()).drop(
        "_transformado_em"
    )


def flights_contract_check(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return pass and fail row counts for the nine data quality rules, and append them to the quality log."""
    lake = lake or Lake.scratch(spark)
    return flights.check_contract(
        lake, *_read_flight_silver(spark, data_dir), Run.start()
    )


def flights_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Copy every flight row that violates a data quality rule to quarantine, with all its failure reasons."""
    lake = lake or Lake.scratch(spark)
    silver, registries = _read_flight_silver(spark, data_dir)
    return flights.load_quarantine(lake, silver, registries, Run.start()).drop(
        "_quarentenado_em"
    )


def airport_dimension(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build a dimension of all airports referenced by flights, enriched from the registry."""
    lake = lake or Lake.scratch(spark)
    legs = inputs.read_bronze(spark, data_dir)
    airports = parse_airports(read_table(spark, data_dir, "airports"))
    return flights.load_airport_dimension(lake, legs, airports, Run.start()).drop(
        "_processado_em"
    )


def flights_fact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the fact table of deduplicated flight legs.

    Includes carrier names, decoded codes, calendar fields, plausible delays and punctuality.
    """
    lake = lake or Lake.scratch(spark)
    silver, registries = _read_flight_silver(spark, data_dir)
    return flights.load_fact(lake, silver, registries, Run.start()).drop(
        "_processado_em"
    )


def flights_wide(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Enrich each leg in the fact table with the name, city, state and country of both airports."""
    lake = lake or Lake.scratch(spark)
    silver, registries = _read_flight_silver(spark, data_dir)
    fact = build_fact(with_ratings(deduplicate_and_partition_legs(silver)), registries)
    airports = get_registered_airports(registries.airports)
    return flights.load_wide(lake, fact, airports, Run.start()).drop("_processado_em")


def flights_publish_documented(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the Silver and Gold tables with descriptions and tags, then audit their catalog metadata."""
    lake = lake or Lake.scratch(spark)
    flights.load_silver_and_gold(
        lake, flights.BronzeTables.from_tables(spark, data_dir), Run.start()
    )
    return audit_tables(
        spark,
        [
            (table.layer, table.name)
            for table in (*tables.SILVER_TABLES, *tables.GOLD_TABLES)
        ],
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build Silver and Gold, then reconcile row counts to check for dropped or duplicated rows."""
    lake = lake or Lake.scratch(spark)
    bronze = flights.BronzeTables.from_tables(spark, data_dir)
    flights.load_silver_and_gold(lake, bronze, Run.start())
    return flights.reconcile_layers(lake, bronze)
