"""Load quotes into Bronze, Silver and Gold.

Writes are idempotent: each overwrites whole partitions with rows that depend only on the input, so a run
interrupted at any point can be recovered by rerunning it.
"""

import itertools
import logging
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from varve.errors import EmptySelectionError, MissingInputError
from varve.functions.numbers import MONEY_SUM_TYPE
from varve.functions.text import decode_utf8_or_latin1
from varve.functions.times import timestamp_ntz_literal
from varve.lake.lake import Lake
from varve.lake.partitions import partitioned_write_parallelism
from varve.lake.runs import Run
from varve.operators.frames import union_all
from varve.quotes.bronze import to_bronze_lines
from varve.quotes.candles import gold_candles, parse_prefixes, filter_by_prefixes
from varve.quotes.datasets import (
    bronze_dataset,
    gold_dataset,
    read_colocated_loads,
    read_latest_bronze,
    silver_dataset,
)
from varve.quotes.silver import count_trades, deduplicate_quotes
from varve.scratch import workspace

log = logging.getLogger(__name__)

TickerSelector = str | Sequence[str] | None


def load_bronze(lake: Lake, lines: DataFrame, run: Run) -> None:
    """Ingest delivered lines. A new load time adds a snapshot; an existing one overwrites only its own snapshot."""
    bronze = bronze_dataset(lake)
    new_df = to_bronze_lines(lines).withColumns(
        {
            "content": decode_utf8_or_latin1(F.col("content")),
            "_dag_run_id": F.lit(run.id),
        }
    )
    rows_written = bronze.replace(
        new_df.unionByName(read_colocated_loads(lake, new_df))
        if bronze.exists()
        else new_df
    )
    log.info("Run %s wrote %d lines to Bronze.", run.id, rows_written)


def load_silver(
    lake: Lake, run: Run, years: Collection[int] | None = None
) -> dict[int, str]:
    """Overwrite Silver years from their latest Bronze snapshots and return rejection reasons by year."""
    return store_silver(lake, read_latest_bronze(lake, years), run)


def store_silver(lake: Lake, snapshot: DataFrame, run: Run) -> dict[int, str]:
    """Overwrite the Silver years in `snapshot`. Rejected years are left unchanged and returned with their reasons."""
    return _replace_years(
        lake,
        snapshot,
        "the newest load",
        count_trades(snapshot, ["year"]).collect(),
        run,
    )


def replay_loads(lake: Lake, bronze: DataFrame, run: Run) -> None:
    """Apply every load to Silver chronologically, so that each year reflects its latest valid load."""
    with workspace(lake.spark) as materialize:
        # Partition by load so that each step scans only its own lines.
        lines = materialize(bronze.dropna(subset="year"), partition_by="_ingested_date")
        counts = count_trades(lines, ["_ingested_at", "_ingested_date", "year"])
        # Collects only one row per Bronze snapshot.
        for (loaded_at, partition), year_counts in itertools.groupby(
            sorted(counts.collect()), key=lambda row: row[:2]
        ):
            load_filter = (F.col("_ingested_date") == partition) & (
                F.col("_ingested_at") == timestamp_ntz_literal(loaded_at)
            )
            _replace_years(
                lake,
                lines.filter(load_filter),
                f"the load at {loaded_at}",
                year_counts,
                run,
            )


def _replace_years(
    lake: Lake, load_df: DataFrame, load_name: str, year_counts: Iterable[Row], run: Run
) -> dict[int, str]:
    accepted_years, rejection_reasons = [], {}
    for counts in year_counts:
        if counts.malformed:
            rejection_reasons[counts.year] = (
                f"trades with a malformed date or amount: {counts.malformed}"
            )
        elif not counts.trades:
            rejection_reasons[counts.year] = "no trades"
        else:
            accepted_years.append(counts.year)
    for year, reason in sorted(rejection_reasons.items()):
        log.warning("Silver refuses year %d of %s (%s).", year, load_name, reason)
    quotes = deduplicate_quotes(load_df.filter(F.col("year").isin(accepted_years)))
    rows_written = silver_dataset(lake).replace(_with_audit_columns(quotes, run))
    log.info(
        "Run %s wrote %d quotes of %d years to Silver.",
        run.id,
        rows_written,
        len(accepted_years),
    )
    return rejection_reasons


def load_gold(lake: Lake, run: Run, selector: TickerSelector = None) -> None:
    """Rebuild candles from all stored Silver years, optionally filtered by ticker prefix."""
    silver = silver_dataset(lake)
    if not silver.exists():
        raise MissingInputError(f"There is no Silver dataset at {silver.path}.")
    store_gold(lake, silver.read(), run, selector)


def store_gold(
    lake: Lake, quotes: DataFrame, run: Run, selector: TickerSelector = None
) -> None:
    """Overwrite the full history of each selected ticker that has a candle, leaving all other tickers unchanged."""
    prefixes = parse_prefixes(selector)
    candles = gold_candles(
        filter_by_prefixes(quotes, prefixes), partitioned_write_parallelism(lake.spark)
    )
    rows_written = gold_dataset(lake).replace(_with_audit_columns(candles, run))
    if prefixes and not rows_written:
        raise EmptySelectionError(
            f"No ticker with a valid candle starts with: {', '.join(prefixes)}"
        )
    log.log(
        logging.INFO if rows_written else logging.WARNING,
        "Run %s wrote %d candles to Gold.",
        run.id,
        rows_written,
    )


def run_without_gates(
    lake: Lake, lines: DataFrame, run: Run, years: Collection[int] | None = None
) -> DataFrame:
    """Load the three layers in order and return their summary. Years rejected by Silver remain in Bronze only."""
    load_bronze(lake, lines, run)
    load_silver(lake, run, years)
    load_gold(lake, run)
    return layer_summary(lake)


def layer_summary(lake: Lake) -> DataFrame:
    """Return the row count, distinct ticker count and total volume for each stored layer and year."""
    silver = silver_dataset(lake).read().withColumn("layer", F.lit("silver"))
    candles = gold_dataset(lake).read()
    gold = candles.withColumns(
        {"layer": F.concat(F.lit("gold_"), "timeframe"), "year": F.year("time")}
    )
    silver_gold_stats = (
        union_all(
            df.select("layer", "year", "ticker", "volume_total")
            for df in (silver, gold)
        )
        .groupBy("layer", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("ticker").alias("tickers"),
            F.sum("volume_total").cast(MONEY_SUM_TYPE).alias("volume_total"),
        )
    )
    bronze_by_year = (
        bronze_dataset(lake).read().groupBy(F.lit("bronze").alias("layer"), "year")
    )
    return silver_gold_stats.unionByName(
        bronze_by_year.agg(F.count("*").alias("row_count")), allowMissingColumns=True
    )


def _with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    return df.withColumns({"_ingested_at": run.time, "_dag_run_id": F.lit(run.id)})
