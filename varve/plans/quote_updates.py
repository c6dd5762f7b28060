"""Incrementally update a quote lake from successive deliveries."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.concurrency import run_concurrently
from varve.functions.numbers import MONEY_SUM_TYPE
from varve.functions.times import folder_label, timestamp_ntz_literal
from varve.lake.lake import Lake
from varve.lake.runs import Run
from varve.operators.frames import literal_frame, union_all
from varve.plans.quote_gates import apply_delivery
from varve.quotes.candles import DAILY
from varve.quotes.datasets import bronze_dataset, gold_dataset, silver_dataset
from varve.quotes.raw import Delivery
from varve.quotes.years import extract_file_year
from varve.scratch import workspace

_HISTORY_SCHEMA = """loaded_at timestamp_ntz, year int, verdict string, reason string, gold_built boolean, bronze_rows bigint,
    silver_rows bigint, silver_loaded_at timestamp_ntz, gold_candles bigint, gold_volume decimal(28,2)"""


def apply_deliveries(lake: Lake, deliveries: Delivery) -> DataFrame:
    """Apply deliveries in load time order, each in its own run with quality gates. Files without a year are ignored.

    Returns one row per run and year with its `verdict`, failure `reason`, and layer statistics after the run.
    """
    history = []
    partition_label = folder_label(F.col("loaded_at"))
    files, lines = (
        df.filter(extract_file_year("source_file").isNotNull()).withColumn(
            "folder", partition_label
        )
        for df in (deliveries.files, deliveries.lines)
    )
    with workspace(lake.spark) as materialize:
        # Partition by load so that each run scans only its own lines.
        lines = materialize(lines, partition_by="folder")
        loads = (
            union_all(df.select("loaded_at", "folder") for df in (files, lines))
            .distinct()
            .collect()
        )
        for loaded_at, partition in sorted(loads):
            load_filter = (F.col("folder") == partition) & (
                F.col("loaded_at") == timestamp_ntz_literal(loaded_at)
            )
            delivery = Delivery(
                *(df.filter(load_filter).drop("folder") for df in (files, lines))
            )
            results_df = apply_delivery(lake, delivery, Run.start()).select(
                "year", "verdict", "reason", "gold_built"
            )
            year_results = results_df.collect()
            layer_stats = _collect_layer_stats(
                lake, [result.year for result in year_results]
            )
            history += [
                (loaded_at, *result, *layer_stats[result.year])
                for result in year_results
            ]
    return literal_frame(lake.spark, history, _HISTORY_SCHEMA)


def _collect_layer_stats(lake: Lake, years: Collection[int]) -> dict[int, tuple]:
    """Return layer statistics keyed by year.

    Each tuple holds the year's Bronze row count across all snapshots, its Silver row count and load time,
    and the Gold candle count and volume across all years.
    """
    lines_by_year, quotes_by_year = (
        dataset(lake).read().filter(F.col("year").isin(*years)).groupBy("year")
        for dataset in (bronze_dataset, silver_dataset)
    )
    volume = F.coalesce(
        F.sum(F.when(F.col("timeframe") == DAILY, F.col("volume_total"))), F.lit(0)
    ).cast(MONEY_SUM_TYPE)
    bronze_counts, silver_stats, gold_stats = run_concurrently(
        lake.spark,
        lambda: dict(lines_by_year.count().collect()),
        lambda: dict(
            quotes_by_year.agg(
                F.struct(F.count("*"), F.max("_bronze_ingested_at"))
            ).collect()
        ),
        lambda: gold_dataset(lake).read().agg(F.count("*"), volume).first(),
    )
    return {
        year: (
            bronze_counts.get(year, 0),
            *silver_stats.get(year, (0, None)),
            *gold_stats,
        )
        for year in years
    }
