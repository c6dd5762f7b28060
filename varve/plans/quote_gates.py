"""Quote pipeline with quality gates: a year that fails a gate skips later stages while the other years continue.

Each stage is one Spark job over all years that have not failed. Only per-year results are collected to the driver.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from varve.lake.lake import Lake
from varve.lake.runs import Run
from varve.operators.frames import literal_frame, union_all
from varve.plans.quotes import TickerSelector, load_bronze, load_gold, load_silver
from varve.quotes.bronze import FAILURE_COUNT_COLUMNS, quality_counts
from varve.quotes.candles import parse_prefixes
from varve.quotes.datasets import read_latest_bronze, silver_dataset
from varve.quotes.raw import Delivery, find_raw_faults
from varve.quotes.years import broadcast_years, extract_file_year, year_range

log = logging.getLogger(__name__)

LOADED = "loaded"

_REPORT_SCHEMA = "year int, verdict string, reason string, bronze_rows bigint, silver_rows bigint, gold_built boolean"


@dataclass
class YearReport:
    year: int
    verdict: str = LOADED
    reason: str | None = None
    bronze_rows: int = 0
    silver_rows: int = 0

    def fail(self, verdict: str, reason: str) -> None:
        self.verdict, self.reason = verdict, reason
        log.warning("Year %d stops with %s: %s.", self.year, verdict, reason)


def run_with_gates(
    lake: Lake,
    delivery: Delivery,
    run: Run,
    first_year: int | None = None,
    last_year: int | None = None,
    selector: TickerSelector = None,
    build_gold: bool = True,
) -> DataFrame:
    """Run each year's latest files through the raw gate, Bronze, the Bronze gate and Silver, then build Gold.

    Gold is built only if every year in the range loads successfully; the range defaults to the delivered years.
    Returns one row per year with its `verdict`, failure `reason`, row counts per layer, and `gold_built`.
    """
    prefixes = parse_prefixes(selector)
    latest_loads = {load.year: load for load in get_latest_loads(delivery).collect()}
    years = year_range(first_year, last_year, known=latest_loads)
    return _load_years(lake, delivery, run, latest_loads, years, prefixes, build_gold)


def apply_delivery(lake: Lake, delivery: Delivery, run: Run) -> DataFrame:
    """Load only the delivered years. Unlike `run_with_gates`, gaps between them are skipped, not reported as missing.

    If a year fails, its stored quotes and all candles are left unchanged. A delivery with no years is a no-op.
    """
    latest_loads = {load.year: load for load in get_latest_loads(delivery).collect()}
    return _load_years(
        lake,
        delivery,
        run,
        latest_loads,
        sorted(latest_loads),
        prefixes=None,
        build_gold=bool(latest_loads),
    )


def _load_years(
    lake: Lake,
    delivery: Delivery,
    run: Run,
    latest_loads: Mapping[int, Row],
    years: Iterable[int],
    prefixes: TickerSelector,
    build_gold: bool,
) -> DataFrame:
    reports = {year: YearReport(year) for year in years}

    def get_active_years() -> list[int]:
        return [year for year, report in reports.items() if report.verdict == LOADED]

    for year in sorted(reports.keys() - latest_loads.keys()):
        reports[year].fail("missing", "no file was delivered")

    for year, reason in find_raw_failures(
        filter_delivery(delivery, [latest_loads[year] for year in get_active_years()])
    ).items():
        reports[year].fail("raw_failed", reason)

    load_bronze(
        lake,
        filter_delivery(
            delivery, [latest_loads[year] for year in get_active_years()]
        ).lines,
        run,
    )
    for year in get_active_years():
        reports[year].bronze_rows = latest_loads[year].lines

    for year, reason in find_bronze_failures(
        quality_counts(read_latest_bronze(lake, get_active_years()))
    ).items():
        reports[year].fail("bronze_failed", reason)

    for year, reason in load_silver(lake, run, get_active_years()).items():
        reports[year].fail("silver_failed", reason)
    silver_df = silver_dataset(lake).read_folders(
        [f"year={year}" for year in get_active_years()]
    )
    for year, count in silver_df.groupBy("year").count().collect():
        reports[year].silver_rows = count

    gold_built = build_gold and len(get_active_years()) == len(reports)
    if gold_built:
        load_gold(lake, run, prefixes)
    return literal_frame(
        lake.spark,
        [(*astuple(report), gold_built) for report in reports.values()],
        _REPORT_SCHEMA,
    )


def get_latest_loads(delivery: Delivery) -> DataFrame:
    """Return each year's latest `loaded_at` across the file listing and lines, with that load's count of `lines`."""
    weighted_dfs = (
        df.select("source_file", "loaded_at", F.lit(weight).alias("lines"))
        for df, weight in ((delivery.files, 0), (delivery.lines, 1))
    )
    return (
        union_all(weighted_dfs)
        .groupBy(extract_file_year("source_file").alias("year"), "loaded_at")
        .agg(F.sum("lines").alias("lines"))
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            F.max_by("lines", "loaded_at").alias("lines"),
        )
    )


def filter_delivery(delivery: Delivery, loads: list[Row]) -> Delivery:
    """Filter the delivery to the given `loads`. Expects one load per year."""
    keys = [(load.year, load.loaded_at) for load in loads]
    keys_df = broadcast_years(
        literal_frame(
            delivery.lines.sparkSession, keys, "year int, loaded_at timestamp_ntz"
        )
    )

    def filter_by_loads(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("year", extract_file_year("source_file"))
            .join(keys_df, ["year", "loaded_at"])
            .drop("year")
        )

    return Delivery(filter_by_loads(delivery.files), filter_by_loads(delivery.lines))


def find_raw_failures(delivery: Delivery) -> dict[int, str]:
    """Map each year that fails the raw gate to a description of its first fault."""
    faults_by_year = (
        find_raw_faults(delivery)
        .groupBy(extract_file_year("source_file").alias("year"))
        .agg(F.count("*"), F.min(F.struct("source_file", "line_no", "fault")))
    )
    return {
        year: f"{first_fault.fault} at {first_fault.source_file}:{first_fault.line_no}, the first of {count}"
        for year, count, first_fault in faults_by_year.collect()
    }


def find_bronze_failures(counts_by_year: DataFrame) -> dict[int, str]:
    """Map each year that fails the Bronze gate to its failure reasons, given the output of `quality_counts`."""
    failed_df = counts_by_year.filter(~F.col("passed"))
    return {
        counts.year: ", ".join(
            f"{counts[name]} {name}" for name in FAILURE_COUNT_COLUMNS if counts[name]
        )
        or "no trades"
        for counts in failed_df.collect()
    }
