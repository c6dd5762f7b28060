"""Entry points that run each streaming job until it has consumed the input tables in `data_dir`.

Each job stores its tables in `lake`, which defaults to a new lake in the session's scratch directory. Subsequent
calls with the same lake process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from varve.flights.registries import Registries
from varve.lake.lake import Lake
from varve.sources.tables import stream_table
from varve.streaming.flights import AirportDaysStream, ContractStream, FactStream
from varve.streaming.quotes import MonthlyCandleStream, QuoteStream


def stream_flights_fact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the flight fact table, dropping duplicates no matter how late they arrive."""
    bronze = stream_table(spark, data_dir, "flight_legs")
    registries = Registries.from_tables(spark, data_dir)
    job = FactStream(lake or Lake.scratch(spark), bronze, registries)
    job.catch_up()
    return job.fact.read()


def stream_contract_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the running pass/fail row counts per file and data quality rule."""
    bronze = stream_table(spark, data_dir, "flight_legs")
    registries = Registries.from_tables(spark, data_dir)
    job = ContractStream(lake or Lake.scratch(spark), bronze, registries)
    job.catch_up()
    return job.counts.read()


def stream_airport_days(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the daily departure, cancellation and delay metrics per airport."""
    job = AirportDaysStream(
        lake or Lake.scratch(spark), stream_table(spark, data_dir, "flight_legs")
    )
    job.catch_up()
    return job.days()


def stream_quotes_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert and return the typed quotes, keeping the most recently loaded record for each."""
    job = QuoteStream(
        lake or Lake.scratch(spark), stream_table(spark, data_dir, "quote_lines")
    )
    job.catch_up()
    return job.quotes()


def stream_monthly_candles(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the monthly candles, recomputing them when their quotes are corrected."""
    job = MonthlyCandleStream(
        lake or Lake.scratch(spark), stream_table(spark, data_dir, "quote_lines")
    )
    job.catch_up()
    return job.candles.read()
