"""Quote and candle queries that run directly against the input tables in `data_dir`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.quotes import audits, candles, explorer, history, indicators
from varve.quotes.bronze import latest_snapshot, quality_counts
from varve.quotes.inputs import current_quotes, read_raw_lines
from varve.quotes.raw import Delivery, find_raw_faults
from varve.quotes.years import extract_file_year, find_missing_years
from varve.sources.tables import read_table


def quotes_raw_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find structurally invalid lines and empty files across all loads."""
    return find_raw_faults(Delivery.from_tables(spark, data_dir))


def quotes_missing_years(
    spark: SparkSession,
    data_dir: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Find the years in a range that have no listed files (`raw`) or no delivered lines (`bronze`)."""
    files = read_table(spark, data_dir, "quote_files").withColumn(
        "year", extract_file_year("source_file")
    )
    return find_missing_years(
        {"raw": files, "bronze": read_raw_lines(spark, data_dir)}, first_year, last_year
    )


def quotes_bronze_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid keys, prices and price ranges in each year's latest load, and report whether it passes."""
    return quality_counts(latest_snapshot(read_raw_lines(spark, data_dir)))


def quotes_malformed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unparseable dates and amounts that make Silver reject a load, with their file and line."""
    return audits.find_malformed_fields(
        read_raw_lines(spark, data_dir).dropna(subset="year")
    )


def quotes_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes with conflicting amounts in each year's latest load, and the close that deduplication keeps."""
    return audits.find_conflicting_quotes(
        latest_snapshot(read_raw_lines(spark, data_dir))
    )


def quote_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each year's loads as numbered versions."""
    return history.load_history(read_raw_lines(spark, data_dir))


def quote_snapshot_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's current load with its first."""
    return history.compare_first_and_current(read_raw_lines(spark, data_dir))


def quote_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that each reload added, removed or corrected."""
    return history.reload_changes(read_raw_lines(spark, data_dir))


def candles_dropped_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver quotes that became candles and those that were dropped, by reason."""
    return candles.count_quote_outcomes(current_quotes(spark, data_dir))


def candles_rollup(
    spark: SparkSession, data_dir: str, timeframes: Sequence[str] = ("1w", "1q", "1y")
) -> DataFrame:
    """Aggregate daily candles into `timeframes`: weekly, quarterly and yearly by default."""
    return candles.roll_up(
        candles.daily_candles(current_quotes(spark, data_dir)), timeframes
    )


def candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's volume and direction (up or down)."""
    df = candles.with_direction(candles.gold_candles(current_quotes(spark, data_dir)))
    return df.select(*candles.CANDLE_KEY, "volume_total", "direction")


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages, volatility and drawdown over each ticker's full history."""
    return indicators.price_indicators(
        candles.daily_candles(current_quotes(spark, data_dir))
    )


def most_traded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tickers by volume for each month, with their share of the monthly total."""
    return candles.top_tickers_by_volume(
        candles.daily_candles(current_quotes(spark, data_dir))
    )


def candles_page_before(
    spark: SparkSession, data_dir: str, before: date = date(2025, 1, 3), limit: int = 60
) -> DataFrame:
    """Return each ticker's last `limit` daily candles strictly before the given date."""
    window = explorer.CandleWindow(before=before, limit=limit)
    daily = candles.daily_candles(current_quotes(spark, data_dir)).withColumn(
        "timeframe", F.lit(candles.DAILY)
    )
    return explorer.candle_pages(daily, window).drop("timeframe")


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers that have valid candles, flagging those available for lookups."""
    return explorer.summarise_tickers(
        candles.daily_candles(current_quotes(spark, data_dir))
    )


def ticker_search(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = (" ef ", "11", "%", " ")
) -> DataFrame:
    """Return the published tickers that contain each search term."""
    tickers = explorer.published_tickers(
        candles.daily_candles(current_quotes(spark, data_dir))
    )
    return explorer.search_tickers(tickers, texts)
