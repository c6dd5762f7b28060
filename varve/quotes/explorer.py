"""Chart queries over the Gold layer: candle lookup, pagination and ticker search."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.functions.text import all_of, is_full_match
from varve.functions.times import date_literal
from varve.lake.lake import Lake
from varve.operators.compare import upsert
from varve.operators.ranking import top_per_group
from varve.quotes.candles import CANDLE_KEY, CANDLE_VALUES, DAILY, MONTHLY
from varve.quotes.datasets import gold_dataset

# Accepted lookup parameters. No job produces `5min` candles yet, so that timeframe returns no rows.
TICKER_PATTERN = "[A-Z0-9]{1,12}"
TIMEFRAMES = (DAILY, MONTHLY, "5min")
YEARS = range(1986, 2101)
MAX_CANDLES = 5000


@dataclass(frozen=True)
class CandleWindow:
    """A request for the first `limit` candles in a `year` or from `start` to `end`, or the last `before` a date."""

    timeframe: str = DAILY
    year: int | None = None
    start: date | None = None
    end: date | None = None
    before: date | None = None
    limit: int = MAX_CANDLES

    def __post_init__(self) -> None:
        selectors = (self.year, self.start or self.end, self.before)
        if sum(selector is not None for selector in selectors) > 1:
            raise InvalidRequestError(
                "Give only one of a year, a date range and a before-date."
            )
        if self.timeframe.lower() not in TIMEFRAMES:
            raise InvalidRequestError(
                f"The timeframe must be one of {', '.join(TIMEFRAMES)}."
            )
        if self.year is not None and self.year not in YEARS:
            raise InvalidRequestError(
                f"The year must be from {YEARS[0]} to {YEARS[-1]}."
            )
        if self.start and self.end and self.start > self.end:
            raise InvalidRequestError("The date range ends before it starts.")
        if not 1 <= self.limit <= MAX_CANDLES:
            raise InvalidRequestError(f"The limit must be from 1 to {MAX_CANDLES}.")

    def contains(self) -> Column:
        """Build the window's filter from plain column comparisons to allow Parquet predicate pushdown."""
        time = F.col("time")
        start, end = (
            (date(self.year, 1, 1), date(self.year, 12, 31))
            if self.year
            else (self.start, self.end)
        )
        bounds = ((start, operator.ge), (end, operator.le), (self.before, operator.lt))
        in_period = all_of(
            compare(time, date_literal(bound)) for bound, compare in bounds if bound
        )
        return (F.col("timeframe") == self.timeframe.lower()) & in_period


def candle_pages(candles: DataFrame, window: CandleWindow) -> DataFrame:
    """Return each ticker's candles in `window`, with values cast to double and `row_no` in chronological order."""
    sort_order = F.desc("time") if window.before else F.asc("time")
    page = top_per_group(
        candles.filter(window.contains()),
        ["ticker"],
        [sort_order],
        window.limit,
        "row_no",
    )
    if window.before:
        page = page.withColumn(
            "row_no",
            F.max("row_no").over(Window.partitionBy("ticker")) + 1 - F.col("row_no"),
        )
    return page.select(
        "ticker",
        "timeframe",
        "time",
        "row_no",
        *(F.col(name).cast("double") for name in CANDLE_VALUES),
    )


def look_up_candles(
    lake: Lake, ticker: str, window: CandleWindow = CandleWindow()
) -> DataFrame:
    """Read one ticker's candles, listing and scanning only its partition. An unknown ticker returns no rows."""
    if not re.fullmatch(TICKER_PATTERN, ticker):
        raise InvalidRequestError("A ticker is 1 to 12 capital letters or digits.")
    return candle_pages(gold_dataset(lake).read_folders([f"ticker={ticker}"]), window)


def merge_pages(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` candles into `existing`, replacing rows with matching keys. `action` records the outcome."""
    return upsert(existing.select(*CANDLE_KEY, *CANDLE_VALUES), incoming, CANDLE_KEY)


def summarise_tickers(daily: DataFrame) -> DataFrame:
    """Return each ticker's daily candle count, date range and whether it is valid for lookups (`published`)."""
    summary = daily.groupBy("ticker").agg(
        F.count("*").alias("daily_candles"),
        F.min("time").alias("first_day"),
        F.max("time").alias("last_day"),
    )
    return summary.withColumn(
        "published", is_full_match(F.col("ticker"), TICKER_PATTERN)
    )


def published_tickers(candles: DataFrame) -> DataFrame:
    """Return the tickers that have candles and are valid for lookups."""
    return summarise_tickers(candles).filter("published").select("ticker")


def search_tickers(tickers: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return the tickers containing each search term, identified by `search_no`.

    Terms are trimmed, upper-cased and matched literally, without wildcards.
    """
    normalized_terms = F.lit([term.strip().upper() for term in search_terms]).cast(
        "array<string>"
    )
    return (
        tickers.select("ticker", F.posexplode(normalized_terms).alias("index", "text"))
        .filter(F.col("ticker").contains(F.col("text")))
        .select((F.col("index") + 1).alias("search_no"), "ticker")
    )
