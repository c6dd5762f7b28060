"""Build daily OHLCV candles from valid spot-market quotes and aggregate them into longer timeframes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.functions.text import all_of, any_of
from varve.operators.ranking import top_per_group
from varve.quotes.records import QUOTE_KEY, SPOT_MARKET
from varve.scratch import checkpoint

DAILY, MONTHLY = "1d", "1m"

# Date truncation unit for each timeframe longer than a day. `1m` is a month, and weeks start on Monday.
PERIODS = {"1w": "week", MONTHLY: "month", "1q": "quarter", "1y": "year"}

CANDLE_KEY = ("ticker", "timeframe", "time")
CANDLE_VALUES = ("open", "high", "low", "close", "volume_total")

_QUOTE_TO_CANDLE_COLUMNS = {
    "data_pregao": "time",
    "preco_abertura": "open",
    "preco_maximo": "high",
    "preco_minimo": "low",
    "preco_fechamento": "close",
}


def _candle_eligibility_rules() -> dict[str, Column]:
    """Return the ordered conditions a quote must meet to become a candle, keyed by rejection reason."""
    low = F.col("preco_minimo")
    high = F.col("preco_maximo")
    open_price = F.col("preco_abertura")
    close_price = F.col("preco_fechamento")
    return {
        "blank_ticker": F.col("ticker") != "",
        "other_market": F.col("tipo_mercado") == SPOT_MARKET,
        "not_positive": (open_price > 0) & (low > 0),
        "outside_range": open_price.between(low, high) & close_price.between(low, high),
    }


def daily_candles(quotes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Build one candle per ticker and day, resolving duplicates by the latest file year.

    The result is partitioned by ticker, so roll-ups, pagination and the Gold write need no further shuffle.
    Skew is not a concern: a ticker has one quote per day and file year regardless of its trading activity.
    """
    valid = quotes.filter(
        all_of(_candle_eligibility_rules().values())
    ).withColumnsRenamed(_QUOTE_TO_CANDLE_COLUMNS)
    candles = valid.select("ticker", "time", "year", *CANDLE_VALUES)
    by_ticker = (
        candles.repartition(num_partitions, "ticker")
        if num_partitions
        else candles.repartition("ticker")
    )
    return by_ticker.groupBy("ticker", "time").agg(
        *(F.max_by(name, "year").alias(name) for name in CANDLE_VALUES)
    )


def roll_up(daily: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """Aggregate daily candles into all `timeframes` in one pass.

    `time` is the period's first calendar day, even if that is not a trading day.
    """
    unknown = set(timeframes) - {DAILY, *PERIODS}
    if unknown:
        raise InvalidRequestError(f"Unknown timeframes: {', '.join(sorted(unknown))}")

    def build_period_key(timeframe: str) -> Column:
        start = (
            F.col("day") if timeframe == DAILY else F.trunc("day", PERIODS[timeframe])
        )
        return F.struct(F.lit(timeframe).alias("timeframe"), start.alias("time"))

    return (
        daily.withColumnRenamed("time", "day")
        .select("*", F.inline(F.array(*map(build_period_key, timeframes))))
        .groupBy(*CANDLE_KEY)
        .agg(
            F.min_by("open", "day").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "day").alias("close"),
            F.sum("volume_total").alias("volume_total"),
            F.count("*").cast("int").alias("trading_days"),
        )
    )


def gold_candles(quotes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Build the daily and monthly candles for the Gold layer."""
    candles = roll_up(daily_candles(quotes, num_partitions), [DAILY, MONTHLY])
    return candles.select(
        *CANDLE_KEY, F.lit(SPOT_MARKET).alias("tipo_mercado"), *CANDLE_VALUES
    )


def count_quote_outcomes(quotes: DataFrame) -> DataFrame:
    """Count quotes and sum their volume by file year and `outcome`: `candle` or the reason they were dropped."""
    first_failure = F.coalesce(
        *(F.when(~rule, reason) for reason, rule in _candle_eligibility_rules().items())
    )
    latest_valid_year = F.max(F.when(F.col("failure").isNull(), F.col("year"))).over(
        Window.partitionBy(*QUOTE_KEY)
    )
    outcome = F.coalesce(
        "failure",
        F.when(F.col("year") < latest_valid_year, "superseded"),
        F.lit("candle"),
    )
    return (
        quotes.withColumn("failure", first_failure)
        .withColumn("outcome", outcome)
        .groupBy("year", "outcome")
        .agg(F.count("*").alias("quotes"), F.sum("volume_total").alias("volume_total"))
    )


def parse_prefixes(selector: str | Sequence[str] | None) -> list[str]:
    """Parse ticker prefixes from a comma-separated string (blanks are skipped) or a list (blanks raise an error)."""
    if isinstance(selector, str):
        return [item.strip() for item in selector.split(",") if item.strip()]
    prefixes = [item.strip() for item in selector or ()]
    if not all(prefixes):
        raise InvalidRequestError(
            "A blank prefix would select every ticker; leave the selector out instead."
        )
    return prefixes


def filter_by_prefixes(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return rows whose ticker starts with any prefix (case-sensitive), or all rows if `prefixes` is empty."""
    return (
        df.filter(any_of(F.col("ticker").startswith(prefix) for prefix in prefixes))
        if prefixes
        else df
    )


def with_direction(candles: DataFrame) -> DataFrame:
    """Add a `direction` column: `up` if the close is at or above the open, otherwise `down`."""
    return candles.withColumn(
        "direction", F.when(F.col("close") >= F.col("open"), "up").otherwise("down")
    )


def top_tickers_by_volume(daily: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` tickers by volume for each month, with their share of the monthly total."""
    monthly = checkpoint(
        roll_up(daily, [MONTHLY]).select("time", "ticker", "volume_total")
    )
    top_k = top_per_group(
        monthly, ["time"], [F.desc("volume_total"), "ticker"], k, "posicao"
    )
    # Safe to broadcast: one row per calendar month, so at most 120,000 rows.
    totals = F.broadcast(
        monthly.groupBy("time").agg(
            F.sum("volume_total").cast("double").alias("month_volume")
        )
    )
    share = F.try_divide(F.col("volume_total").cast("double"), "month_volume")
    return top_k.join(totals, "time").select(
        "time", "ticker", "posicao", "volume_total", share.alias("volume_share")
    )
