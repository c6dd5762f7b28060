"""Returns, moving averages, volatility and drawdown over each ticker's daily candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError


def price_indicators(
    daily: DataFrame,
    sma_lengths: Sequence[int] = (20, 200),
    volatility_length: int = 20,
) -> DataFrame:
    """Compute `daily_return`, simple moving averages (`mean_N`), `volatility_N` and `drawdown` per daily candle.

    Window lengths count candles, not calendar days, and a value is null until its window is full. Volatility is the
    sample standard deviation of returns; drawdown is the fractional decline from the running maximum close.
    Values are not rounded, adjusted or annualised, and there is no look-ahead.

    A ticker has at most one candle per day, so skew is not a concern, and all windows share one sort. Moving
    averages use the difference of two exact cumulative sums, so their cost is independent of window length.
    """
    if min(sma_lengths, default=1) < 1 or volatility_length < 2:
        raise InvalidRequestError(
            "A mean needs at least one candle, and volatility at least two returns."
        )
    ticker_window = Window.partitionBy("ticker").orderBy("time")
    cumulative_window = ticker_window.rowsBetween(Window.unboundedPreceding, 0)
    close = F.col("close").cast("double")
    stats = daily.select(
        "ticker",
        "time",
        "close",
        (close / F.lag(close).over(ticker_window) - 1).alias("daily_return"),
        (1 - close / F.max(close).over(cumulative_window)).alias("drawdown"),
        F.row_number().over(ticker_window).alias("candles"),
        F.sum("close").over(cumulative_window).alias("total"),
    )

    def compute_sma(length: int) -> Column:
        rolling_sum = F.col("total") - F.lag("total", length, 0).over(ticker_window)
        return F.when(
            F.col("candles") >= length, rolling_sum.cast("double") / length
        ).alias(f"mean_{length}")

    stddev = F.stddev_samp("daily_return").over(
        ticker_window.rowsBetween(1 - volatility_length, 0)
    )
    volatility = F.when(F.col("candles") > volatility_length, stddev).alias(
        f"volatility_{volatility_length}"
    )
    return stats.select(
        "ticker",
        "time",
        "close",
        "daily_return",
        *map(compute_sma, sma_lengths),
        volatility,
        "drawdown",
    )
