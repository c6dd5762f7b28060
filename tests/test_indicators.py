import statistics
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.comparison import to_sorted_rows
from varve.errors import InvalidRequestError
from varve.operators.frames import literal_frame
from varve.quotes.indicators import price_indicators


def candles(spark, **closes_by_ticker):
    """Build candles for each ticker at three-day intervals, spanning a year boundary."""
    rows = [
        (ticker, date(2023, 12, 27) + timedelta(3 * index), Decimal(close))
        for ticker, closes in closes_by_ticker.items()
        for index, close in enumerate(closes)
    ]
    return literal_frame(
        spark, rows[::-1], "ticker string, time date, close decimal(18,2)"
    )


def test_rolling_windows_are_row_based_and_null_until_full(spark):
    result = price_indicators(
        candles(spark, AAAA3=[10, 20, 15, 30], BBBB3=[99]), [3], volatility_length=2
    )
    assert result.columns[3:] == ["daily_return", "mean_3", "volatility_2", "drawdown"]
    assert [row[3:] for row in to_sorted_rows(result)] == [
        (None, None, None, 0),
        (1, None, None, 0),
        (-0.25, 15, pytest.approx(statistics.stdev([1, -0.25])), 0.25),
        (1, pytest.approx(65 / 3), pytest.approx(statistics.stdev([-0.25, 1])), 0),
        (None, None, None, 0),
    ]


def test_long_moving_average_starts_at_200th_candle(spark):
    moving_averages = to_sorted_rows(
        price_indicators(candles(spark, AAAA3=range(1, 202))),
        "time",
        "mean_20",
        "mean_200",
    )
    assert [row[1:] for row in moving_averages[-3:]] == [
        (189.5, None),
        (190.5, 100.5),
        (191.5, 101.5),
    ]


def test_volatility_length_of_one_is_rejected(spark):
    with pytest.raises(InvalidRequestError):
        price_indicators(candles(spark), volatility_length=1)
