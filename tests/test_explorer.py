from datetime import date

import pytest

from tests.builders import FIRST_LOAD_TIME, make_quote_lines, table, make_trade_record
from tests.comparison import to_sorted_rows
from varve.errors import InvalidRequestError
from varve.lake.lake import Lake
from varve.lake.runs import Run
from varve.plans.quotes import store_gold
from varve.quotes.bronze import to_bronze_lines
from varve.quotes.explorer import CandleWindow, look_up_candles, merge_pages
from varve.quotes.silver import deduplicate_quotes

DAYS = [date(2024, 12, 31), date(2025, 1, 2), date(2025, 1, 3)]


@pytest.fixture(scope="module")
def gold(spark) -> Lake:
    records = [
        make_trade_record(ticker, f"{day:%Y%m%d}")
        for ticker in ("VVVV3", "0123")
        for day in DAYS
    ]
    lake = Lake.scratch(spark)
    lines_df = table(
        spark, "quote_lines", make_quote_lines(2025, FIRST_LOAD_TIME, *records)
    )
    store_gold(lake, deduplicate_quotes(to_bronze_lines(lines_df)), Run.start())
    return lake


@pytest.mark.parametrize(
    ("window", "days"),
    [
        (CandleWindow(year=2025), DAYS[1:]),
        (CandleWindow(limit=2), DAYS[:2]),
        (CandleWindow(start=DAYS[1], end=DAYS[1]), DAYS[1:2]),
        (CandleWindow(before=date(2025, 1, 4), limit=2), DAYS[1:]),
        (CandleWindow(before=DAYS[1], limit=2), DAYS[:1]),
        (CandleWindow("1M", year=2025), [date(2025, 1, 1)]),
        (CandleWindow("5min"), []),
    ],
)
def test_lookup_returns_candles_in_window(gold, window, days):
    assert to_sorted_rows(
        look_up_candles(gold, "VVVV3", window), "row_no", "time"
    ) == list(enumerate(days, 1))


def test_lookup_reads_only_requested_ticker_partition(gold):
    candles_df = look_up_candles(gold, "0123")
    assert [path.split("/")[-2] for path in candles_df.inputFiles()] == ["ticker=0123"]
    assert set(to_sorted_rows(candles_df, "ticker", "close")) == {("0123", 15.0)}
    assert look_up_candles(gold, "NONE3").count() == 0


def test_overlapping_pages_merge_without_duplicates(gold):
    existing_df, fetched_df = (
        look_up_candles(gold, "VVVV3", page)
        for page in (CandleWindow(limit=2), CandleWindow(year=2025))
    )
    assert to_sorted_rows(
        merge_pages(existing_df, fetched_df), "time", "action"
    ) == list(zip(DAYS, ["kept", "unchanged", "inserted"]))


@pytest.mark.parametrize("ticker", ["../etc", "vvvv3", "", "A" * 13, "VVVV3\n", "V*"])
def test_malformed_tickers_are_rejected(gold, ticker):
    with pytest.raises(InvalidRequestError):
        look_up_candles(gold, ticker)


@pytest.mark.parametrize(
    "arguments",
    [
        {"timeframe": "1h"},
        {"start": DAYS[1], "end": DAYS[0]},
        {"year": 2025, "end": DAYS[0]},
        {"year": 2025, "before": DAYS[0]},
        {"start": DAYS[0], "before": DAYS[1]},
        {"year": 1985},
        {"year": 2101},
        {"limit": 0},
        {"limit": 5001},
    ],
)
def test_invalid_windows_are_rejected(arguments):
    with pytest.raises(InvalidRequestError):
        CandleWindow(**arguments)
