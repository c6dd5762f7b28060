from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    make_quote_lines,
    table,
    make_trade_record,
)
from tests.comparison import assert_tables_equal, to_sorted_rows, run_sql
from varve.errors import EmptySelectionError, InvalidRequestError, MissingInputError
from varve.lake.runs import Run
from varve.plans import quote_gates, quotes
from varve.plans.queries import quotes_bronze_load
from varve.plans.quote_gates import run_with_gates
from varve.quotes.bronze import to_bronze_lines
from varve.quotes.candles import CANDLE_VALUES, parse_prefixes
from varve.quotes.datasets import (
    bronze_dataset,
    gold_dataset,
    read_latest_bronze,
    silver_dataset,
)
from varve.quotes.queries import quotes_missing_years
from varve.quotes.raw import Delivery, find_raw_faults
from varve.quotes.silver import deduplicate_quotes
from varve.quotes.years import year_range
from varve.sql_files import load_sql

RUN = Run("test-run", datetime(2026, 1, 1))


def make_delivery(spark, *files: list[tuple]) -> Delivery:
    lines = [line for file in files for line in file]
    return Delivery(
        table(spark, "quote_files", [file[0][:2] for file in files]),
        table(spark, "quote_lines", lines),
    )


def make_typed_quotes(spark, *records: str):
    return deduplicate_quotes(
        to_bronze_lines(
            table(
                spark, "quote_lines", make_quote_lines(2024, FIRST_LOAD_TIME, *records)
            )
        )
    )


def write_without_load_partitions(lake, files) -> None:
    lines_df = to_bronze_lines(make_delivery(lake.spark, *files).lines).drop(
        "year", "_ingested_date"
    )
    lines_df.write.parquet(f"{bronze_dataset(lake).path}/year=2024")


def list_parquet_files(dataset) -> list[Path]:
    return sorted(Path(dataset.path.removeprefix("file:")).rglob("*.parquet"))


def test_bronze_load_keeps_all_lines_and_is_idempotent(spark, awkward_dir, lake):
    quotes_bronze_load(spark, awkward_dir, lake)
    bronze_df = quotes_bronze_load(spark, awkward_dir, lake)
    assert_tables_equal(
        bronze_df.drop("_dag_run_id"),
        run_sql(load_sql("stamped_quote_lines"), awkward_dir),
    )
    assert [
        run_id[:7]
        for (run_id,) in to_sorted_rows(bronze_df.select("_dag_run_id").distinct())
    ] == ["manual-"]


def test_new_load_appends_snapshot_and_only_latest_is_scanned(spark, lake):
    quotes.load_bronze(
        lake,
        make_delivery(
            spark, make_quote_lines(2024, FIRST_LOAD_TIME, "old", "gone")
        ).lines,
        RUN,
    )
    quotes.load_bronze(
        lake,
        make_delivery(spark, make_quote_lines(2024, SECOND_LOAD_TIME, "new")).lines,
        RUN,
    )
    assert bronze_dataset(lake).read().count() == 3
    latest_df = read_latest_bronze(lake)
    assert to_sorted_rows(latest_df, "content") == [("new",)]
    assert all(
        "year=2024/_ingested_date=2025-03-09_02-30-00" in path
        for path in latest_df.inputFiles()
    )


def test_same_second_loads_are_preserved_and_retry_overwrites_only_its_own_rows(
    spark, lake
):
    next_load_time = FIRST_LOAD_TIME + timedelta(milliseconds=5)
    for loaded_at, *records in (
        (FIRST_LOAD_TIME, "a", "b"),
        (next_load_time, "cut off"),
        (next_load_time, "c"),
    ):
        lines = [
            *make_quote_lines(2024, loaded_at, *records),
            ("no year.txt", loaded_at, 1, records[0]),
        ]
        quotes.load_bronze(lake, table(spark, "quote_lines", lines), RUN)
    stored_rows = to_sorted_rows(bronze_dataset(lake).read(), "year", "content")
    assert stored_rows == [
        (None, "a"),
        (None, "c"),
        (2024, "a"),
        (2024, "b"),
        (2024, "c"),
    ]
    assert to_sorted_rows(read_latest_bronze(lake), "content") == [("c",)]


def test_year_without_load_partitions_is_fully_read_and_keeps_latest_record(lake):
    files = (
        make_quote_lines(
            2024,
            FIRST_LOAD_TIME,
            make_trade_record(prices=(1, 9999, 1, 9999)),
            make_trade_record("ONLY3"),
            suffix="_Z_OLD",
        ),
        make_quote_lines(
            2024, SECOND_LOAD_TIME, make_trade_record(prices=(1, 9999, 1, 7000))
        ),
        make_quote_lines(
            2024,
            SECOND_LOAD_TIME,
            make_trade_record(prices=(1, 9999, 1, 5678), volume=123456),
            suffix="_Z",
        ),
    )
    write_without_load_partitions(lake, files)
    assert quotes.load_silver(lake, RUN) == {}

    first_load_quote, latest_quote = (
        silver_dataset(lake).read().orderBy("ticker").collect()
    )
    assert first_load_quote.ticker == "ONLY3"
    assert (latest_quote.preco_fechamento, latest_quote.volume_total) == (
        Decimal("56.78"),
        Decimal("1234.56"),
    )
    assert (latest_quote.entity_id, latest_quote["_dag_run_id"]) == (
        "TEST3|2024-01-02|010",
        RUN.id,
    )
    assert (latest_quote["_ingested_at"], latest_quote["_bronze_ingested_at"]) == (
        RUN.started_at,
        SECOND_LOAD_TIME,
    )
    assert "/bronze/cotacoes/year=2024/" in latest_quote["_bronze_source_file"]


def test_year_without_load_partitions_is_rejected_if_any_load_has_malformed_trade(lake):
    files = (
        make_quote_lines(2024, FIRST_LOAD_TIME, make_trade_record("BAD3", volume="?")),
        make_quote_lines(2024, SECOND_LOAD_TIME, make_trade_record()),
    )
    write_without_load_partitions(lake, files)
    assert list(quotes.load_silver(lake, RUN)) == [2024]
    assert silver_dataset(lake).read().count() == 0


def test_rejected_year_keeps_existing_rows_while_valid_years_are_overwritten(
    spark, lake, caplog
):
    first_load = [
        make_quote_lines(year, FIRST_LOAD_TIME, make_trade_record("OLD3"))
        for year in (2021, 2022, 2023, 2024)
    ]
    second_load = [
        make_quote_lines(2022, SECOND_LOAD_TIME, make_trade_record("NEW3")),
        make_quote_lines(
            2023,
            SECOND_LOAD_TIME,
            make_trade_record("NEW3"),
            make_trade_record(volume=""),
        ),
        make_quote_lines(2024, SECOND_LOAD_TIME, "99"),
    ]
    for files in (first_load, second_load):
        quotes.load_bronze(lake, make_delivery(spark, *files).lines, RUN)
        rejected_years = quotes.load_silver(lake, RUN)
    assert rejected_years == {
        2023: "trades with a malformed date or amount: 1",
        2024: "no trades",
    }
    assert "refuses year 2023" in caplog.text
    ticker_by_year = dict(to_sorted_rows(silver_dataset(lake).read(), "year", "ticker"))
    assert ticker_by_year == {2021: "OLD3", 2022: "NEW3", 2023: "OLD3", 2024: "OLD3"}


def test_candles_are_partitioned_by_ticker_sorted_and_compressed(spark, lake):
    records = [
        make_trade_record(
            "VVVV3", "20240205", prices=(3000, 3500, 2800, 3300), volume=30000
        ),
        make_trade_record(
            "VVVV3", "20240131", prices=(2000, 2500, 1800, 2200), volume=20000
        ),
        make_trade_record(
            "VVVV3", "20240102", prices=(1000, 1200, 900, 1100), volume=10000
        ),
        make_trade_record("VVVV3", "20240103", market="020"),
        make_trade_record("VVVV3", "20240104", prices=(1000, 800, 900, 1100)),
    ]
    quotes.store_gold(lake, make_typed_quotes(spark, *records), RUN)
    (file,) = list_parquet_files(gold_dataset(lake))
    parquet_file = pq.ParquetFile(file)
    assert (
        file.parent.name,
        parquet_file.metadata.row_group(0).column(0).compression,
    ) == ("ticker=VVVV3", "ZSTD")
    assert [
        tuple(row.values())
        for row in parquet_file.read(["timeframe", "time", *CANDLE_VALUES]).to_pylist()
    ] == [
        ("1d", date(2024, 1, 2), 10, 12, 9, 11, 100),
        ("1d", date(2024, 1, 31), 20, 25, 18, 22, 200),
        ("1d", date(2024, 2, 5), 30, 35, 28, 33, 300),
        ("1m", date(2024, 1, 1), 10, 25, 9, 22, 300),
        ("1m", date(2024, 2, 1), 30, 35, 28, 33, 300),
    ]


def test_refresh_overwrites_only_selected_tickers(spark, lake):
    quotes.store_gold(
        lake,
        make_typed_quotes(
            spark,
            make_trade_record("VVVV3"),
            make_trade_record("VVVV5"),
            make_trade_record("PPPP4"),
        ),
        RUN,
    )
    files_before = list_parquet_files(gold_dataset(lake))
    corrected_df = make_typed_quotes(
        spark,
        *(
            make_trade_record(ticker, "20240301")
            for ticker in ("VVVV3", "vvvv3", "PPPP4")
        ),
    )
    with pytest.raises(EmptySelectionError, match="UNKNOWN"):
        quotes.store_gold(lake, corrected_df, RUN, "UNKNOWN")
    assert list_parquet_files(gold_dataset(lake)) == files_before

    quotes.store_gold(lake, corrected_df, RUN, " VV ,, X")
    changed_files = set(files_before) ^ set(list_parquet_files(gold_dataset(lake)))
    assert {file.parent.name for file in changed_files} == {"ticker=VVVV3"}
    assert (
        to_sorted_rows(gold_dataset(lake).read_folders(["ticker=VVVV3"]), "time")
        == [(date(2024, 3, 1),)] * 2
    )


def test_gold_load_requires_silver(lake):
    with pytest.raises(MissingInputError):
        quotes.load_gold(lake, RUN)


def test_parses_ticker_prefixes():
    assert parse_prefixes(" AAAA3, BBBB4 ,,CC ") == ["AAAA3", "BBBB4", "CC"]
    assert parse_prefixes(" , , ") == parse_prefixes(None) == []
    with pytest.raises(InvalidRequestError):
        parse_prefixes(["AA", " "])


def test_open_ended_year_range_defaults_to_known_years():
    assert year_range(None, None) == range(0)
    assert year_range(None, 2024, known=[2021, 2030]) == range(2021, 2025)
    assert year_range(2031, None, known=[2021, 2030]) == range(2031, 2032)


def test_reports_missing_years_in_range(spark, awkward_dir):
    assert to_sorted_rows(quotes_missing_years(spark, awkward_dir, 2025, 2026)) == [
        ("bronze", 2026),
        ("raw", 2026),
    ]
    with pytest.raises(InvalidRequestError):
        quotes_missing_years(spark, awkward_dir, 2024, 2023)


def test_silver_load_error_lists_all_years_missing_from_bronze(spark, lake):
    quotes.load_bronze(
        lake,
        make_delivery(
            spark, make_quote_lines(2023, FIRST_LOAD_TIME, make_trade_record())
        ).lines,
        RUN,
    )
    with pytest.raises(MissingInputError, match="2022, 2024"):
        quotes.load_silver(lake, RUN, year_range(2022, 2024))


def test_raw_validation_reads_bytes_and_distinguishes_empty_from_missing_files(
    spark, tmp_path
):
    record = make_trade_record().encode()
    # Deliberately corrupted test files; there is no file for 2021.
    files = {
        2019: b"00".ljust(245) + b"\r\n" + record + b"\n" + b"99".ljust(245),
        2020: b"",
        2022: record
        + b"\n\n01\n"
        + b"\xff\xff".ljust(245)
        + b"\r\n"
        + record[:9]
        + b"\r"
        + record[10:],
    }
    for year, content in files.items():
        (tmp_path / f"ano={year}").mkdir()
        (tmp_path / f"ano={year}/COTAHIST_A{year}.TXT").write_bytes(content)
    faults_df = find_raw_faults(
        Delivery.from_folder(
            spark, str(tmp_path), year_range(2019, 2022), FIRST_LOAD_TIME
        )
    )
    assert to_sorted_rows(faults_df, "source_file", "line_no", "fault", "width") == [
        ("ano=2020/COTAHIST_A2020.TXT", 0, "empty_file", 0),
        ("ano=2022/COTAHIST_A2022.TXT", 2, "blank_line", 0),
        ("ano=2022/COTAHIST_A2022.TXT", 3, "bad_width", 2),
        ("ano=2022/COTAHIST_A2022.TXT", 4, "bad_type", 245),
    ]


def test_latin1_name_passes_validation_and_preserves_field_offsets(
    spark, lake, tmp_path
):
    record = (
        make_trade_record()[:27]
        + "AÇÚCAR".ljust(12)
        + make_trade_record()[39:244]
        + "ã"
    )
    (tmp_path / "ano=2024").mkdir()
    (tmp_path / "ano=2024/COTAHIST_A2024.TXT").write_bytes(
        f"{record}\r\n".encode("latin-1")
    )
    delivery = Delivery.from_folder(
        spark, str(tmp_path), year_range(2024, 2024), FIRST_LOAD_TIME
    )
    run_with_gates(lake, delivery, RUN, build_gold=False)
    assert to_sorted_rows(bronze_dataset(lake).read(), "content") == [(record,)]
    assert to_sorted_rows(
        silver_dataset(lake).read(), "preco_abertura", "volume_total"
    ) == [(10, 1)]


def test_quality_gate_failures_are_isolated_per_year_and_block_gold(spark, lake):
    files = (
        make_quote_lines(2021, FIRST_LOAD_TIME, make_trade_record(), "short"),
        make_quote_lines(
            2022,
            FIRST_LOAD_TIME,
            make_trade_record(""),
            make_trade_record(prices=(0, 0, 0, 0)),
            make_trade_record(prices=(5, 4, 6, 5)),
        ),
        make_quote_lines(2023, FIRST_LOAD_TIME, make_trade_record(volume="")),
        make_quote_lines(
            2024,
            FIRST_LOAD_TIME,
            make_trade_record(),
            make_trade_record(),
            make_trade_record(market="020", prices=(0, 0, 0, 0)),
        ),
        make_quote_lines(2025, FIRST_LOAD_TIME, make_trade_record()),
    )
    assert to_sorted_rows(
        run_with_gates(lake, make_delivery(spark, *files), RUN, 2020, 2024)
    ) == [
        (2020, "missing", "no file was delivered", 0, 0, False),
        (
            2021,
            "raw_failed",
            "bad_width at ano=2021/COTAHIST_A2021.TXT:2, the first of 1",
            0,
            0,
            False,
        ),
        (
            2022,
            "bronze_failed",
            "1 invalid_keys, 1 invalid_prices, 1 invalid_price_ranges",
            3,
            0,
            False,
        ),
        (
            2023,
            "silver_failed",
            "trades with a malformed date or amount: 1",
            1,
            0,
            False,
        ),
        (2024, "loaded", None, 3, 2, False),
    ]
    assert [
        entry.name for entry in lake.storage.children(bronze_dataset(lake).path)
    ] == [f"year={year}" for year in (2022, 2023, 2024)]
    assert not gold_dataset(lake).exists()


def test_rerun_completes_interrupted_run(spark, lake, monkeypatch):
    delivery = make_delivery(
        spark,
        make_quote_lines(
            2024,
            FIRST_LOAD_TIME,
            make_trade_record("AAAA3"),
            make_trade_record("BBBB3"),
        ),
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quote_gates, "load_gold", raise_interrupted)
        run_with_gates(lake, delivery, RUN)
    assert to_sorted_rows(
        run_with_gates(lake, delivery, RUN, build_gold=False), "verdict", "gold_built"
    ) == [("loaded", False)]
    assert to_sorted_rows(
        run_with_gates(lake, delivery, RUN, selector="A"), "verdict", "gold_built"
    ) == [("loaded", True)]
    counts = dict(to_sorted_rows(quotes.layer_summary(lake), "layer", "row_count"))
    assert counts == {"bronze": 2, "silver": 2, "gold_1d": 1, "gold_1m": 1}
    with pytest.raises(InvalidRequestError):
        run_with_gates(lake, delivery, RUN, 2025, 2024)
