"""Tests for incremental lake updates and audits of stored data."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests import builders
from tests.builders import (
    AIRPORT_HEADER,
    csv_record,
    make_flight_csv_lines,
    make_leg_row,
    make_quote_lines,
    make_registry_file_row,
    table,
    make_trade_record,
)
from tests.comparison import to_sorted_rows
from varve.errors import InvalidRequestError
from varve.flights import tables
from varve.flights.bronze import Landing
from varve.flights.registries import build_default_operation_codes
from varve.lake.runs import Run
from varve.plans import flight_updates, flights
from varve.plans.quote_updates import apply_deliveries
from varve.plans.quotes import load_bronze
from varve.quotes.gate_audits import audit_bronze, audit_raw
from varve.quotes.raw import Delivery

MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 1, day) for day in (5, 6, 7))
ZERO_OPEN_PRICE_TRADE = make_trade_record(prices=(0, 5, 1, 5))


def test_invalid_quote_delivery_preserves_last_valid_quotes_and_candles(spark, lake):
    def ingest_lines(lines: list[tuple]) -> list[tuple]:
        delivery = Delivery(
            table(spark, "quote_files", []), table(spark, "quote_lines", lines)
        )
        return to_sorted_rows(apply_deliveries(lake, delivery).drop("reason"))

    valid_lines = make_quote_lines(
        2020, MONDAY, make_trade_record("OLDD3", "20200102")
    ) + make_quote_lines(2024, MONDAY, make_trade_record("GONE3"))
    invalid_lines = make_quote_lines(2020, TUESDAY, "too short") + make_quote_lines(
        2024, TUESDAY, ZERO_OPEN_PRICE_TRADE
    )
    corrected_lines = make_quote_lines(
        2024,
        WEDNESDAY,
        make_trade_record(volume=500),
        make_trade_record(day="20240103", volume=500),
    )
    expected_last_row = (
        WEDNESDAY,
        2024,
        "loaded",
        True,
        4,
        2,
        WEDNESDAY,
        7,
        Decimal(12),
    )
    assert ingest_lines(valid_lines + invalid_lines + corrected_lines) == [
        (MONDAY, 2020, "loaded", True, 1, 1, MONDAY, 4, Decimal(2)),
        (MONDAY, 2024, "loaded", True, 1, 1, MONDAY, 4, Decimal(2)),
        (TUESDAY, 2020, "raw_failed", False, 1, 1, MONDAY, 4, Decimal(2)),
        (TUESDAY, 2024, "bronze_failed", False, 2, 1, MONDAY, 4, Decimal(2)),
        expected_last_row,
    ]
    assert ingest_lines(corrected_lines) == [expected_last_row]


def test_raw_audit_distinguishes_empty_from_missing_files_and_reports_all_findings(
    spark, tmp_path
):
    for year, content in {
        2021: "",
        2023: f"{make_trade_record()}\n\nshort\n",
        2024: make_trade_record(),
    }.items():
        (tmp_path / f"ano={year}").mkdir()
        (tmp_path / f"ano={year}/COTAHIST_A{year}.TXT").write_text(content)
    audit = audit_raw(spark, str(tmp_path), 2021, 2024)
    assert to_sorted_rows(audit.summary().drop("gate")) == [
        (2021, "failed", 0, 1, "empty_file"),
        (2022, "missing", 0, 0, ""),
        (2023, "failed", 3, 2, "bad_width | blank_line"),
        (2024, "passed", 1, 0, ""),
    ]
    assert to_sorted_rows(audit.findings, "year", "line_no") == [
        (2021, 0),
        (2023, 2),
        (2023, 3),
    ]
    assert not audit.passed and audit_raw(spark, str(tmp_path), 2024, 2024).passed
    with pytest.raises(InvalidRequestError):
        audit_raw(spark, str(tmp_path), 2024, 2021)


def test_bronze_audit_checks_only_latest_snapshots_and_is_read_only(
    spark, lake, tmp_path: Path
):
    lines = make_quote_lines(2022, MONDAY, "00".ljust(245)) + make_quote_lines(
        2023,
        MONDAY,
        ZERO_OPEN_PRICE_TRADE,
        ZERO_OPEN_PRICE_TRADE,
        make_trade_record(ticker=""),
    )
    lines += make_quote_lines(2024, MONDAY, ZERO_OPEN_PRICE_TRADE) + make_quote_lines(
        2024, TUESDAY, make_trade_record()
    )
    load_bronze(lake, table(spark, "quote_lines", lines), Run.start())
    paths_before = set(tmp_path.rglob("*"))
    audit = audit_bronze(lake, 2021, 2024)
    assert audit.problems() == [
        "bronze 2021 missing",
        "bronze 2022 failed (no_trades)",
        "bronze 2023 failed (1 invalid_keys, 2 invalid_prices)",
    ]
    assert to_sorted_rows(audit.summary(), "year", "records", "faults")[2:] == [
        (2023, 3, 3),
        (2024, 1, 0),
    ]
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.fixture
def landing(spark, lake) -> Landing:
    """Seed Bronze with January and February, then return a Landing that republishes February and renames an airport."""
    february_legs = [
        make_leg_row("2026-02-05 10:00:00", number=number, file="VRA_20262.csv")
        for number in "23"
    ]
    bronze_tables = flights.BronzeTables(
        table(spark, "flight_legs", [make_leg_row(), *february_legs]),
        table(spark, "airports", [builders.make_airport_row("SBAA", "Velho")]),
        table(spark, "carriers_national", [builders.make_carrier_row("AAA")]),
        table(spark, "carriers_foreign", []),
        build_default_operation_codes(spark),
    )
    flights.store_bronze(lake, bronze_tables)
    registry_files = [
        make_registry_file_row(
            "aerodromos.csv", AIRPORT_HEADER, "SBAA;;Novo", encoding="latin-1"
        ),
        make_registry_file_row("empresas_nacionais.csv", "ICAO;Razao", "AAA;Refused"),
    ]
    lines = make_flight_csv_lines("VRA_20262_1.csv", csv_record(february_legs[0]))
    return Landing(
        table(spark, "flight_csv_lines", lines),
        table(spark, "registry_files", registry_files),
    )


def test_flight_update_is_recoverable_and_idempotent(lake, landing, monkeypatch):
    def collect_legs(wide_df) -> list[tuple]:
        return to_sorted_rows(
            wide_df, "numero_voo", "nome_aeroporto_origem", "nome_companhia"
        )

    expected = [("1", "Novo", "Asa"), ("2", "Novo", "Asa")]
    assert (
        collect_legs(flight_updates.update_lake(lake, landing, Run.start())) == expected
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(flights, "build_wide", lambda *_: 1 / 0)
        flight_updates.update_lake(lake, landing, Run.start())
    assert collect_legs(lake.read(tables.WIDE)) == expected
    assert collect_legs(flights.rebuild_gold(lake, Run.start())) == expected


def test_rejected_flight_files_leave_bronze_unchanged_and_silver_rebuild_skips_gold(
    spark, lake, landing, caplog
):
    invalid_lines_df = table(
        spark,
        "flight_csv_lines",
        make_flight_csv_lines(
            "VRA_20262_1.csv", csv_record(make_leg_row()), header="Voo"
        ),
    )
    versions_before = lake.table(tables.BRONZE_FLIGHTS).numbers()
    assert (
        flight_updates.merge_landing(
            lake, replace(landing, lines=invalid_lines_df)
        ).count()
        == 3
    )
    assert (
        lake.table(tables.BRONZE_FLIGHTS).numbers() == versions_before
        and "VRA_20262_1.csv is not loaded" in caplog.text
    )
    assert (
        flights.rebuild_silver(lake, Run.start()).count()
        == lake.read(tables.QUARANTINE).count()
        == 3
    )
    assert not lake.table(tables.WIDE).numbers()
