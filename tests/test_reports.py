"""Test reports and audits on a small dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.builders import (
    FIRST_LOAD_TIME,
    make_airport_row,
    make_carrier_row,
    make_leg_row,
    make_quote_lines,
    table,
    make_trade_record,
    write_tables,
)
from tests.comparison import to_sorted_rows
from varve.flights import audits, inputs, queries, reports
from varve.flights.gold import build_rated_legs
from varve.flights.measures import VolumeThreshold
from varve.flights.silver import parse_flights
from varve.quotes.audits import find_conflicting_quotes, find_malformed_fields
from varve.quotes.bronze import to_bronze_lines
from varve.scratch import stage

TWO_FLIGHT_THRESHOLD = VolumeThreshold(2)

# Carrier, origin, destination, line type, hour, departure delay, arrival delay.
LEGS = [
    ("AAA", "SBAA", "SBBB", "N", 8, 30, 20),
    ("AAA", "SBAA", "SBBB", "N", 8, 0, 0),
    ("BBB", "SBBB", "SBAA", "N", 8, 20, 25),
    ("BBB", "SBBB", "SBAA", "N", 9, 10, 15),
    ("AAA", "SBAA", "KXYZ", "I", 9, 61, 51),
    ("AAA", "SBAA", "KXYZ", "I", 9, 15, 15),
    ("CCC", "SBCC", "SBAA", "N", 9, 100, 0),
    ("BBB", "KXYZ", "SBAA", "I", 9, None, None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    def make_row(
        day: int,
        carrier: str,
        origin: str,
        destination: str,
        line_type: str,
        hour: int,
        *delays,
    ) -> tuple:
        status = "CANCELADO" if delays[0] is None else "REALIZADO"
        return make_leg_row(
            f"2026-01-0{day} 0{hour}:00",
            delays,
            (origin, destination),
            200,
            carrier,
            "1",
            ("0", line_type),
            status,
        )

    return write_tables(
        tmp_path_factory.mktemp("reports"),
        flight_legs=[make_row(day, *values) for day, values in enumerate(LEGS, 1)],
        airports=[
            make_airport_row("SBAA", "Alfa"),
            make_airport_row("SBBB", "Beta"),
            make_airport_row("SBCC", "Gama"),
        ],
        carriers_national=[
            make_carrier_row("AAA", "Asa"),
            make_carrier_row("BBB", "Brisa"),
        ],
        carriers_foreign=[],
        operation_codes=[],
    )


@pytest.fixture(scope="module")
def wide(spark, data_dir):
    return stage(inputs.load_wide(spark, data_dir))


def test_worst_airports_excludes_low_volume_and_foreign_airports_and_breaks_ties_by_name(
    wide,
):
    columns = (
        "posicao",
        "nome_aeroporto_origem",
        "voos",
        "atraso_medio_min",
        "pct_atrasados",
    )
    assert to_sorted_rows(
        reports.worst_airports(wide, TWO_FLIGHT_THRESHOLD), *columns
    ) == [
        (1, "Alfa", 4, 26.5, 50),
        (2, "Beta", 2, 15, 50),
    ]
    assert to_sorted_rows(
        reports.worst_airports(wide, VolumeThreshold(2, one_in=8), k=1), *columns
    ) == [(1, "Gama", 1, 100, 100)]


def test_worst_routes_includes_only_domestic_routes_and_breaks_ties_by_label(wide):
    ranked = to_sorted_rows(
        reports.worst_routes(wide, TWO_FLIGHT_THRESHOLD),
        "posicao",
        "rota_icao",
        "atraso_medio_min",
    )
    assert ranked == [(1, "SBAA - SBBB", 15), (2, "SBBB - SBAA", 15)]


def test_hour_and_scope_reports_count_cancelled_legs_but_exclude_them_from_delay_metrics(
    wide,
):
    assert to_sorted_rows(reports.delay_by_hour(wide)) == [
        (8, 3, 16.67, 66.67),
        (9, 5, 46.5, 50),
    ]
    assert to_sorted_rows(reports.delay_by_scope(wide)) == [
        ("Domestico", 5, 32, 60, 1),
        ("Internacional", 3, 38, 50, 2),
    ]


def test_scorecard_ranks_high_volume_carriers_and_breaks_ties_by_name(wide):
    expected = [("Asa", 4, 0, 50, 26.5, 1), ("Brisa", 3, 33.33, 50, 15, 2)]
    assert (
        to_sorted_rows(reports.carrier_scorecard(wide, TWO_FLIGHT_THRESHOLD))
        == expected
    )


def test_scope_gap_requires_minimum_volume_in_both_scopes(wide):
    assert to_sorted_rows(reports.scope_gap_by_airport(wide, TWO_FLIGHT_THRESHOLD)) == [
        ("Alfa", "Vila", 2, 2, 15, 38, 23, 1)
    ]
    assert to_sorted_rows(reports.scope_gap_by_airport(wide, VolumeThreshold(3))) == []


def test_recovery_reports_exclude_legs_with_null_recovery(wide):
    expected = [("Asa", 4, 26.5, 21.5, 5, 1), ("Brisa", 2, 15, 20, -5, 2)]
    assert (
        to_sorted_rows(reports.recovery_by_carrier(wide, TWO_FLIGHT_THRESHOLD))
        == expected
    )
    assert (
        to_sorted_rows(reports.recovery_by_carrier(wide, VolumeThreshold(3)))
        == expected[:1]
    )
    routes = to_sorted_rows(
        reports.worst_recovery_routes(wide, TWO_FLIGHT_THRESHOLD),
        "posicao",
        "rota_icao",
        "recuperados_medio_min",
    )
    assert routes == [
        (1, "SBBB - SBAA", -5),
        (2, "SBAA - KXYZ", 5),
        (3, "SBAA - SBBB", 5),
    ]


def test_quarantine_reasons(spark, data_dir):
    assert to_sorted_rows(queries.quarantine_reasons(spark, data_dir)) == [
        (
            "aeroporto_destino_no_cadastro_anac",
            2,
            1,
            date(2026, 1, 5),
            date(2026, 1, 6),
        ),
        ("aeroporto_origem_no_cadastro_anac", 1, 1, date(2026, 1, 8), date(2026, 1, 8)),
        ("empresa_no_cadastro_anac", 1, 1, date(2026, 1, 7), date(2026, 1, 7)),
    ]


def test_restated_legs_exclude_duplicates_differing_only_in_reason(spark):
    restated = [
        make_leg_row(delays=(5, 0)),
        make_leg_row(delays=(40, 0)),
        make_leg_row(delays=(None, None), status="CANCELADO"),
    ]
    duplicates = [make_leg_row(number="2"), make_leg_row(number="2", reason="Chuva")]
    legs_df = build_rated_legs(
        parse_flights(table(spark, "flight_legs", restated + duplicates))
    )
    assert to_sorted_rows(audits.find_restated_legs(legs_df)) == [
        ("AAA", "1", "SBAA", "SBBB", datetime(2026, 1, 5, 10), 3, 1, 5, 40)
    ]


def test_monthly_change_counts_include_duplicates(spark):
    def make_legs_df(**numbers_by_file: str):
        legs = [
            make_leg_row(number=n, file=f"{file}.csv")
            for file, numbers in numbers_by_file.items()
            for n in numbers
        ]
        return table(spark, "flight_legs", legs)

    changes_df = audits.count_changes_by_month(
        make_legs_df(VRA_20261="1123", VRA_20262="1"),
        make_legs_df(VRA_20261_1="1244", VRA_20263="1"),
    )
    assert to_sorted_rows(changes_df) == [("20261", 2, 2, 2), ("20263", 1, 0, 0)]


def test_finds_malformed_fields_and_conflicting_quotes(spark):
    conflicting_records = [
        make_trade_record(prices=(100, 900, 100, close)) for close in (200, 300, 300)
    ]
    records = [
        *conflicting_records,
        make_trade_record("SAME3"),
        make_trade_record("SAME3"),
        make_trade_record(day="20240230", volume="1.5"),
    ]
    lines_df = to_bronze_lines(
        table(spark, "quote_lines", make_quote_lines(2024, FIRST_LOAD_TIME, *records))
    )
    malformed_fields = to_sorted_rows(
        find_malformed_fields(lines_df), "line_no", "field", "text"
    )
    assert malformed_fields == [
        (6, "data_pregao", "20240230"),
        (6, "volume_total", "1.5".rjust(18)),
    ]
    columns = (
        "ticker",
        "records",
        "variants",
        "lowest_close",
        "highest_close",
        "kept_close",
    )
    assert to_sorted_rows(find_conflicting_quotes(lines_df), *columns) == [
        ("TEST3", 3, 2, 2, 3, 3)
    ]
