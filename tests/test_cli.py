"""End-to-end tests of the CLI commands, from input files to printed output."""

import hashlib
import json
from pathlib import Path

import pytest

from tests.builders import (
    AIRPORT_HEADER,
    CSV_PREAMBLE,
    CARRIER_HEADER,
    FLIGHT_HEADER,
    csv_record,
    make_leg_row,
    make_trade_record,
)
from varve.cli import main
from varve.scratch import scratch_root


@pytest.fixture
def varve(spark, lake, capsys):
    def run_cli(*args, exit_code: int = 0, on_lake: bool = True) -> list[dict] | str:
        assert (
            main([*map(str, args), *(["--lake", lake.root] if on_lake else [])], spark)
            == exit_code
        )
        captured = capsys.readouterr()
        return (
            captured.err
            if exit_code
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_cli


def write_landing_file(path, *lines: str, encoding: str = "utf-8") -> bytes:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join(lines).encode(encoding))
    return path.read_bytes()


def test_quote_pipeline_end_to_end(varve, tmp_path):
    write_landing_file(
        tmp_path / "raw/ano=2024/COTAHIST_A2024.TXT",
        make_trade_record("VVVV3"),
        make_trade_record("VVVV3", "20240103"),
        make_trade_record("PPPP4"),
    )
    load_args = ("load-quotes", "--raw", tmp_path / "raw", "--years")
    assert "no raw data for: 2022, 2023" in varve(
        *load_args, 2022, 2024, "--no-gates", exit_code=1
    )
    assert "2023 missing" in varve(*load_args, 2023, 2023, exit_code=3)
    assert [
        (year["verdict"], year["gold_built"]) for year in varve(*load_args, 2024, 2024)
    ] == [("loaded", True)]

    assert varve("tickers", "--search", "vv") == [{"ticker": "VVVV3"}]
    assert [candle["time"] for candle in varve("candles", "VVVV3", "--year", 2024)] == [
        "2024-01-02",
        "2024-01-03",
    ]
    assert [
        candle["daily_return"] for candle in varve("indicators", "--prefixes", "VV")
    ] == [None, 0]
    assert "no Bronze data for: 2023" in varve(
        "build-quotes", "--years", 2023, 2024, exit_code=1
    )
    assert "UNKNOWN" in varve("build-candles", "--prefixes", "UNKNOWN", exit_code=1)
    statement = "SELECT max(close) AS top FROM gold.candles JOIN cotacoes USING (ticker) WHERE year = :year"
    result = varve("sql", statement, "--parameters", '{"year": 2024}')
    assert result == [{"top": "15.00", "row_no": 1, "truncated": False}]


def test_quote_quality_checks_run_standalone_and_clean_up_staged_files(
    spark, varve, tmp_path
):
    staged_files_before = set(Path(scratch_root(spark)).rglob("*.parquet"))
    for year, record in {
        2022: "too short",
        2023: make_trade_record(prices=(0, 5, 1, 5)),
        2024: make_trade_record(),
    }.items():
        write_landing_file(tmp_path / f"ano={year}/COTAHIST_A{year}.TXT", record)
    raw_args = ("--raw", tmp_path, "--years")
    assert len(varve("check-raw", *raw_args, 2023, 2024, on_lake=False)) == 2
    assert "2022 raw_failed (bad_width" in varve(
        "check-raw", *raw_args, 2022, 2024, on_lake=False, exit_code=3
    )
    assert "no raw data for: 2025" in varve(
        "check-raw", *raw_args, 2024, 2025, on_lake=False, exit_code=1
    )

    varve("load-quotes", *raw_args, 2023, 2024, "--no-gold", exit_code=3)
    assert "2023 bronze_failed (1 invalid_prices)" in varve(
        "check-bronze", "--years", 2023, 2024, exit_code=3
    )
    assert [
        (year["total"], year["passed"])
        for year in varve("check-bronze", "--years", 2024, 2024)
    ] == [(1, True)]
    assert set(Path(scratch_root(spark)).rglob("*.parquet")) == staged_files_before


def test_updates_and_audits_non_contiguous_years(varve, tmp_path):
    for year in (2022, 2024):
        write_landing_file(
            tmp_path / f"raw/ano={year}/COTAHIST_A{year}.TXT",
            make_trade_record(day=f"{year}0103"),
        )
    raw_args = ("--raw", tmp_path / "raw")
    assert [
        (year["year"], year["gold_built"]) for year in varve("update-quotes", *raw_args)
    ] == [(2022, True), (2024, True)]
    assert [
        check["status"]
        for check in varve("audit-quotes", *raw_args, "--years", 2024, 2024)
    ] == ["passed", "passed"]

    write_landing_file(tmp_path / "raw/ano=2023/COTAHIST_A2023.TXT", "short", "short")
    stderr = varve(
        "audit-quotes",
        *raw_args,
        "--years",
        2022,
        2024,
        "--findings",
        tmp_path / "found",
        exit_code=3,
    )
    assert "raw 2023 failed (2 bad_width); bronze 2023 missing" in stderr
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in (tmp_path / "found/raw").glob("part-*")
        )
        == 2
    )


def test_flight_pipeline_end_to_end(varve, tmp_path, caplog):
    flight_csv_bytes = write_landing_file(
        tmp_path / "in/vra/VRA_20261.csv",
        CSV_PREAMBLE,
        FLIGHT_HEADER,
        csv_record(make_leg_row(delays=(30, 0))),
    )
    write_landing_file(
        tmp_path / "in/referencias/publicos.csv",
        "Atualizado",
        AIRPORT_HEADER,
        "SBAA;;Plácido",
        encoding="latin-1",
    )
    write_landing_file(
        tmp_path / "in/referencias/empresas_nacionais.csv",
        CSV_PREAMBLE,
        CARRIER_HEADER,
        "AAA;;Asa",
    )
    write_landing_file(tmp_path / "in/vra/VRA_20262.csv")
    manifest = varve(
        "load-flights",
        "--landing",
        tmp_path / "in",
        "--rename",
        "publicos.csv",
        "aerodromos.csv",
    )
    assert [
        (file["size_bytes"], file["sha256_16"], file["total_files"])
        for file in manifest[2:]
    ] == [
        (len(content), hashlib.sha256(content).hexdigest()[:16], 4)
        for content in (flight_csv_bytes, b"")
    ]
    assert "VRA_20262.csv is not loaded: its header lacks" in caplog.text

    (worst_airport,) = varve("report", "worst_airports")
    assert (worst_airport["nome_aeroporto_origem"], worst_airport["pct_atrasados"]) == (
        "Plácido",
        100,
    )
    (answer,) = varve("ask", "Which carrier recovers most?")
    assert (answer["label"], answer["value"]) == ("Asa", 30)
    assert [
        version["rows_written"] for version in varve("history", "gold.obt_voos")
    ] == [1]
    assert varve("quality")[0]["regra"] == "aeroporto_destino_no_cadastro_anac"
    assert {
        "origem": "aviacao.gold.fato_voos",
        "destino": "aviacao.gold.obt_voos",
    } in varve("lineage")
    assert all(column["column_comment"] for column in varve("columns"))

    write_landing_file(
        tmp_path / "bad/vra/VRA_20262.csv",
        CSV_PREAMBLE,
        FLIGHT_HEADER.replace("Voo", "Vôo"),
        csv_record(make_leg_row()),
    )
    assert "the stored tables stay" in varve(
        "load-flights", "--landing", tmp_path / "bad", exit_code=3
    )
    write_landing_file(
        tmp_path / "next/vra/VRA_20262.csv",
        CSV_PREAMBLE,
        FLIGHT_HEADER,
        csv_record(make_leg_row("2026-02-05 10:00:00")),
    )
    assert [
        file["linhas"]
        for file in varve("merge-flights", "--landing", tmp_path / "next")
    ] == [1, 1]
    assert {table["difference"] for table in varve("build-flights")} == {0}
    assert {"table_name": "obt_voos", "count": 2} in varve(
        "build-flights", "--only", "gold"
    )
    assert {
        table["difference"]
        for table in varve("update-flights", "--landing", tmp_path / "next")
    } == {0}
    months = varve("sql", "SELECT mes_referencia FROM gold.obt_voos ORDER BY 1")
    assert [row["mes_referencia"] for row in months] == ["2026-01-01", "2026-02-01"]


def test_profile_and_query_commands(varve, tmp_path, awkward_dir):
    write_landing_file(tmp_path / "data.csv", "name,size", "a,1", ",3")
    name_profile, size_profile = varve("profile", tmp_path / "data.csv", on_lake=False)
    assert (name_profile["missing"], size_profile["kind"], size_profile["p50"]) == (
        1,
        "integer",
        2,
    )

    query_args = ("query", "registry_key_coverage", "--data", awkward_dir)
    assert varve(*query_args, "--output", tmp_path / "out", on_lake=False) == []
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in (tmp_path / "out").glob("part-*")
        )
        == 3
    )
    assert "takes no lake" in varve(*query_args, exit_code=1)
