"""Builders for test input rows. All tickers, carriers and airports are fictional."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.flights.bronze import AIRPORT_LAYOUT, CARRIER_LAYOUT, FLIGHT_LAYOUT
from varve.operators.frames import literal_frame
from varve.sources.tables import SCHEMAS

FIRST_LOAD_TIME = datetime(2025, 2, 3, 9)
SECOND_LOAD_TIME = datetime(2025, 3, 9, 2, 30)

FLIGHT_HEADER = ";".join(f'"{name}"' for name in FLIGHT_LAYOUT.columns)
AIRPORT_HEADER = ";".join(AIRPORT_LAYOUT.columns)
CARRIER_HEADER = ";".join(CARRIER_LAYOUT.columns)
CSV_PREAMBLE = "\ufeffAtualizado em: 2026-01-01"


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return literal_frame(spark, rows, SCHEMAS[name])


def write_parquet_file(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows of the input table `name` as a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_trade_record(
    ticker="TEST3",
    day="20240102",
    market="010",
    prices=(1000, 2000, 500, 1500),
    volume=100,
) -> str:
    """Build a fixed-width trade record.

    `prices` are open, high, low and close in cents. String amounts are right-aligned without numeric formatting.
    """

    def format_amount(value: int | str, width: int) -> str:
        return f"{value:0{width}d}" if isinstance(value, int) else value.rjust(width)

    fields = {1: "01", 3: day, 13: ticker, 25: market, 171: format_amount(volume, 18)}
    fields |= {
        start: format_amount(price, 13)
        for start, price in zip((57, 70, 83, 109), prices)
    }
    record = [" "] * 245
    for start, text in fields.items():
        record[start - 1 : start - 1 + len(text)] = text
    return "".join(record)


def make_quote_lines(
    year: int, loaded_at: datetime, *records: str, suffix: str = ""
) -> list[tuple]:
    """Build the `quote_lines` rows for one source file."""
    name = f"ano={year}/COTAHIST_A{year}{suffix}.TXT"
    return [
        (name, loaded_at, line_number, record)
        for line_number, record in enumerate(records, 1)
    ]


def make_leg_row(
    scheduled_departure: str = "2026-01-05 10:00:00",
    delays: tuple[float | None, float | None] = (0, 0),
    route: tuple[str | None, str | None] = ("SBAA", "SBBB"),
    minutes: int = 60,
    carrier: str | None = "AAA",
    number: str | None = "1",
    codes: tuple[str | None, str | None] = ("0", "N"),
    status: str | None = "REALIZADO",
    reason: str | None = "N/A",
    file: str = "VRA_20261.csv",
) -> tuple:
    """Build a `flight_legs` row with scheduled duration `minutes` and (departure, arrival) `delays` in minutes."""
    start = datetime.fromisoformat(scheduled_departure)
    times = []
    for scheduled, delay in zip((start, start + timedelta(minutes=minutes)), delays):
        times += [
            str(scheduled),
            "null" if delay is None else str(scheduled + timedelta(minutes=delay)),
        ]
    return (
        carrier,
        number,
        *codes,
        *route,
        *times,
        status,
        reason,
        file,
        FIRST_LOAD_TIME,
    )


def csv_record(row: tuple) -> str:
    """Serialize the twelve source fields of a flight leg as a quoted CSV record."""
    return ";".join(
        "" if value is None else '"' + value.replace('"', '""') + '"'
        for value in row[:12]
    )


def make_flight_csv_lines(
    name: str, *records: str, header: str = FLIGHT_HEADER
) -> list[tuple]:
    """Build the `flight_csv_lines` rows for one source file."""
    return [
        (name, line_number, line, SECOND_LOAD_TIME)
        for line_number, line in enumerate([CSV_PREAMBLE, header, *records], 1)
    ]


def make_airport_row(
    code, name="Campo", city="Vila", state="Estado", altitude="10,5"
) -> tuple:
    coordinates = ("12°34'56\"S", "45°00'01\"W")
    return (
        code,
        "ZZ1",
        name,
        city,
        state,
        city,
        state,
        *coordinates,
        altitude,
        "Cadastrado",
        FIRST_LOAD_TIME,
    )


def make_carrier_row(code, name="Asa", status="ATIVA") -> tuple:
    return (
        code,
        None,
        name,
        "REGULAR",
        "Vila",
        "ZZ",
        status,
        "empresas.csv",
        FIRST_LOAD_TIME,
    )


def make_registry_file_row(
    name: str, *lines: str, encoding: str = "utf-8", ending: str = "\n"
) -> tuple:
    """Build a `registry_files` row without appending a trailing newline."""
    return (
        name,
        SECOND_LOAD_TIME,
        ending.join(["Atualizado em: 2026-01-01", *lines]).encode(encoding),
    )
