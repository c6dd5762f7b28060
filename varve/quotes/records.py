"""Layout, validation and parsing of fixed-width quote records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.fixed_width import Field
from varve.functions.numbers import from_cents, is_cents
from varve.functions.text import any_of
from varve.functions.times import is_compact_date, parse_compact_date
from varve.operators.frames import with_columns_once

# File format constants: record length in bytes, record types, and the market codes used by the jobs.
RECORD_BYTES = 245
HEADER, TRADE, TRAILER = "00", "01", "99"
SPOT_MARKET, ODD_LOT_MARKET = "010", "020"

# Trade record fields, by start position and length. `preco_fechamento` is the day's last traded price.
LAYOUT = {
    "data_pregao": Field(3, 8, parse_compact_date, is_compact_date),
    "ticker": Field(13, 12, F.trim),
    "tipo_mercado": Field(25, 3),
    "preco_abertura": Field(57, 13, from_cents, is_cents),
    "preco_maximo": Field(70, 13, from_cents, is_cents),
    "preco_minimo": Field(83, 13, from_cents, is_cents),
    "preco_fechamento": Field(109, 13, from_cents, is_cents),
    "volume_total": Field(171, 18, from_cents, is_cents),
}

QUOTE_KEY = ("ticker", "data_pregao", "tipo_mercado")
PRICES = ("preco_abertura", "preco_maximo", "preco_minimo", "preco_fechamento")
AMOUNTS = (*PRICES, "volume_total")


def is_trade() -> Column:
    return F.col("content").startswith(TRADE)


def flag_malformed(lines: DataFrame) -> DataFrame:
    """Add a `malformed` flag for trade records with an unparseable date or amount."""
    invalid_conditions = (
        ~field.is_valid(field.text("content"))
        for field in LAYOUT.values()
        if field.is_valid
    )
    return with_columns_once(
        lines, {"malformed": is_trade() & any_of(invalid_conditions)}
    )


def filter_well_formed_trades(lines: DataFrame) -> DataFrame:
    return (
        flag_malformed(lines.filter(is_trade()))
        .filter(~F.col("malformed"))
        .drop("malformed")
    )


def parse_fields(
    field_names: Sequence[str], record_column: str = "content"
) -> dict[str, Column]:
    """Return expressions that parse the given fields from `record_column`, which must hold well-formed trades."""
    return {
        name: LAYOUT[name].value(LAYOUT[name].text(record_column))
        for name in field_names
    }


def with_lenient_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse the given fields from unvalidated lines into columns, using null for malformed dates and amounts."""
    extracted = lines.withColumns(
        {name: LAYOUT[name].text("content") for name in field_names}
    )
    return with_columns_once(
        extracted,
        {name: LAYOUT[name].value_or_null(F.col(name)) for name in field_names},
    )
