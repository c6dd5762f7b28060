"""Silver quotes: parsed into typed columns and deduplicated by ticker, date and market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.dedup import deduplicate_keep_last
from varve.operators.frames import with_columns_once
from varve.quotes.records import (
    AMOUNTS,
    QUOTE_KEY,
    flag_malformed,
    is_trade,
    parse_fields,
)
from varve.quotes.years import broadcast_years

QUOTE_COLUMNS = (
    "year",
    *QUOTE_KEY,
    *AMOUNTS,
    "entity_id",
    "_bronze_ingested_at",
    "_raw_source_file",
)

# Deduplication keeps the record that sorts last by these columns.
DEDUP_ORDER_COLUMNS = ("_ingested_at", "year", "_source_file", "content")

# Bronze audit columns are renamed so they do not collide with Silver's own.
BRONZE_LINEAGE = {
    "_ingested_at": "_bronze_ingested_at",
    "_source_file": "_raw_source_file",
}
BRONZE_FILE_COLUMN = "_bronze_source_file"


def count_trades(bronze: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count total `trades` and `malformed` trades per group."""
    grouped = flag_malformed(bronze).groupBy(*group_columns)
    return grouped.agg(
        F.count_if(is_trade()).alias("trades"),
        F.count_if("malformed").alias("malformed"),
    )


def deduplicate_quotes(
    bronze: DataFrame, within: Sequence[str] = ("year",)
) -> DataFrame:
    """Parse well-formed trades and deduplicate by quote key and `within`, keeping the raw line in `content`.

    Only the key is parsed before the shuffle; amounts are parsed after deduplication.
    """
    input_columns = [
        name
        for name in bronze.columns
        if name in (*DEDUP_ORDER_COLUMNS, BRONZE_FILE_COLUMN)
    ]
    trades = (
        bronze.filter(is_trade())
        .select(*input_columns)
        .withColumns(parse_fields(QUOTE_KEY))
    )
    deduped = deduplicate_keep_last(
        trades,
        [*QUOTE_KEY, *within],
        [name for name in DEDUP_ORDER_COLUMNS if name not in within],
    )
    return (
        with_columns_once(deduped, parse_fields(AMOUNTS))
        .withColumn(
            "entity_id",
            F.concat_ws("|", *(F.col(name).cast("string") for name in QUOTE_KEY)),
        )
        .withColumnsRenamed(BRONZE_LINEAGE)
    )


def build_silver_quotes(snapshot: DataFrame) -> DataFrame:
    """Build Silver quotes from a snapshot, rejecting any year with a malformed trade to avoid partial years."""
    # Unlike an anti join, this join is not pushed below the deduplication, so the check runs alongside it.
    rejected_years = (
        flag_malformed(snapshot)
        .filter("malformed")
        .select("year", "malformed")
        .distinct()
    )
    quotes = deduplicate_quotes(snapshot.drop(BRONZE_FILE_COLUMN)).join(
        broadcast_years(rejected_years), "year", "left"
    )
    return quotes.filter(F.col("malformed").isNull()).select(*QUOTE_COLUMNS)


def summarize_markets(quotes: DataFrame, file_column: str) -> DataFrame:
    """Return quote, ticker and file counts, the highest close and total volume per year and market."""
    return quotes.groupBy("year", "tipo_mercado").agg(
        F.count("*").alias("quotes"),
        F.countDistinct("ticker").alias("tickers"),
        F.max("preco_fechamento").alias("top_close"),
        F.sum("volume_total").alias("volume_total"),
        F.countDistinct(file_column).alias("file_count"),
    )
