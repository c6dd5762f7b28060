"""Bronze quotes: every delivered line with audit columns, one snapshot per year and load."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.text import all_of, any_of, strip_carriage_return
from varve.functions.times import folder_label, timestamp_ntz_literal
from varve.quotes.records import (
    ODD_LOT_MARKET,
    PRICES,
    QUOTE_KEY,
    is_trade,
    with_lenient_fields,
)
from varve.quotes.years import extract_file_year

FAILURE_COUNT_COLUMNS = ("invalid_keys", "invalid_prices", "invalid_price_ranges")


def to_bronze_lines(lines: DataFrame) -> DataFrame:
    """Convert delivered lines to the Bronze schema, keeping all rows and stripping only line endings."""
    enriched_df = lines.withColumns(
        {
            "content": strip_carriage_return(F.col("content")),
            "year": extract_file_year("source_file"),
            "_ingested_date": folder_label(F.col("loaded_at")),
        }
    )
    return enriched_df.withColumnsRenamed(
        {"source_file": "_source_file", "loaded_at": "_ingested_at"}
    )


def latest_snapshot(bronze: DataFrame) -> DataFrame:
    """Return the lines of each year's latest load. Loads are full snapshots: rows only in older loads are excluded."""
    return _select_snapshot(bronze, F.max)


def first_snapshot(bronze: DataFrame) -> DataFrame:
    """Return the lines of each year's earliest load."""
    return _select_snapshot(bronze, F.min)


def _select_snapshot(bronze: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
    """Select one load per year by applying `agg_func` to the load times.

    The times are collected once and inlined as literals, so that later scans can skip the other loads.
    """
    load_time_agg = agg_func("_ingested_at").alias("_ingested_at")
    file_load_times = bronze.groupBy("_source_file").agg(load_time_agg)
    selected_loads = (
        file_load_times.groupBy(extract_file_year("_source_file"))
        .agg(load_time_agg)
        .dropna()
        .collect()
    )
    if not selected_loads:
        return bronze.limit(0)
    years = [year for year, _ in selected_loads]
    load_times = [timestamp_ntz_literal(time) for _, time in selected_loads]
    selected_load_time = F.map_from_arrays(F.lit(years), F.array(*load_times))[
        F.col("year")
    ]
    return bronze.filter(
        F.col("_ingested_at").isin(load_times)
        & (F.col("_ingested_at") == selected_load_time)
    )


def quality_counts(snapshot: DataFrame) -> DataFrame:
    """Evaluate the Bronze gate: count the trades that fail each check per year, and flag whether the year `passed`.

    Odd lots whose four prices are all zero are treated as unpriced rather than invalid. Volume is not checked.
    """
    prices = [F.col(name) for name in PRICES]
    is_unpriced = (F.col("tipo_mercado") == ODD_LOT_MARKET) & all_of(
        price.eqNullSafe(0) for price in prices
    )
    checks = {
        "total": F.lit(True),
        "invalid_keys": F.col("data_pregao").isNull() | (F.col("ticker") == ""),
        "invalid_prices": ~is_unpriced
        & any_of(price.isNull() | (price <= 0) for price in prices),
        "unpriced_fractional_records": is_unpriced,
        "invalid_price_ranges": F.col("preco_maximo") < F.col("preco_minimo"),
    }
    return (
        with_lenient_fields(snapshot, [*QUOTE_KEY, *PRICES])
        .groupBy("year")
        .agg(
            *(
                F.count_if(is_trade() & check).alias(name)
                for name, check in checks.items()
            )
        )
        .withColumn(
            "passed",
            (F.col("total") > 0)
            & all_of(F.col(name) == 0 for name in FAILURE_COUNT_COLUMNS),
        )
    )
