"""Data quality audits that preview the effects of type casting, deduplication, lookups and merges on flight rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.flights.bronze import SOURCE_FIELDS, extract_file_month, get_landed_months
from varve.flights.gold import CODE_DESCRIPTION_COLUMNS, LEG_KEY
from varve.flights.network import ROUTE_KEY
from varve.flights.registries import Registries
from varve.flights.silver import ABSENT_TIME, TIME_COLUMNS, parse_flights
from varve.functions.text import is_non_empty
from varve.functions.times import parse_wall_clock
from varve.operators.frames import union_labelled
from varve.operators.lookup import lookup
from varve.operators.profile import duplicate_count, estimate_distinct, profile_columns


def count_rows_per_file(bronze: DataFrame) -> DataFrame:
    """Return the row count and latest ingestion time for each source file."""
    by_file = bronze.groupBy("_arquivo_origem")
    return by_file.agg(
        F.count("*").alias("linhas"), F.max("_ingerido_em").alias("ingerido_em")
    )


def profile_time_columns(bronze: DataFrame) -> DataFrame:
    """Count nulls, null sentinels, values with fractional seconds and unparseable values in each time column."""

    def build_metrics(column: Column) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "real_nulls": F.count_if(column.isNull()),
            "null_texts": F.count_if(column == ABSENT_TIME),
            "with_fraction": F.count_if(column.contains(".")),
            "unreadable": F.count_if(
                (column != ABSENT_TIME) & parse_wall_clock(column).isNull()
            ),
        }

    return profile_columns(bronze, build_metrics, TIME_COLUMNS).drop(
        "column_no", "data_type"
    )


def repeats(bronze: DataFrame) -> DataFrame:
    """Count duplicate rows by three keys: all columns, the source fields, and the parsed leg key."""
    projections = {
        "whole_row": bronze,
        "source_fields": bronze.select(*SOURCE_FIELDS),
        "typed_leg": parse_flights(bronze).select(*LEG_KEY),
    }
    return union_labelled(
        {name: duplicate_count(df) for name, df in projections.items()}, "basis"
    )


def estimate_distinct_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct flights, routes and records per file and overall. The overall row has a null file name."""
    key_columns = {
        "flights": ("icao_empresa", "numero_voo"),
        "routes": ROUTE_KEY,
        "records": SOURCE_FIELDS,
    }
    return estimate_distinct(bronze, "_arquivo_origem", key_columns)


def find_unregistered_codes(bronze: DataFrame, registries: Registries) -> DataFrame:
    """Return the codes with no registry match, with their row count, file count and first ingestion time."""
    codes_by_column = {
        "icao_empresa": registries.carriers.select("icao"),
        **{endpoint: registries.airports.select("icao") for endpoint in ROUTE_KEY},
        **{
            name: registries.codes.filter(F.col("dominio") == name).select("codigo")
            for name in CODE_DESCRIPTION_COLUMNS
        },
    }
    registered_codes = union_labelled(
        {name: codes.toDF("code") for name, codes in codes_by_column.items()},
        "column_name",
    )
    used_codes = (
        bronze.unpivot(
            ["_arquivo_origem", "_ingerido_em"],
            list(codes_by_column),
            "column_name",
            "code",
        )
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("_arquivo_origem").alias("file_count"),
            F.min("_ingerido_em").alias("first_loaded"),
        )
    )
    return used_codes.join(
        registered_codes.filter(is_non_empty("code")),
        ["column_name", "code"],
        "left_anti",
    )


def find_restated_legs(legs: DataFrame) -> DataFrame:
    """Return the scheduled departures with conflicting records. Each record counts as a separate flight in Gold."""
    flight_key = ("icao_empresa", "numero_voo", *ROUTE_KEY)
    keyed_legs = legs.filter(
        is_non_empty(*flight_key) & F.col("partida_prevista").isNotNull()
    )
    departures = keyed_legs.groupBy(*flight_key, "partida_prevista").agg(
        F.count("*").alias("reports"),
        F.count_if("voo_cancelado").alias("cancelled_reports"),
        F.min("atraso_partida_min").alias("least_delay_min"),
        F.max("atraso_partida_min").alias("greatest_delay_min"),
    )
    return departures.filter(F.col("reports") > 1)


def count_changes_by_month(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the rows a merge would add, remove and leave unchanged per incoming file month, including duplicates."""
    old_count, new_count = F.col("old"), F.col("new")
    record_counts = (
        union_labelled({False: existing, True: incoming}, "is_new")
        .withColumn("file_month", extract_file_month())
        .transform(lookup, get_landed_months(incoming), "file_month", "inner")
        .groupBy("file_month", *SOURCE_FIELDS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    unchanged = F.least(old_count, new_count)
    return record_counts.groupBy("file_month").agg(
        F.sum(new_count - unchanged).alias("added"),
        F.sum(old_count - unchanged).alias("removed"),
        F.sum(unchanged).alias("unchanged"),
    )


def count_rows_per_airport(flights: DataFrame) -> DataFrame:
    """Count the flight rows from or to each airport. A row with the same origin and destination counts once."""
    airport_codes = flights.select(
        F.explode(F.array_distinct(F.array(*ROUTE_KEY))).alias("icao")
    )
    return airport_codes.groupBy("icao").agg(F.count("*").alias("flight_rows"))
