"""The flight layers as lazy DataFrames over the input tables, for queries that do not need them materialized.

Catalyst prunes unused columns and lookup joins, so a query computes only the parts of the wide table that it reads.
"""

from pyspark.sql import DataFrame, SparkSession

from varve.flights.gold import (
    build_fact,
    build_wide,
    build_rated_legs,
    get_registered_airports,
)
from varve.flights.registries import Registries
from varve.flights.silver import parse_flights
from varve.sources.tables import read_table


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_legs")


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_flights(read_bronze(spark, data_dir))


def legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rated_legs(load_silver(spark, data_dir))


def load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    registries = Registries.from_tables(spark, data_dir)
    return build_wide(
        build_fact(legs(spark, data_dir), registries),
        get_registered_airports(registries.airports),
    )
