"""Derive the quote layers lazily from the input tables, for queries that do not need them materialized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.quotes.bronze import latest_snapshot, to_bronze_lines
from varve.quotes.silver import BRONZE_FILE_COLUMN, build_silver_quotes
from varve.sources.tables import read_table


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered lines in Bronze format, using the input table's file paths as the Bronze source files."""
    return to_bronze_lines(
        read_table(spark, data_dir, "quote_lines").withColumn(
            BRONZE_FILE_COLUMN, F.col("_metadata.file_path")
        )
    )


def current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver quotes from each year's latest load."""
    return build_silver_quotes(latest_snapshot(read_raw_lines(spark, data_dir)))
