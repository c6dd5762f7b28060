"""Governance queries over the lake's event logs and catalog. Each reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.governance import documentation, lineage, quality_log
from varve.operators.frames import fill_missing
from varve.sources.tables import read_table


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passed and failed row counts per rule for the latest data-contract run."""
    return quality_log.get_latest_results(read_table(spark, data_dir, "quality_events"))


def expectation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly failure rate for each rule."""
    return quality_log.aggregate_monthly_results(
        read_table(spark, data_dir, "quality_events")
    )


def documentation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns that have a description in each Silver and Gold table."""
    return documentation.compute_documentation_coverage(
        read_table(spark, data_dir, "catalog_columns")
    )


def lineage_edges(
    spark: SparkSession, data_dir: str, catalog: str = "aviacao"
) -> DataFrame:
    """Return the upstream sources of a catalog's tables over the last week of the lineage log."""
    return lineage.get_recent_edges(
        read_table(spark, data_dir, "lineage_events"), catalog
    )


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downstream impact of a change to each table."""
    return lineage.compute_downstream_impact(
        read_table(spark, data_dir, "lineage_events")
    )


def lineage_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Gold table back to the upstream tables ingested from files."""
    return lineage.trace_gold_provenance(read_table(spark, data_dir, "lineage_events"))


def fill_unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing user IDs with a placeholder and return the lineage events whose user is unknown."""
    filled_df = fill_missing(
        read_table(spark, data_dir, "lineage_events"),
        "id_usuario",
        lineage.UNKNOWN_USER,
    )
    return filled_df.filter(F.col("id_usuario") == lineage.UNKNOWN_USER)
