"""Documentation coverage reports for catalog tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.errors import MissingInputError
from varve.functions.numbers import percentage
from varve.functions.text import is_non_empty
from varve.lake.catalog import quoted, list_table_columns, list_table_tags
from varve.operators.compare import row_counts


def compute_documentation_coverage(
    columns_df: DataFrame, layers: Sequence[str] = ("silver", "gold")
) -> DataFrame:
    """Compute the column count, undocumented column count and percentage documented for each table in `layers`."""
    has_comment = is_non_empty("column_comment")
    return (
        columns_df.filter(F.col("table_schema").isin(list(layers)))
        .groupBy("table_catalog", "table_schema", "table_name")
        .agg(
            F.count("*").alias("colunas"),
            F.count_if(~has_comment).alias("sem_comentario"),
            percentage(F.count_if(has_comment), F.count("*"), places=1).alias(
                "pct_documentado"
            ),
        )
    )


def audit_tables(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Query the catalog for the tag value, row count and undocumented column count per (layer, name) and tag."""
    if not tables:
        raise MissingInputError("There is no table to audit.")
    columns_df = list_table_columns(spark, tables).withColumnRenamed(
        "table_schema", "layer"
    )
    undocumented_count = (
        F.count_if(~is_non_empty("column_comment"))
        .cast("int")
        .alias("undocumented_columns")
    )
    undocumented_df = columns_df.groupBy("layer", "table_name").agg(undocumented_count)
    row_counts_df = row_counts(
        {".".join(table): spark.table(quoted(*table)) for table in tables}, "name"
    )
    tags_df = list_table_tags(spark, tables)
    return (
        tags_df.join(
            row_counts_df, F.concat_ws(".", "layer", "table_name") == F.col("name")
        )
        .join(undocumented_df, ["layer", "table_name"])
        .select(*tags_df.columns, "row_count", "undocumented_columns")
    )
