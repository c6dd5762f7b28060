"""Table-level lineage log of source-to-target events. An event with no source represents ingestion from files."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.text import is_non_empty
from varve.functions.times import date_literal
from varve.lake.catalog import TableSpec
from varve.lake.runs import Run
from varve.operators.frames import literal_frame
from varve.operators.graph import breadth_first_search, find_reachable_nodes
from varve.scratch import stage
from varve.sources.tables import SCHEMAS

SOURCE = "source_table_full_name"
TARGET = "target_table_full_name"

# Placeholder labels for a file source and an unknown user.
FILE_SOURCE = "(arquivo no volume)"
UNKNOWN_USER = "USER_DESCONHECIDO"


def build_lineage_events(
    spark: SparkSession, catalog: str, tables: Iterable[TableSpec], run: Run
) -> DataFrame:
    """Build the lineage events for a run that writes `tables` from their sources."""
    user = spark.sparkContext.sparkUser()
    rows = [
        (
            source and f"{catalog}.{source}",
            f"{catalog}.{table.qualified_name}",
            run.started_at.date(),
            "JOB",
            user,
        )
        for table in tables
        for source in table.sources or [None]
    ]
    return literal_frame(spark, rows, SCHEMAS["lineage_events"])


def get_recent_edges(
    events_df: DataFrame,
    catalog: str,
    as_of: date | None = None,
    lookback_days: int = 7,
) -> DataFrame:
    """Return distinct edges into `catalog` on `as_of` (default: latest event date) or up to `lookback_days` before."""
    end_date = date_literal(as_of or events_df.agg(F.max("event_date")).first()[0])
    is_recent = F.col("event_date").between(
        F.date_sub(end_date, lookback_days), end_date
    )
    source = F.when(is_non_empty(SOURCE), F.col(SOURCE)).otherwise(FILE_SOURCE)
    catalog_events_df = events_df.filter(
        is_recent & F.col(TARGET).startswith(f"{catalog}.")
    )
    return catalog_events_df.select(
        source.alias("origem"), F.col(TARGET).alias("destino")
    ).distinct()


def compute_downstream_impact(events_df: DataFrame) -> DataFrame:
    """Compute each table's direct and transitive downstream table counts and its maximum downstream depth."""
    edges_df = stage(
        events_df.filter(is_non_empty(SOURCE, TARGET)).select(SOURCE, TARGET).distinct()
    )
    hop_counts_df = breadth_first_search(
        edges_df, edges_df.select(F.explode(F.array(SOURCE, TARGET)))
    ).counts()
    hops, node_count = F.col("hops"), F.col("nodes")
    return hop_counts_df.groupBy(F.col("start").alias("table_full_name")).agg(
        F.sum(F.when(hops == 1, node_count).otherwise(0)).alias("direct_targets"),
        F.sum(F.when(hops > 0, node_count).otherwise(0)).alias("downstream_tables"),
        F.max(hops).alias("max_hops"),
    )


def trace_gold_provenance(events_df: DataFrame) -> DataFrame:
    """Trace each Gold table to its root tables (those ingested from files), with the shortest path length to each."""
    edges_df = stage(
        events_df.filter(is_non_empty(TARGET)).select(SOURCE, TARGET).distinct()
    )
    reversed_edges_df = edges_df.filter(is_non_empty(SOURCE)).select(TARGET, SOURCE)
    # Prune the graph with one reverse traversal, so the search from the roots only visits tables that lead to Gold.
    upstream_df = find_reachable_nodes(
        reversed_edges_df, edges_df.filter(_is_gold(TARGET)).select(TARGET)
    )
    pruned_df = edges_df.join(upstream_df.toDF(TARGET), TARGET, "left_semi").select(
        SOURCE, TARGET
    )
    bfs_result = breadth_first_search(
        pruned_df.filter(is_non_empty(SOURCE)),
        pruned_df.filter(~is_non_empty(SOURCE)).select(TARGET),
    )
    gold_pairs_df = bfs_result.pairs().filter(_is_gold("node"))
    return gold_pairs_df.select(
        F.col("node").alias("gold_table"), F.col("start").alias("root_table"), "hops"
    )


def _is_gold(table_name_col: str) -> Column:
    return F.split_part(table_name_col, F.lit("."), F.lit(2)) == "gold"
