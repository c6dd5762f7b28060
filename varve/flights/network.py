"""Route network analysis: route frequency and reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.flights.gold import FLOWN
from varve.functions.text import is_non_empty
from varve.operators.graph import breadth_first_search
from varve.operators.lookup import distinct_keys
from varve.scratch import checkpoint, stage

ROUTE_KEY = ("icao_origem", "icao_destino")


def count_rows_per_route(flights: DataFrame) -> DataFrame:
    """Count the `rows` for each directed route where both airport codes are non-empty."""
    return (
        flights.filter(is_non_empty(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("rows"))
    )


def find_frequent_routes(
    flights: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return the routes that account for at least 1/`support_denominator` of all route rows.

    Counts are exact. They are combined map-side and merged across many reducers, whereas
    frequent-item sketches from every task would have to be merged in a single reducer.
    """
    routes = checkpoint(count_rows_per_route(flights))
    routes_with_total = routes.withColumn(
        "total_rows", routes.agg(F.sum("rows")).scalar()
    )
    return routes_with_total.filter(
        F.col("rows") * support_denominator >= F.col("total_rows")
    )


def compute_hops_from_hub(flights: DataFrame) -> DataFrame:
    """Compute each airport's minimum hops over flown routes from the `hub` (busiest origin), or null if unreachable."""
    routes = stage(count_rows_per_route(flights.filter(F.col("situacao_voo") == FLOWN)))
    departures = routes.groupBy("icao_origem").agg(F.sum("rows").alias("rows"))
    hub = (
        departures.orderBy(F.desc("rows"), "icao_origem").limit(1).select("icao_origem")
    )
    bfs_result = breadth_first_search(routes.select(*ROUTE_KEY), hub)
    distances = bfs_result.pairs().select(F.col("node").alias("icao_aeroporto"), "hops")
    airports = distinct_keys(routes, ROUTE_KEY, "icao_aeroporto").withColumn(
        "hub", bfs_result.starts.select("start").scalar()
    )
    return airports.join(distances, "icao_aeroporto", "left")
