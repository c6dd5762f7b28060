"""Validate every query that has a SQL equivalent against its reference SQL."""

import pytest

from tests.builders import write_tables
from tests.comparison import assert_tables_equal, run_sql
from varve.queries import QUERIES
from varve.sources.tables import SCHEMAS
from varve.sql_files import load_sql, sql_files

QUERIES_WITH_REFERENCE_SQL = sorted(QUERIES.keys() & sql_files().keys())


def check(spark, query_name: str, data_dir: str) -> None:
    assert_tables_equal(
        QUERIES[query_name](spark, data_dir), run_sql(load_sql(query_name), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_boundary_cases(spark, awkward_dir, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "quotes_gated_run",
        "quotes_manual_run",
        "quotes_lake_update",
        "flights_lake_update",
        "flights_narrowed_questions",
        "quotes_missing_years",
        "lake_sql_query",
        "flights_full_run",
        "carrier_scorecard",
        "recovery_outcomes",
        "flights_describe",
        "delay_root_airports",
        "route_hops",
        "lineage_edges",
        "stream_monthly_candles",
    ],
)
def test_empty_tables(spark, tmp_path, name):
    check(spark, name, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, [])))
