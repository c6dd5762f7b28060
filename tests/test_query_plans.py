"""Properties of the physical plans that the jobs rely on at scale."""

import re

import pytest

from varve.flights import inputs
from varve.operators import sizing
from varve.queries import QUERIES


@pytest.fixture
def plan(capsys, setting):
    """Return a function that renders a DataFrame's physical plan without truncation."""
    setting("spark.sql.maxMetadataStringLength", "10000")
    setting("spark.sql.debug.maxToStringFields", "1000")

    def render(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return render


@pytest.mark.parametrize(
    "name",
    [
        "candles_rollup",
        "quote_snapshot_changes",
        "delay_by_factor",
        "knock_on_delays",
        "expectation_trend",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_single_partition_shuffles(
    spark, sample_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "name",
    ["delay_by_hour", "recovery_outcomes", "knock_on_delays", "carrier_line_metrics"],
)
def test_report_scans_legs_once_and_parses_each_timestamp_once(
    spark, sample_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, sample_dir))
    assert plan_text.count("flight_legs.parquet") == 1
    assert plan_text.count("RLIKE") == 4
    assert "codigo_justificativa" not in plan_text


def test_unused_lookup_joins_are_pruned(spark, sample_dir, plan):
    plan_text = plan(QUERIES["punctuality_thresholds"](spark, sample_dir))
    assert (
        "carriers_national" in plan_text
        and "airports" not in plan_text
        and "operation_codes" not in plan_text
    )


def test_registries_are_broadcast_only_below_size_threshold(
    spark, sample_dir, plan, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert plan(inputs.load_wide(spark, sample_dir)).count("BroadcastHashJoin") == 5
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    salted_plan = plan(inputs.load_wide(spark, sample_dir))
    assert "Broadcast" not in salted_plan and "_salt" in salted_plan


def test_candles_deduplicate_map_side_and_roll_up_without_extra_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(QUERIES["candles_rollup"](spark, sample_dir))
    assert "partial_max(struct" in plan_text
    assert plan_text.count("Exchange hashpartitioning(ticker") == 2


def test_lineage_filters_are_pushed_down(spark, sample_dir, plan):
    plan_text = plan(QUERIES["lineage_edges"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(event_date" in plan_text
        and "StringStartsWith(target_table_full_name" in plan_text
    )


def test_latest_load_filter_is_pushed_down(spark, sample_dir, plan):
    scans = [
        line
        for line in plan(QUERIES["candles_rollup"](spark, sample_dir)).split("\n")
        if "FileScan" in line
    ]
    assert len(scans) == 2 and all(
        "In(loaded_at" in scan.partition("PushedFilters")[2] for scan in scans
    )


def test_pagination_filters_dates_before_shuffle_but_validates_full_years(
    spark, sample_dir, plan
):
    quotes_plan, rejections_plan, _ = plan(
        QUERIES["candles_page_before"](spark, sample_dir)
    ).split("FileScan")
    assert "< 2025-01-03" in quotes_plan.rpartition("Exchange")[2]
    assert "2025-01-03" not in rejections_plan.partition("\n")[2]
