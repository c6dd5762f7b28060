import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, to_sorted_rows
from varve.errors import InvalidRequestError
from varve.operators import ranking, sizing
from varve.operators.compare import reconcile_counts, row_counts, diff_rows, upsert
from varve.operators.dedup import deduplicate_keep_last, deduplicate_keep_first
from varve.operators.expectations import count_outcomes, failing_rows
from varve.operators.frames import literal_frame
from varve.operators.graph import breadth_first_search, find_reachable_nodes, find_roots
from varve.operators.lookup import flag_registered, lookup
from varve.operators.profile import (
    describe_numeric,
    duplicate_count,
    estimate_distinct,
    null_counts,
)
from varve.operators.ranking import preview, rank_all, running_total
from varve.scratch import AppendOnlyStagingTable


@pytest.fixture
def pairs(spark):
    return literal_frame(
        spark,
        [("a", 2), ("a", None), ("a", 2), ("b", 1), (None, 5), ("", 0)],
        "k string, v int",
    )


def test_deduplicate_keeps_one_row_per_key_and_sorts_nulls_first(pairs):
    assert to_sorted_rows(deduplicate_keep_first(pairs, ["k"], ["v"])) == [
        (None, 5),
        ("", 0),
        ("a", None),
        ("b", 1),
    ]
    assert to_sorted_rows(deduplicate_keep_last(pairs, ["k"], ["v"])) == [
        (None, 5),
        ("", 0),
        ("a", 2),
        ("b", 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_threshold_matches_plain_join(
    spark, pairs, monkeypatch, how
):
    lookup_df = literal_frame(
        spark, [("a", "first"), ("z", "unused")], "k string, name string"
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    assert_tables_equal(
        lookup(pairs, lookup_df, "k", how), pairs.join(lookup_df, "k", how)
    )


def test_flag_registered_ignores_duplicate_and_blank_registry_keys(pairs):
    flagged_df = flag_registered(
        pairs, "k", pairs.filter("k IS DISTINCT FROM 'b'"), "k", "known"
    )
    assert to_sorted_rows(flagged_df, "k", "known") == [
        (None, False),
        ("", False),
        *[("a", True)] * 3,
        ("b", False),
    ]


def test_null_rule_result_is_failure_in_counts_and_quarantine(pairs):
    rules = {"has_key": F.col("k") != "", "is_small": F.col("v") < 5}
    assert to_sorted_rows(count_outcomes(pairs, rules)) == [
        ("has_key", 1, 4, 2),
        ("is_small", 2, 4, 2),
    ]
    reasons = to_sorted_rows(failing_rows(pairs, rules, "why"), "k", "why")
    assert reasons == [(None, "has_key | is_small"), ("", "has_key"), ("a", "is_small")]


def test_upsert_uses_null_safe_equality_and_overwrites_with_null(spark):
    target_df = literal_frame(
        spark, [("same", None), ("changed", 1), ("old", 1)], "k string, v int"
    )
    source_df = literal_frame(
        spark, [("same", None), ("changed", None), ("new", 2)], "k string, v int"
    )
    assert to_sorted_rows(upsert(target_df, source_df, ["k"])) == [
        ("changed", None, "updated"),
        ("new", 2, "inserted"),
        ("old", 1, "kept"),
        ("same", None, "unchanged"),
    ]


def test_comparisons_and_profiles_count_duplicate_rows(pairs):
    assert to_sorted_rows(diff_rows(pairs.distinct(), pairs)) == [("a", 2, -1)]
    assert to_sorted_rows(duplicate_count(pairs)) == [(6, 5, 1, 1)]
    assert to_sorted_rows(row_counts({"all": pairs, "none": pairs.limit(0)})) == [
        ("all", 6),
        ("none", 0),
    ]
    assert to_sorted_rows(
        reconcile_counts({"check": ([pairs, pairs], pairs.distinct())})
    ) == [("check", 12, 5, 7)]
    assert to_sorted_rows(null_counts(pairs)) == [
        ("k", "string", 6, 1, 5),
        ("v", "int", 6, 1, 5),
    ]


def test_preview_filters_sorts_and_limits_rows(pairs):
    assert preview(pairs, 2, [F.desc("k"), "v"], {"k": ["a", "b"]}).collect() == [
        ("b", 1),
        ("a", None),
    ]
    assert preview(pairs, 100).count() == 6
    with pytest.raises(InvalidRequestError):
        preview(pairs, -1)


def test_running_totals_and_ranks_continue_across_range_partitions(
    spark, setting, monkeypatch
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300).withColumn("group", F.col("id") % 2)
    expected = [
        pair
        for ids in (range(0, 300, 2), range(1, 300, 2))
        for pair in zip(ids, itertools.accumulate(ids))
    ]
    assert to_sorted_rows(
        running_total(df, ["id"], F.col("id"), "sum", by=["group"]), "id", "sum"
    ) == sorted(expected)

    single_task_df = rank_all(df, [F.desc("id")], "rank", at_most=300)
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 10)
    assert_tables_equal(
        rank_all(df, [F.desc("id")], "rank", at_most=300), single_task_df
    )


def test_describe_matches_numpy(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = np.random.default_rng(1).normal(1e9, 3, 502).round(1)
    rows = [(float(value), None, None, "text") for value in values] + [
        (float("nan"), 4, None, None)
    ]
    stats_df = describe_numeric(
        literal_frame(
            spark, rows, "`many.values` double, one int, none int, label string"
        )
    )
    multi_value_stats, all_null_stats, single_value_stats = to_sorted_rows(stats_df)
    expected = (
        502,
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert multi_value_stats[1:] == pytest.approx(expected, rel=0, abs=1e-5)
    assert all_null_stats == ("none", 0, *[None] * 7)
    assert single_value_stats == ("one", 1, 4, None, 4, 4, 4, 4, 4)


def test_estimate_distinct_distinguishes_null_positions_and_empty_strings(spark):
    rows = [
        ("f", "x", None),
        ("f", None, "x"),
        ("f", "x", ""),
        ("f", "", "x"),
        ("g", "x", None),
        ("g", None, None),
    ]
    estimates_df = estimate_distinct(
        literal_frame(spark, rows, "file string, a string, b string"),
        "file",
        {"n": "ab"},
    )
    assert to_sorted_rows(estimates_df) == [(None, 6, 5), ("f", 4, 4), ("g", 2, 2)]


def test_bfs_matches_reference_search_from_each_source(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(185, 199)]
    shared_successor_cycle_edges = [
        (200, 203),
        (201, 203),
        (202, 203),
        (203, 200),
        (203, 204),
        (204, 201),
    ]
    edges = (
        [(rng.randrange(186), rng.randrange(186)) for _ in range(450)]
        + chain_edges
        + shared_successor_cycle_edges
    )
    expected = []
    for start in range(205):
        visited, frontier, hops = set(), {start}, 0
        while frontier:
            expected += [(start, node, hops) for node in frontier]
            visited |= frontier
            frontier, hops = {
                dst for src, dst in edges if src in frontier
            } - visited, hops + 1

    result = breadth_first_search(
        literal_frame(spark, edges, "a bigint, b bigint"), spark.range(205)
    )
    assert to_sorted_rows(result.pairs()) == sorted(expected)
    counts = Counter((start, hops) for start, _, hops in expected)
    assert to_sorted_rows(result.counts()) == sorted(
        (*key, count) for key, count in counts.items()
    )


def test_bfs_traverses_long_cycle_and_writes_each_node_once(spark, monkeypatch):
    written_dfs = []
    original_add = AppendOnlyStagingTable.add
    monkeypatch.setattr(
        AppendOnlyStagingTable,
        "add",
        lambda *args: written_dfs.append(original_add(*args)) or written_dfs[-1],
    )
    result = breadth_first_search(
        spark.range(30).select("id", (F.col("id") + 1) % 30), spark.range(1)
    )
    assert to_sorted_rows(result.pairs(), "node", "hops") == [
        (node, node) for node in range(30)
    ]
    assert sum(df.count() for df in written_dfs) == 30


def test_reachable_nodes_are_deduplicated(spark):
    edges_df = literal_frame(
        spark, [(0, 2), (1, 2), (2, 0), (3, 2), (2, 4)], "a bigint, b bigint"
    )
    assert to_sorted_rows(find_reachable_nodes(edges_df, spark.range(2))) == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]


def test_bfs_avoids_row_explosion_at_hub_node(spark):
    spokes_df = spark.range(1, 1281)
    edges_df = spokes_df.select("id", F.lit(0)).union(spokes_df.select(F.lit(0), "id"))
    result = breadth_first_search(edges_df, spokes_df)
    assert result.counts().agg(F.sum("nodes")).first()[0] == 1280 * 1281
    assert result.reached.count() == 1281


def test_roots_are_found_at_any_depth(spark):
    parent_edges = [(node, node - 1) for node in range(1, 70)] + [(100, 5), (201, 200)]
    expected = [(node, 0, node) for node in range(1, 70)] + [(100, 0, 6), (201, 200, 1)]
    assert (
        to_sorted_rows(
            find_roots(literal_frame(spark, parent_edges, "node int, parent int"))
        )
        == expected
    )
