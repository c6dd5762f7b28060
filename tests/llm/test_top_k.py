import math

import numpy as np
import pytest

from tests.llm.corpus import sort_rows
from varve.llm.top_k import _Shard, build_index, quantise_embeddings, search


def vectors(spark, rows):
    schema = "vec_id bigint, embedding array<double>, vector string"
    return quantise_embeddings(
        spark.createDataFrame([(*row, "mine") for row in rows], schema)
    )


def compute_top_k_brute_force(rows: list[tuple], k: int) -> list[tuple]:
    quantised_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in embedding))
        for vec_id, embedding in rows
    ]
    expected = []
    for query_id, query in {row for row in quantised_rows if row[0] % 10 == 0}:
        candidates = [row for row in quantised_rows if row[0] != query_id]
        scored = sorted(
            (-sum(map(math.prod, zip(query, candidate))), vec_id)
            for vec_id, candidate in candidates
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sort_rows(expected)


@pytest.mark.parametrize(
    "shard_values, queries_per_block", [(1 << 20, 2048), (900, 16)]
)
def test_results_match_brute_force(spark, shard_values, queries_per_block):
    rng = np.random.default_rng(0)
    rows = list(enumerate(rng.normal(0, 0.25, (600, 16)).tolist()))
    rows += [(vec_id, rows[10][1]) for vec_id in range(600, 640)] + [rows[10], rows[11]]
    rows += [
        (650, [0.0] * 16),
        (660, []),
        (670, [0.5, -0.001]),
        (680, [-0.3] * 20),
        (690, [1e5, -1e5]),
    ]
    invalid_rows = [
        (700, None),
        (710, [None, 1.0]),
        (720, [math.nan]),
        (730, [-math.inf]),
        (740, [1e30]),
        (None, [9.0]),
    ]
    vectors_df = vectors(spark, rows + invalid_rows)
    results_df = search(
        build_index(vectors_df.coalesce(2), shard_values),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        queries_per_block,
    )
    assert sort_rows(results_df.collect()) == compute_top_k_brute_force(rows, 5)


def test_score_bound_prunes_most_vectors(spark):
    embeddings = np.random.default_rng(1).normal(0, 0.125, (3000, 64))
    shard = _Shard(
        build_index(vectors(spark, enumerate(embeddings.tolist())).coalesce(1))
        .toArrow()
        .to_struct_array()[0]
    )
    assert (
        5
        <= len(
            shard.possible_members(
                np.floor(256 * embeddings[0]).astype(int), np.arange(1, 3000), 5
            )
        )
        <= 300
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(0, []), (1, [])], [(0, [1.0]), (1, [-1.0]), (2, [0.0])]],
)
def test_handles_fewer_than_k_rows(spark, rows):
    vectors_df = vectors(spark, rows)
    assert sort_rows(
        search(build_index(vectors_df), vectors_df.filter("vec_id = 0"), 5).collect()
    ) == compute_top_k_brute_force(rows, 5)
