import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    collect_document_rows,
    make_edge_case_rows,
    generate_text,
)
from varve.llm import jaccard, tables
from varve.llm.components import connected_components
from varve.llm.jaccard import (
    SimilarityConfig,
    _PrefixJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from varve.operators import sizing
from varve.scratch import stage


def make_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs_brute_force(
    rows: list[tuple], similarity: SimilarityConfig
) -> dict[tuple[int, int], Fraction]:
    shingles = [make_shingles(text, similarity.shingle_words) for _, text in rows]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingles[a] and shingles[b]
    )
    overlaps = {(a, b): len(shingles[a] & shingles[b]) for a, b in pairs}
    scores = {
        (a, b): Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(similarity.threshold))
    }


def compute_expected_groups(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    labels = list(range(len(rows)))
    for a, b in find_similar_pairs_brute_force(rows, similarity):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    group_sizes, expected = Counter(labels), []
    for (doc_id, text), doc_label in zip(rows, labels):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, labels)
            if label == doc_label and other_id is not None
        ]
        expected.append(
            (
                doc_id,
                len(make_shingles(text, similarity.shingle_words)),
                min(member_ids, default=None),
                group_sizes[doc_label],
            )
        )
    return sort_rows(expected)


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts through cumulative random edits, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for text_seed, length in enumerate([3, 6, 12, 30, 60, 120, 400]):
        variants = [generate_text(text_seed, length).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + length // 80)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randrange(2)] = [
                    f"W{rng.randrange(9)}"
                ] * rng.randrange(2)
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(2, 0.9)])
def test_groups_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(1) + make_edge_case_rows()
    actual = near_duplicate_groups(make_documents_df(spark, rows), similarity).collect()
    assert sort_rows(actual) == compute_expected_groups(rows, similarity)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    rows = generate_near_duplicates(2)
    similarity = SimilarityConfig(3, 0.6)
    edges_df, members_df = find_similar_pairs(
        make_documents_df(spark, rows), similarity
    )
    text_keys = {row.doc_id: row.text_key for row in members_df.collect()}
    expected = {
        (*sorted([text_keys[a], text_keys[b]]), float(score))
        for (a, b), score in find_similar_pairs_brute_force(rows, similarity).items()
    }
    assert sort_rows(edges_df.collect()) == sort_rows(
        edge for edge in expected if edge[0] != edge[1]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    words = [f"w{n}" for n in range(14)]
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[:count]) for count in (14, 12, 10)
    )
    unrelated_text = generate_text(1, 20)
    null_id_text = generate_text(2, 20)
    expected_rows = [
        (1, eight_shingles),
        (3, six_shingles),
        (4, unrelated_text),
        (5, ""),
        (5, ""),
        (6, None),
        (None, null_id_text),
    ]
    duplicate_rows = [
        (2, ten_shingles),
        (None, ten_shingles),
        (4, unrelated_text),
        (7, unrelated_text.replace("the", "THE")),
        (None, null_id_text),
    ]
    assert collect_document_rows(
        drop_near_duplicates(make_documents_df(spark, duplicate_rows + expected_rows))
    ) == sort_rows(expected_rows)


@pytest.mark.parametrize(
    "fragments", [0, 196], ids=["alone", "behind fragments that become its pivots"]
)
def test_large_group_is_connected_with_few_comparisons_and_no_duplicate_pairs(
    spark, monkeypatch, fragments
):
    def verify_spy(join, pairs_df):
        compared_pairs.extend(pairs_df.select("a", "b").collect())
        return original_verify(join, pairs_df)

    compared_pairs = []
    original_verify = _PrefixJoin.verified
    monkeypatch.setattr(_PrefixJoin, "verified", verify_spy)
    words = generate_text(3, 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(600)
    ]
    fragment_rows = [(1000 + n, " ".join(words[n : n + 5])) for n in range(fragments)]
    actual = near_duplicate_groups(
        make_documents_df(spark, rows + fragment_rows)
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        n: n if n >= 1000 else 0 for n, _ in rows + fragment_rows
    }
    assert len(set(compared_pairs)) == len(compared_pairs) < 20 * len(rows)


def test_shuffle_and_salted_joins_produce_same_groups(spark, monkeypatch, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "COPIES_PER_TASK", 2)
    monkeypatch.setattr(tables, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(jaccard, "POSTINGS_PER_LOT", 3)
    monkeypatch.setattr(jaccard, "CROWDED_TOKEN", 6)
    rows = generate_near_duplicates(3)
    assert sort_rows(
        near_duplicate_groups(make_documents_df(spark, rows)).collect()
    ) == compute_expected_groups(rows, SimilarityConfig())


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_converges_quickly_on_long_chain(spark):
    nodes = random.Random(0).sample(range(500), 500)
    writes = []
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (700, 600), (600, 700), (800, 800)],
        "a bigint, b bigint",
    )
    roots_df = connected_components(edges_df, lambda df: writes.append(df) or stage(df))
    assert dict(roots_df.collect()) == {**dict.fromkeys(range(1, 500), 0), 700: 600}
    assert len(writes) <= 2 * 16
