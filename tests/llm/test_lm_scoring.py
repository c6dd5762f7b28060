import math
from collections import Counter

import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from varve.llm import counting, lm_scoring
from varve.llm.lm_scoring import PRIOR_WEIGHT, cross_entropy_difference


def compute_scores_brute_force(
    rows: list[tuple], target_ids: set[int], vocabulary_size: int
) -> list[tuple]:
    doc_tokens = [
        ["end", *(text or "").encode().lower().split(), "end"] for _, text in rows
    ]
    target_mask = [doc_id in target_ids for doc_id, _ in rows]
    assert vocabulary_size == pytest.approx(len(set().union(*doc_tokens)), rel=0.05)

    def count_tokens(mask: list[bool]) -> int:
        return sum(
            len(tokens) - 1 for tokens, included in zip(doc_tokens, mask) if included
        )

    def compute_leave_one_out_loss(doc_index: int, mask: list[bool]) -> float:
        training_docs = [
            tokens for i, tokens in enumerate(doc_tokens) if mask[i] and i != doc_index
        ]
        unigram_counts = Counter(
            token for tokens in training_docs for token in tokens[1:]
        )
        bigram_counts = Counter(
            bigram for tokens in training_docs for bigram in zip(tokens, tokens[1:])
        )
        scale = count_tokens(target_mask) / max(count_tokens(mask), 1)
        total_tokens = unigram_counts.total()
        bits = 0
        for prev_token, token in zip(doc_tokens[doc_index], doc_tokens[doc_index][1:]):
            prior = (scale * unigram_counts[token] + 1) / (
                scale * total_tokens + vocabulary_size
            )
            smoothed_count = (
                scale * bigram_counts[prev_token, token] + PRIOR_WEIGHT * prior
            )
            bits -= math.log2(
                smoothed_count / (scale * unigram_counts[prev_token] + PRIOR_WEIGHT)
            )
        return bits / (len(doc_tokens[doc_index]) - 1)

    return [
        (
            len(doc_tokens[i]) - 1,
            compute_leave_one_out_loss(i, target_mask),
            compute_leave_one_out_loss(i, [True] * len(rows)),
        )
        for i in range(len(rows))
    ]


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.mark.parametrize("bucket_bytes", [counting.TEXT_BYTES_PER_BUCKET, 64])
def test_losses_match_brute_force(spark, monkeypatch, bucket_bytes):
    captured_sizes = []
    original_model_sizes = lm_scoring._model_sizes
    monkeypatch.setattr(
        lm_scoring,
        "_model_sizes",
        lambda blocks: captured_sizes.append(original_model_sizes(blocks))
        or captured_sizes[0],
    )
    monkeypatch.setattr(counting, "TEXT_BYTES_PER_BUCKET", bucket_bytes)
    rows = [(n, generate_text(n, 100 + n)) for n in range(20)] + make_edge_case_rows()
    target_ids = {*range(8), 9001, 9005}
    scored_rows = cross_entropy_difference(
        make_documents_df(spark, rows), ids(spark, [*target_ids, 1, None])
    ).collect()
    expected_scores = compute_scores_brute_force(
        rows, target_ids, captured_sizes[0].vocabulary
    )
    expected = sorted(
        (str(doc_id), *doc_scores)
        for (doc_id, _), doc_scores in zip(rows, expected_scores)
    )
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.target_loss, row.background_loss)
        for row in scored_rows
    )
    assert actual == [pytest.approx(row) for row in expected]
    assert all(
        row.score == row.target_loss - row.background_loss for row in scored_rows
    )
    assert all(row.in_target == (row.doc_id in target_ids) for row in scored_rows)


def test_held_out_in_domain_texts_score_lower(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 200)
                if n < 40
                else generate_text(n, 200).replace("a", "y")
            ),
        )
        for n in range(60)
    ]
    scored_df = cross_entropy_difference(
        make_documents_df(spark, rows), ids(spark, range(20))
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert max(scores[n] for n in range(20, 40)) < min(scores[n] for n in range(40, 60))


def test_handles_empty_corpus_and_empty_target_set(spark):
    assert (
        cross_entropy_difference(
            make_documents_df(spark, []), ids(spark, [1])
        ).collect()
        == []
    )
    assert (
        cross_entropy_difference(make_documents_df(spark, [(1, "a b")]), ids(spark, []))
        .first()
        .score
        == 0
    )
