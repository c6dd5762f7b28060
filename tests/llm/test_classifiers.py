"""Tests for the quality and toxicity classifiers. All low-quality and toxic texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    collect_document_rows,
    make_edge_case_rows,
    generate_text,
)
from varve.llm.labellers import ABSTAIN, BAD, GOOD, LabelModel
from varve.llm.quality import drop_low_quality, score_quality, train_quality_model
from varve.llm.sampling import SampleLimit, sample_texts
from varve.llm.toxicity import score_toxicity, train_toxicity_model


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 80).split()
    variants = [
        "$$$ ".join(words),
        " | ".join(words),
        " ".join(words[:1] * 80),
        "!! ".join(words[:20] * 4).upper(),
    ]
    return variants[seed % 4]


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join(
        [
            generate_text(seed, 40),
            *random.Random(seed).choices(insults, k=3),
            generate_text(-seed, 40),
        ]
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.95, 0.9, 0.85, 0.97, 0.6])
    specificity = np.array([0.7, 0.6, 0.7, 0.5, 0.65, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 6)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *sensitivity, *specificity], abs=0.02
    )


def test_quality_filter_drops_low_quality_text_and_keeps_prose(spark):
    clean_rows = [(n, generate_text(n, 1 + n)) for n in range(200)]
    docs_df = make_documents_df(
        spark,
        clean_rows
        + [(n, generate_low_quality_text(n)) for n in range(200, 240)]
        + make_edge_case_rows(),
    )
    model = train_quality_model(docs_df)
    assert (
        model(pa.array([generate_low_quality_text(n) for n in range(300, 340)])).max()
        < 0.5
    )
    assert model(pa.array([generate_text(n, 60) for n in range(300, 340)])).min() > 0.5

    scores = score_quality(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (9000, 9001, 9002)] == [
        0,
        0,
        0,
    ]
    retained_rows = collect_document_rows(drop_low_quality(docs_df, model))
    assert [row for row in retained_rows if row[0] in range(9000)] == sort_rows(
        clean_rows
    )
    assert sort_rows(row[:1] for row in retained_rows) == sort_rows(
        row[:1] for row in scores if row.keep
    )


def test_quality_filter_keeps_all_rows_of_clean_corpus(spark):
    rows = [(n, generate_text(n, 1 + n).rstrip("." * (n % 2))) for n in range(200)]
    docs_df = make_documents_df(spark, rows)
    assert collect_document_rows(
        drop_low_quality(docs_df, train_quality_model(docs_df))
    ) == sort_rows(rows)


def test_toxicity_model_detects_unseen_misspellings(spark):
    insults = ["blockhead", "nincompoop", "dunderhead"]
    rows = [
        (n, generate_toxic_text(n, insults) if n % 5 == 0 else generate_text(n, 80))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (1, 0),
        (None, 1),
        (9000, 0),
        (777, 1),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    misspellings = ["Blockheadd", "nincompooop", "dunderheads"]
    assert (
        model(
            pa.array([generate_toxic_text(n, misspellings) for n in range(400, 430)])
        ).min()
        > 0.5
    )
    assert model(pa.array([generate_text(n, 80) for n in range(400, 430)])).max() < 0.5

    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert sorted(row.doc_id for row in scores if row.predicted) == list(
        range(0, 300, 5)
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    single_row_df = make_documents_df(spark, [(1, "word")])
    quality_model = train_quality_model(empty_df)
    toxicity_model = train_toxicity_model(
        single_row_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert (
        score_quality(empty_df, quality_model).collect()
        == score_toxicity(empty_df, toxicity_model).collect()
        == []
    )
    assert tuple(score_quality(single_row_df, quality_model).first()) == (1, 0.5, True)
    assert tuple(score_toxicity(single_row_df, toxicity_model).first()) == (1, 0.5, 1)


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    texts_df = make_documents_df(
        spark, [(n, f"{n % 100:010}") for n in range(300)] + [(1, "x" * 999)]
    ).select("text")
    assert sample_texts(texts_df, SampleLimit(rows=7, text_bytes=1000)).count() == 7
    first, second = (
        sample_texts(texts_df.repartition(n), SampleLimit(50, 205)).collect()
        for n in (1, 5)
    )
    assert len(set(first)) == 20 and sorted(first) == sorted(second)


def test_toxicity_model_is_independent_of_batching(spark, setting):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, ["blockhead", "dunderhead"])
                if n % 5 == 0
                else generate_text(n, 80)
            ),
        )
        for n in range(100)
    ]
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    vectors = []
    for num_partitions in ("1", "5"):
        setting("spark.sql.shuffle.partitions", num_partitions)
        vectors.append(
            train_toxicity_model(make_documents_df(spark, rows), labels_df).vectors
        )
    assert np.array_equal(*vectors)
