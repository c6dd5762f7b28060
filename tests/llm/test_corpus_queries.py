"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import json
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from varve.errors import DestinationError
from varve.llm import queries
from varve.llm.__main__ import main
from varve.llm.tables import read_corpus_table
from varve.scratch import stage
from varve.sql_files import load_sql

BENCHMARK_QUESTION = generate_text(500, 20)


def write_corpus(data_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_benchmark_df(spark):
    return spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )


@pytest.mark.parametrize("name", ["benchmark_contamination", "nearest_vectors"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_tables_equal(
        getattr(queries, name)(spark, sample_dir), run_sql(load_sql(name), sample_dir)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.license_scan, "license_mentions"),
        (queries.jaccard_join, "jaccard_components"),
    ],
)
def test_sql_expressible_columns_match_reference_sql(
    spark, data_root, query, statement
):
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(load_sql(statement), data_dir)
    assert_tables_equal(query(spark, data_dir).select(*expected.column_names), expected)


def test_license_and_pii_summaries(spark, tmp_path):
    # The IP and email addresses are fake test data.
    rows = [
        (1, "MIT License, Apache License. All rights reserved. 1.2.3.4 a@b.example"),
        (2, None),
    ]
    data_dir = write_corpus(tmp_path, documents=make_documents_df(spark, rows))
    assert sort_rows(queries.license_scan(spark, data_dir).collect()) == [
        (1, 14, 2, 0, 2, "apache,mit", "apache,mit,proprietary", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    spans = "email:58:69,ip:50:57"
    assert sort_rows(queries.personal_data(spark, data_dir).collect()) == [
        (1, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_cli_writes_query_result(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, BENCHMARK_QUESTION), (2, None)])
    data_dir = write_corpus(
        tmp_path, documents=docs_df, benchmark=make_benchmark_df(spark)
    )
    main(
        ["benchmark_contamination", "--data", data_dir, "--output", f"{tmp_path}/out"],
        spark,
    )
    output_df = spark.read.parquet(f"{tmp_path}/out").select("doc_id", "n_hit")
    assert sort_rows(output_df.collect()) == [(1, 20), (2, 0)]


def test_cli_accepts_reviewed_secrets(spark, tmp_path):
    # The password is fake test data.
    reviewed_df = spark.createDataFrame(
        [], "value string, before string, after string, path string, is_secret boolean"
    )
    data_dir = write_corpus(
        tmp_path,
        documents=make_documents_df(spark, [(1, "pwd: 'made-up!'")]),
        reviewed=reviewed_df,
    )
    path_args = [
        "--data",
        data_dir,
        "--reviewed",
        f"{data_dir}/reviewed.parquet",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["secret_findings", "--path-column", "path", *path_args], spark)
    assert [row[:3] for row in spark.read.parquet(path_args[-1]).collect()] == [
        (1, 6, 14)
    ]


def test_quality_predictions_match_unseen_labels(spark, sample_dir):
    joined_df = queries.quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        joined_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05


def test_toxicity_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scores_df = stage(queries.toxicity_scores(spark, data_dir))
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            row.predicted for row in rows if row.held_out and row.toxic == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)

    flipped_df = scores_df.join(labels_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_dir = write_corpus(
        tmp_path,
        documents=read_corpus_table(spark, data_dir, "documents"),
        labels=flipped_df,
    )
    assert_tables_equal(queries.toxicity_scores(spark, flipped_dir), scores_df)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    # The low-quality texts and the email address are fake test data.
    rows = [(n, generate_text(n, 150)) for n in range(60)] + [
        (n, "### ".join(generate_text(n, 60).split())) for n in range(60, 70)
    ]
    rows += [
        (70, rows[0][1]),
        (71, f"{rows[1][1]} More."),
        (72, f"{generate_text(72, 50)} {BENCHMARK_QUESTION}"),
    ]
    rows += [
        (73, f"{generate_text(73, 50)} Write to a@b.example now."),
        *make_edge_case_rows(),
    ]
    source_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    data_dir = write_corpus(
        tmp_path, documents=source_df, benchmark=make_benchmark_df(spark)
    )
    stage_inputs = []

    def spy_on_stage(stage_fn):
        def wrapper(spark, docs, data_dir):
            assert docs.dtypes == source_df.dtypes
            stage_inputs.append(docs.collect())
            return stage_fn(spark, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    ids = [
        {row.doc_id for row in input_rows if row.doc_id in range(100)}
        for input_rows in stage_inputs
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(60, 70)),
        {70, 71},
        {72},
        set(),
    ]
    assert [row.text[-12:] for row in stage_inputs[-1] if row.doc_id == 73] == [
        "[EMAIL] now."
    ]
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1])
    assert sort_rows(chunk[:1] for chunk in chunks if chunk.start == 0) == sort_rows(
        row[:1] for row in stage_inputs[-1]
    )


def test_failed_pipeline_resumes_after_last_committed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    docs_df = make_documents_df(
        spark, [(1, generate_text(1, 50)), (2, BENCHMARK_QUESTION), (3, None)]
    )
    data_dir = write_corpus(
        tmp_path, documents=docs_df, benchmark=make_benchmark_df(spark)
    )
    path_args = ["--stages", f"{tmp_path}/stages", "--output", f"{tmp_path}/sequences"]

    def failing_stage(spark, docs, data_dir):
        return docs.filter("assert_true(doc_id != 3, 'stopped on purpose') IS NULL")

    def run_pipeline(first_stage, last_stage, data_dir=data_dir):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("decontamination", first_stage), ("packing", last_stage)],
        )
        corpus_pipeline.main(["--data", data_dir, *path_args], spark)

    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline(corpus_pipeline.drop_benchmark_leaks, failing_stage)
    run_pipeline(failing_stage, corpus_pipeline.pack_sequences)
    assert json.loads(capsys.readouterr().out) == {"decontamination": 2, "packing": 2}
    assert [
        len(row.piece_lengths) for row in spark.read.parquet(path_args[-1]).collect()
    ] == [2]
    with pytest.raises(DestinationError):
        run_pipeline(
            failing_stage,
            failing_stage,
            write_corpus(tmp_path / "other", documents=docs_df),
        )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=make_documents_df(spark, []),
        benchmark=make_benchmark_df(spark).limit(0),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
