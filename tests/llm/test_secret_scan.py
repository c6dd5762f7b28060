"""Secret scanning tests. All credentials are synthetic, generated with a seeded RNG."""

import random
import string

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from varve.llm.secret_scan import (
    build_corpus_dictionary,
    find_candidates,
    classify_candidates,
    train_secret_filter,
)

WORDS = (
    "default example service connection manager replace value before running".split()
)
REVIEWED_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def snippet(seed: int) -> tuple[int, str, str, bool]:
    """Build a labelled document with one candidate. Each false positive differs from a secret in only one respect."""
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
    )
    digest = rng.randbytes(20).hex()
    placeholder = "".join(rng.sample(WORDS, 3))
    line, path, is_secret = [
        (f'api_key = "{key}"', "src/app.py", True),
        (f'api_key = "{key}"', "tests/fixtures.py", False),
        (f'token = "{digest}"', "src/app.py", True),
        (f'commit = "{digest}"', "src/app.py", False),
        (
            f'password = "{"".join(rng.choices(string.ascii_lowercase, k=len(placeholder)))}"',
            "src/app.py",
            True,
        ),
        (f'password = "{placeholder}"', "src/app.py", False),
    ][seed % 6]
    return (
        seed,
        f"{generate_text(seed, 5)}\n{line}\n{generate_text(-seed, 5)}",
        path,
        is_secret,
    )


def test_random_forest_filters_false_positives_on_held_out_findings(spark):
    # Using an Observation makes the session non-serializable, so the model must not reference it.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    schema = "doc_id bigint, text string, file string, is_secret boolean"
    documents_df = spark.createDataFrame(map(snippet, range(900)), schema)
    candidates_df = find_candidates(documents_df, path_column="file")
    reviewed_df = candidates_df.filter("doc_id < 600").join(
        documents_df.select("doc_id", "is_secret"), "doc_id"
    )
    edge_cases_df = spark.createDataFrame(
        [(None, None, None, None, False), ("x", "", "", "", None)], REVIEWED_SCHEMA
    )
    model = train_secret_filter(
        reviewed_df.unionByName(edge_cases_df, allowMissingColumns=True),
        WORDS,
        max_findings=500,
    )
    predictions = classify_candidates(
        candidates_df.filter("doc_id >= 600"), model
    ).collect()
    assert len(predictions) == 300
    assert sum(row.is_secret == snippet(row.doc_id)[3] for row in predictions) >= 297
    assert [
        row[:3]
        for row in classify_candidates(
            find_candidates(make_documents_df(spark, make_edge_case_rows())), model
        ).collect()
    ] == [(9009, 0, 100_000)]


def test_candidates_have_code_point_offsets_in_every_row(spark):
    text = "😀 pwd: 'made-up!' db://me:invented@host abcdefgh12345678 short"
    candidates = find_candidates(
        make_documents_df(spark, [(1, text), (1, text), (None, text)])
    ).collect()
    expected_values = ["made-up!", "invented", "abcdefgh12345678"]
    assert sort_rows((row.doc_id, row.value) for row in candidates) == sort_rows(
        (n, v) for n in (1, 1, None) for v in expected_values
    )
    assert all(
        text[row.start : row.end] == row.value
        and text[: row.start].endswith(row.before)
        for row in candidates
    )


def test_dictionary_breaks_ties_alphabetically(spark):
    documents_df = make_documents_df(
        spark, [(1, "Zoo zoo bee ant of of of x1x"), (2, None)]
    )
    assert build_corpus_dictionary(documents_df, 2) == ["zoo", "ant"]


def test_keeps_all_candidates_without_training_data(spark):
    model = train_secret_filter(
        spark.createDataFrame([], REVIEWED_SCHEMA),
        build_corpus_dictionary(make_documents_df(spark, [])),
    )
    assert (
        classify_candidates(
            find_candidates(make_documents_df(spark, [])), model
        ).collect()
        == []
    )
    assert (
        classify_candidates(
            find_candidates(make_documents_df(spark, [(1, "a" * 16)])), model
        )
        .first()
        .is_secret
    )
