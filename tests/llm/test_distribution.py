"""Tests for operator correctness under distributed execution: salted joins and task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from varve.llm import tables
from varve.llm.jaccard import near_duplicate_groups
from varve.llm.lm_scoring import cross_entropy_difference
from varve.llm.packing import pack_documents
from varve.llm.pii import find_personal_data
from varve.operators import sizing
from varve.scratch import stage


@pytest.mark.parametrize("hot_key", [0, 1], ids=["with a fact", "without one"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, setting, monkeypatch, hot_key
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "COPIES_PER_TASK", 500)
    monkeypatch.setattr(tables, "SAMPLED_SHARE", 0.1)
    skewed_df = spark.range(30_000, numPartitions=20).selectExpr(
        f"if(id % 3 = {hot_key}, {hot_key}, id) AS text_key"
    )
    joined_df = tables.join_by_text(
        skewed_df, spark.range(0, 30_000, 2).selectExpr("id AS text_key", "-id AS fact")
    )
    correct_count = F.count_if(F.expr("fact <=> if(text_key % 2 = 0, -text_key, NULL)"))
    partition_counts = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id().alias("task"))
        .agg(correct_count)
        .collect()
    ]
    assert (
        sum(partition_counts) == joined_df.count() == 30_000
        and max(partition_counts) < 7_000
    )


def pack_into_short_sequences(rows):
    return pack_documents(rows, sequence_tokens=64)


@pytest.mark.parametrize(
    "apply", [pack_into_short_sequences, find_personal_data, near_duplicate_groups]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, setting, monkeypatch, apply
):
    # The email addresses and the username are fake test data.
    rows = [(n, " a" * 32) for n in range(200)] + [
        (n, f"Write to user{n}@b.example") for n in range(200, 220)
    ]
    docs_df = stage(make_documents_df(spark, [*rows, (220, "Write to handle_77")]))
    expected = sort_rows(apply(docs_df).collect())
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    assert sort_rows(apply(docs_df).collect()) == expected


def score_against_the_first(rows):
    return cross_entropy_difference(rows, rows.filter("doc_id < 9"))


@pytest.mark.parametrize("apply", [pack_documents, score_against_the_first])
def test_results_are_unchanged_after_task_retry(spark, setting, apply):
    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            yield batch

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    docs_df = stage(
        make_documents_df(
            spark,
            [(n, generate_text(n, 50 + n)) for n in range(50)] + make_edge_case_rows(),
        )
    )
    flaky_df = docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)
    assert sort_rows(apply(flaky_df).collect()) == sort_rows(apply(docs_df).collect())
