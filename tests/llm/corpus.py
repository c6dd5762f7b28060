"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne ru ta vi so pe da ñe öl".split()
_STOP_WORDS = "the of and to in is".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    text_key score spans row words finding size rank start length in_target toxic block node root value path
    component_id prefix keep _salt copies piece ids
""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return (
        " ".join(
            generate_word() + rng.choice(["", "", "", "", "", ",", "."])
            for _ in range(num_words)
        ).rstrip(",.")
        + "."
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, a duplicate row, and two texts with the same ID."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, "İ 😀 Straße K"),
        (None, None),
        (None, generate_text(9004, 30)),
        (9005, generate_text(9005, 30)),
        (9005, generate_text(9005, 30)),
        (9006, generate_text(9006, 30)),
        (9006, generate_text(9007, 30)),
        (9008, generate_text(9008, 40_000)),
        (9009, "x" * 100_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_document_rows(result_df: DataFrame) -> list[tuple]:
    """Return sorted (doc_id, text) rows, asserting that the extra columns from `make_documents_df` are unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = result_df.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return sort_rows(row[:2] for row in rows)
