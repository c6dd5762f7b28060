import random
import re

import pytest

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    collect_document_rows,
    make_edge_case_rows,
    generate_text,
)
from varve.llm.decontamination import (
    AUTOMATON_CHARACTERS,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 30), "Forty-two é"),
    (10, generate_text(101, 15), None),
    (2, generate_text(102, 10), "?!"),
    (2, generate_text(102, 10), ""),
    (None, generate_text(103, 12), None),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string, answer string")


def find_word_matches(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def find_contamination_brute_force(doc_id: int | None, text: str | None) -> tuple:
    matches = find_word_matches(text)
    hit_positions = set()
    matched_item_ids = set()
    words = [match[0] for match in matches]
    for item_id, *fields in BENCHMARK_ITEMS:
        for field in fields:
            item_words = [match[0] for match in find_word_matches(field)]
            size = min(len(item_words), 10)
            ngrams = {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            }
            for start in range(len(words) if item_words else 0):
                if tuple(words[start : start + size]) in ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
    spans = zip(
        sorted(pos for pos in hit_positions if pos - 1 not in hit_positions),
        sorted(pos for pos in hit_positions if pos + 1 not in hit_positions),
    )
    passages = [
        (first, last - first + 1, matches[first].start(), matches[last].end())
        for first, last in spans
    ]
    return (
        doc_id,
        len(words),
        sorted(str(matched_id) for matched_id in matched_item_ids - {None}),
        passages,
    )


@pytest.mark.parametrize("automaton_characters", [AUTOMATON_CHARACTERS, 700])
def test_passages_match_brute_force_ngram_search(spark, automaton_characters):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for doc_id in range(100):
        parts = []
        for item in rng.sample(BENCHMARK_ITEMS, 2):
            excerpt = item[1].split()[rng.randrange(3) :][: rng.randrange(8, 25)]
            parts += [
                rng.choice(["😀 ", "x", "", " FORTY two é! "]),
                rng.choice([" ", " -\n"]).join(excerpt),
                " ",
            ]
        rows.append((doc_id, "".join(parts).replace("the", "The")))
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark),
        ["text", "answer"],
        10,
        automaton_characters,
    )
    actual = sort_rows(
        (*row[:3], list(map(tuple, row.passages))) for row in result_df.collect()
    )
    assert actual == sort_rows(find_contamination_brute_force(*row) for row in rows)
    assert ["1", "10", "2"] in [row[2] for row in actual]


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [
        (1, f"See: {BENCHMARK_ITEMS[2][1]}"),
        (None, BENCHMARK_ITEMS[4][1]),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, contaminated_rows + make_edge_case_rows()),
        make_benchmark_df(spark),
    )
    assert collect_document_rows(clean_df) == sort_rows(make_edge_case_rows())


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect() == [(1, 2, [], [])]
