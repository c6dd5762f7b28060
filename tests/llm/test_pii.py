"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import random
import re

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    collect_document_rows,
    make_edge_case_rows,
    generate_text,
)
from varve.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


SEED_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text: str) -> list[tuple]:
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in SEED_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def test_seed_spans_are_valid_leftmost_matches(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(55) ",
        "😀",
        "é",
        "0",
        "0255",
        "256",
        "1.2.3.4",
        "555-0100",
    ]
    parts += ["4111 1111 1111 1111", "4111111111111112", "\n"]
    rows = [(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(300)]
    rows += [rows[0], (None, rows[1][1]), (300, "é a@b.example or 1.2.3.4, " * 10_000)]
    repetitive_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a." * 50_000 + "_",
    ]
    rows_without_pii = [*make_edge_case_rows(), *enumerate(repetitive_texts, 400)]
    results = find_personal_data(
        make_documents_df(spark, rows + rows_without_pii)
    ).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind in SEED_RULES])
        for row in results
    ]
    expected = [(doc_id, find_seed_spans(text)) for doc_id, text in rows] + [
        (doc_id, []) for doc_id, _ in rows_without_pii
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert {span[0] for _, spans in actual for span in spans} == set(SEED_RULES)


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    lines = [f"Call me at +1 555 010 00{n:02}" for n in range(30)]
    lines += [f"call me at 555-02{n:02}" for n in range(4)]
    lines += [f"my pager: 555-02{n:02}" for n in range(4)] * 4 + ["my pager: 555-0399"]
    lines += [f"the 10.0.0.{n}" for n in range(30)] + [
        "the 2024-01-31",
        "call me at home",
    ]
    rows = [
        (n, f"{generate_text(n, 20)} {line} {generate_text(-n - 1, 5)}")
        for n, line in enumerate(lines)
    ]

    def discover_identifiers(iterations: int) -> set[str]:
        results = find_personal_data(
            make_documents_df(spark, rows), BootstrapConfig(iterations=iterations)
        ).collect()
        return {
            rows[row.doc_id][1][span.start : span.end]
            for row in results
            for span in row.spans
            if span.pattern
        }

    seed_pattern_matches = {f"555-02{n:02}" for n in range(4)}
    assert discover_identifiers(1) == seed_pattern_matches
    assert discover_identifiers(3) == seed_pattern_matches | {"555-0399"}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_redactions = {
        "é😀 a@b.example, 1.2.3.4 ü": "é😀 [EMAIL], [IP] ü",
        "x@10.0.0.1": "[EMAIL]",
        "😀 a@b.example\r\n" * 30_000
        + "é" * 999: "😀 [EMAIL]\r\n" * 30_000
        + "é" * 999,
        "é" * 249 + "1.2.3.4": "é" * 249 + "[IP]",
        "+1 555 0100 1.2.3.4.example@a.b end": "[PHONE] end",
        "4111-1111-1111-1111 or 4111111111111112": "[CARD] or 4111111111111112",
    }
    rows = make_edge_case_rows() + [
        (doc_id, text) for text in expected_redactions for doc_id in (1, 1, None)
    ]
    expected = [(doc_id, expected_redactions.get(text, text)) for doc_id, text in rows]
    assert collect_document_rows(
        redact_personal_data(make_documents_df(spark, rows))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
