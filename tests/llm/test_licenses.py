import random
import re

import pytest

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from varve.errors import InvalidRequestError
from varve.llm.license_templates import PHRASES, TEMPLATES
from varve.llm.licenses import BLOCK_WORDS, scan_licenses

LABELLED_TEMPLATES = [
    (label, text) for label, texts in TEMPLATES.items() for text in texts
]
LABELLED_TEMPLATES += [(label, phrase) for phrase, label in PHRASES.items()]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def scan_licenses_brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize(text)
    phrases = [(tokenize(phrase), label) for phrase, label in PHRASES.items()]
    mentions = [
        (start, label)
        for start in range(len(words))
        for phrase_words, label in phrases
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    bigrams, matches = list(zip(words, words[1:])), []
    for label, template in LABELLED_TEMPLATES:
        template_bigrams = set(zip(tokenize(template), tokenize(template)[1:]))
        for block_start in range(0, len(words), BLOCK_WORDS // 2):
            overlap = len(
                template_bigrams.intersection(
                    bigrams[block_start : block_start + BLOCK_WORDS]
                )
            )
            if 5 * overlap >= 4 * len(template_bigrams):
                matches.append(
                    (block_start, label, template, overlap / len(template_bigrams))
                )
    return doc_id, len(words), mentions, sorted(matches)


def collect_scan_results(spark, rows: list[tuple]) -> list[tuple]:
    results = scan_licenses(make_documents_df(spark, rows)).collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.mentions)), list(map(tuple, row.matches)))
        for row in results
    )


def test_finds_all_blocks_meeting_template_overlap_threshold(spark):
    rng, rows = random.Random(0), make_edge_case_rows()
    for doc_id in range(200):
        parts = []
        for _, template in rng.sample(LABELLED_TEMPLATES, 3):
            noisy_words = [
                word if rng.random() > 0.08 else "else" for word in template.split()
            ]
            parts += [
                generate_text(doc_id, rng.randrange(1, 90)),
                rng.choice([" ", "\n * "]).join(noisy_words),
            ]
        rows.append((doc_id, " ".join(parts)))
    rows += [
        (300, "MIT-License, mit\nLICENSE; submit license; mit licenseé; MİT license"),
        (301, "general public"),
    ]
    actual = collect_scan_results(spark, rows)
    assert actual == sort_rows(scan_licenses_brute_force(*row) for row in rows)
    assert {row[0]: row[2] for row in actual}[300] == [(0, "mit"), (2, "mit")]
    assert sum(0.8 <= match[3] < 1 for row in actual for match in row[3]) > 50


def test_empty_input_returns_no_rows(spark):
    assert collect_scan_results(spark, []) == []


def test_rejects_template_too_long_for_block(spark):
    with pytest.raises(InvalidRequestError):
        scan_licenses(
            make_documents_df(spark, []),
            templates={"long": [generate_text(0, BLOCK_WORDS)]},
        )
