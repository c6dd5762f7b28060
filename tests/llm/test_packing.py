import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from varve.llm import tokenizing
from varve.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from varve.llm.packing_plan import enumerate_exact_packings, fit_repeats, plan_windows
from varve.llm.tokenizing import WordwiseEncoder


def definition(name: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_wordwise_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 50_000)
    rng = random.Random(0)
    parts = [
        *"    \n\t\r\x1c\x00\x85\xa0 ᠎   　'sa1.àé😀",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)]
    encoder = WordwiseEncoder(definition(name))
    tokenizer = Tokenizer.from_str(definition(name))
    # Later batches contain both cached and evicted words.
    for batch in (
        [""],
        ["a"],
        ["a"],
        *(texts[start : start + 500] for start in range(0, 5000, 500)),
        [""],
    ):
        token_ids, offsets = encoder.encode(pa.array(["skipped", *batch])[1:])
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]


def test_packs_each_token_once_with_little_padding(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(definition())
    rows = (
        [(n, generate_text(n, rng.randrange(1, 700))) for n in range(400)]
        + [(1, "copy")] * 200
        + make_edge_case_rows()
    )
    rows.append((500, " a" * 2047))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(token_ids), *token) for token in enumerate(token_ids)
        )

    packed_df = pack_documents(make_documents_df(spark, rows))
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    tokens = (
        (chunk.doc_id, chunk.doc_tokens, *token)
        for chunk in chunks
        for token in enumerate(chunk.ids, chunk.start)
    )
    assert Counter(tokens) == expected
    assert all(
        chunk.ids_crc32 == zlib.crc32(np.array(chunk.ids, "<u4")) for chunk in chunks
    )
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        assert sequences[chunk.sequence_id][chunk.offset :][: chunk.length] == chunk.ids
        token_counts[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(token_counts.values()) <= 2048
    )
    assert all(
        len(token_ids)
        == (token_counts[n] if token_counts[n].bit_count() == 1 else 2048)
        for n, token_ids in sequences.items()
    )
    assert token_counts.total() > 0.985 * 2048 * len(sequences)


@pytest.mark.parametrize("least_fill, sequences, pieces", [(0, 64, 64), (0.97, 33, 96)])
def test_chunks_over_half_sequence_length_are_split_only_if_allowed(
    spark, least_fill, sequences, pieces
):
    duplicates_df = make_documents_df(spark, [(1, " a" * 32)] * 64)
    chunks = pack_documents(
        duplicates_df, sequence_tokens=64, least_fill=least_fill
    ).collect()
    assert all(
        len(chunk.ids) == chunk.length and chunk.offset + chunk.length <= 64
        for chunk in chunks
    )
    assert (len({chunk.sequence_id for chunk in chunks}), len(chunks)) == (
        sequences,
        pieces,
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_exact_packings_are_integer_partitions_with_bounded_part_count():
    assert enumerate_exact_packings(5, 3).tolist() == [
        [5, 0, 0],
        [4, 1, 0],
        [3, 2, 0],
        [3, 1, 1],
        [2, 2, 1],
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 10**10), min_size=1, max_size=24),
    st.integers(1, 4),
)
def test_fit_is_optimal_and_plan_uses_each_chunk_once(counts, depth):
    histogram = np.array([0, *counts])
    packings = enumerate_exact_packings(len(counts), depth)
    packing_matrix = np.array(
        [np.bincount(packing, minlength=len(histogram))[1:] for packing in packings]
    )
    repeats = fit_repeats(packings, histogram)
    negative_gradient = (
        packing_matrix @ (histogram[1:] - repeats @ packing_matrix) / max(1, *counts)
    )
    assert (
        repeats.min() >= 0
        and negative_gradient.max() < 1e-6
        and np.allclose(negative_gradient[repeats > 0], 0, atol=1e-6)
    )

    planned_counts = np.zeros_like(histogram)
    for pattern in plan_windows(histogram, depth):
        assert sum(pattern.sizes.elements()) <= len(counts)
        np.add.at(planned_counts, list(pattern.sizes.elements()), pattern.repeats)
    assert planned_counts.tolist() == histogram.tolist()


def test_least_squares_finds_optimal_packing_missed_by_greedy():
    histogram = np.bincount([5, 4, 3, 3, 3, 2] * 1000, minlength=11)
    assert sum(pattern.repeats for pattern in plan_windows(histogram, 3)) == 2000
