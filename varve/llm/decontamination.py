"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Both inputs are normalised to lower-case words separated by single spaces. The automaton indexes every sliding
window of words in the benchmark's questions and answers, and scans each document once.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import arrow_schema, map_slices
from varve.llm.tables import (
    attach_by_text,
    select_id_and_text,
    text_key,
    temp_column_name,
    whole_text,
)
from varve.llm.words import ALPHANUMERIC_WORD, NOT_ALPHANUMERIC, build_translation_table
from varve.operators.frames import union_all, with_columns_once
from varve.scratch import stage, workspace

WINDOW_WORDS = 10
# An automaton uses about 50 bytes of worker memory per character.
AUTOMATON_CHARACTERS = 6_000_000

_NORMALISATION_TABLE = build_translation_table(NOT_ALPHANUMERIC)
_WORD = re.compile(ALPHANUMERIC_WORD)
_FINDING_SCHEMA = """n_words bigint, item_ids array<string>,
    passages array<struct<first_word: bigint, words: bigint, start: bigint, end: bigint>>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_characters: int = AUTOMATON_CHARACTERS,
) -> DataFrame:
    """Return each document's `n_words`, the sorted benchmark `item_ids` it matches, and the matching `passages`.

    `benchmark` has `item_id` and the text columns in `fields`, such as a question and its answer. A field shorter
    than a window yields one window, and a field with no words yields none. Item ids are deduplicated; an item with
    a null id produces passages but is not listed. A passage is a maximal run of words covered by matching windows,
    reported in words and as `start` and exclusive `end` code point offsets into the original text. Adjacent windows
    merge into one passage.

    Null or empty texts have no passages, and long texts are not truncated. Every row gets its own result, including
    duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows, and an empty
    benchmark matches nothing.

    If the benchmark's windows exceed `automaton_characters`, they are sharded across several automata. Each one
    scans the documents, and the combined result is the same.
    """
    windows = _build_benchmark_windows(benchmark, fields, window_words)
    return _scan_documents(
        select_id_and_text(documents), windows, "finding", automaton_characters
    ).select("doc_id", "finding.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_characters: int = AUTOMATON_CHARACTERS,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a passage. All columns and rows with null text are kept."""
    finding_column = temp_column_name()
    scanned = _scan_documents(
        documents,
        _build_benchmark_windows(benchmark, fields, window_words),
        finding_column,
        automaton_characters,
    )
    return scanned.filter(F.size(F.col(finding_column).passages) == 0).drop(
        finding_column
    )


def _normalise_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_with_word_boundaries(words: list[bytes]) -> str:
    """Join words, decoding one character per byte, with a space around each so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return each distinct `window` with the `item_ids` that contain it."""

    def extract_windows(items: pa.RecordBatch) -> dict:
        word_lists = (
            _normalise_words(text.encode()) for text in items["text"].to_pylist()
        )
        windows = [
            [
                _join_with_word_boundaries(words[start : start + window_words])
                for start in range(max(len(words) - window_words + 1, bool(words)))
            ]
            for words in word_lists
        ]
        return {"item_id": items["item_id"], "windows": windows}

    texts = F.explode(F.array(*map(whole_text, fields))).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), texts)
    return (
        map_slices(items, extract_windows, "item_id string, windows array<string>")
        .select("item_id", F.explode("windows").alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _scan_documents(
    documents: DataFrame,
    windows: DataFrame,
    finding_column: str,
    automaton_characters: int,
) -> DataFrame:
    """Scan the documents for benchmark windows and add the result as `finding_column`."""
    with workspace(documents.sparkSession) as stager:
        windows = stager(windows)
        total_characters = (
            windows.agg(F.sum(F.length("window") + F.size("item_ids"))).first()[0] or 1
        )
        num_shards = math.ceil(total_characters / automaton_characters)
        *other_shards, last_shard = (
            windows.filter(F.pmod(F.xxhash64("window"), num_shards) == shard_id)
            for shard_id in range(num_shards)
        )
        if not other_shards:
            return documents.withColumn(
                finding_column, _match_windows(last_shard, _null_finding())
            )
        joined, previous_column = attach_by_text(
            documents, stage(_find_matches_by_text(documents, other_shards))
        )
        return joined.withColumn(
            finding_column, _match_windows(last_shard, F.col(previous_column))
        ).drop(previous_column)


def _find_matches_by_text(
    documents: DataFrame, shards: Sequence[DataFrame]
) -> DataFrame:
    """Return `item_ids` and `passages` for texts that match any shard. Each task loads at most one automaton."""
    keyed_documents = documents.select(text_key(whole_text()).alias("text_key"), "text")

    def match_shard(shard: DataFrame) -> DataFrame:
        matched = with_columns_once(
            keyed_documents, {"found": _match_windows(shard, _null_finding())}
        ).filter("size(found.passages) > 0")
        return matched.select("text_key", "found").distinct()

    aggregations = (
        F.flatten(F.collect_list(F.col("found")[name])).alias(name)
        for name in ("item_ids", "passages")
    )
    return union_all(map(match_shard, shards)).groupBy("text_key").agg(*aggregations)


def _null_finding() -> Column:
    return F.lit(None).cast(f"struct<{_FINDING_SCHEMA}>")


def _match_windows(windows: DataFrame, previous_finding: Column) -> Column:
    """Match each text against `windows` and merge the result with its `previous_finding`."""
    broadcast_windows = windows.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in windows.collect()]
    )
    finding_type = pa.struct(arrow_schema(_FINDING_SCHEMA))

    @F.arrow_udf(_FINDING_SCHEMA)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for window, item_ids in broadcast_windows.value:
            automaton.add_word(window, (window.count(" ") - 1, tuple(item_ids)))
        automaton.make_automaton()
        for texts, findings in batches:
            pairs = zip(texts.cast(pa.large_binary()), findings.to_pylist())
            yield pa.array(
                [
                    _build_finding(automaton, text.as_py(), previous)
                    for text, previous in pairs
                ],
                finding_type,
            )

    return search(whole_text(), previous_finding)


def _build_finding(
    automaton: ahocorasick.Automaton, text: bytes, previous_finding: dict | None
) -> dict:
    words = _normalise_words(text)
    normalised_text = _join_with_word_boundaries(words)
    previous_finding = previous_finding or {"item_ids": [], "passages": []}
    item_id_groups = {tuple(previous_finding["item_ids"])}
    match_spans = [
        (passage["first_word"], passage["first_word"] + passage["words"])
        for passage in previous_finding["passages"]
    ]
    position = end_word = 0
    for match_end, (length, item_ids) in (
        automaton.iter(normalised_text) if len(automaton) else ()
    ):
        end_word += normalised_text.count(" ", position, match_end)
        position = match_end
        match_spans.append((end_word - length, end_word))
        item_id_groups.add(item_ids)

    word_offsets = (
        [word.span() for word in _WORD.finditer(text.decode())] if match_spans else []
    )
    passages = [
        (start, stop - start, word_offsets[start][0], word_offsets[stop - 1][1])
        for start, stop in _merge_spans(match_spans)
    ]
    return {
        "n_words": len(words),
        "item_ids": sorted(set().union(*item_id_groups)),
        "passages": passages,
    }


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged
