"""Credential detection using a high-recall regex and a random forest that filters out false positives.

Every long unbroken string and every assigned value is a candidate. The forest is trained on reviewed findings.
Its features are the candidate's length, character class transitions, dictionary word coverage, document path
and surrounding words.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import Columns, map_slices, prepare_workers
from varve.llm.tables import whole_text
from varve.llm.words import NOT_ALPHANUMERIC, Words
from varve.scratch import scratch_path, workspace

MAX_TRAINING_FINDINGS = 10_000
DICTIONARY_WORDS = 20_000
CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 96
NUM_TREES = 40

_CANDIDATE_PATTERN = re.compile(
    r"""[:=][ \t]*["'](?P<quoted>[^\s"']{8,})["']"""
    r"|:(?P<in_address>[^\s:@/]{6,})@(?=\w)"
    r"|(?<![\w+/-])(?P<long>[A-Za-z0-9_+/-]{16,}={0,2})"
)
_FINDING_SCHEMA = "doc_id bigint, path string, start bigint, end bigint, value string, before string, after string"


@dataclass(frozen=True)
class SecretFilter:
    """A random `forest` with the `dictionary` and `context_words` used to compute its features."""

    forest: RandomForestClassificationModel | None
    dictionary: Sequence[str]
    context_words: Sequence[str]


def scan_secrets(
    documents: DataFrame, reviewed: DataFrame, path_column: str | None = None
) -> DataFrame:
    """Train on the `reviewed` findings and the corpus dictionary, then run `classify_candidates` on all candidates."""
    model = train_secret_filter(reviewed, build_corpus_dictionary(documents))
    return classify_candidates(find_candidates(documents, path_column), model)


def find_candidates(documents: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate secret: `doc_id`, `path`, `start` and exclusive `end` in code points, `value`,
    and the context `before` and `after` it. Documents without candidates, such as null or empty ones, yield no rows.

    Long texts are scanned in full, and null paths become empty strings. Rows are scanned independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces an empty result.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        row_indices = []
        starts = []
        ends = []
        values = []
        before = []
        after = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for start, end in (
                match.span(match.lastgroup)
                for match in _CANDIDATE_PATTERN.finditer(text)
            ):
                row_indices.append(row_index)
                starts.append(start)
                ends.append(end)
                values.append(text[start:end])
                before.append(text[max(0, start - CONTEXT_CHARACTERS) : start])
                after.append(text[end : end + CONTEXT_CHARACTERS])
        doc_columns = {
            name: batch[name].take(pa.array(row_indices, pa.int64()))
            for name in ("doc_id", "path")
        }
        return {
            **doc_columns,
            "start": starts,
            "end": ends,
            "value": values,
            "before": before,
            "after": after,
        }

    path = whole_text(path_column) if path_column else F.lit("")
    input_df = documents.select(
        F.col("doc_id").cast("bigint"), path.alias("path"), whole_text().alias("text")
    )
    return map_slices(input_df, scan_batch, _FINDING_SCHEMA)


def build_corpus_dictionary(
    documents: DataFrame, size: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the corpus's `size` most frequent words of 3 to 24 letters (a-z), breaking ties alphabetically."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], NOT_ALPHANUMERIC)
        is_eligible = pc.match_substring_regex(words.vocabulary, "^[a-z]{3,24}$")
        return {
            "word": words.vocabulary.filter(is_eligible),
            "uses": pc.filter(np.bincount(words.codes), is_eligible),
        }

    counts = map_slices(
        documents.select(whole_text().alias("text")),
        count_words,
        "word string, uses bigint",
    )
    ranked = (
        counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "word")
    )
    return [row.word for row in ranked.take(size)]


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretFilter:
    """Train on up to `max_findings` distinct reviewed findings (`value`, `before`, `after`, `path`, `is_secret`).

    Unlabelled findings are ignored, and other nulls become empty strings. Unless both classes are present, no
    forest is trained and the filter keeps every candidate.
    """
    text_columns = (
        whole_text(name).alias(name) for name in ("value", "before", "after", "path")
    )
    reviewed = (
        findings.select(*text_columns, F.col("is_secret").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    with workspace(findings.sparkSession) as stage:
        sample = stage(
            reviewed.orderBy(F.xxhash64(*reviewed.columns)).limit(max_findings)
        )
        if sample.select("label").distinct().count() < 2:
            return SecretFilter(None, dictionary, [])
        word_counts = (
            sample.select(F.explode(_context_words()).alias("word"))
            .groupBy("word")
            .count()
        )
        context_words = [
            row.word
            for row in word_counts.orderBy(F.desc("count"), "word").take(CONTEXT_WORDS)
        ]
        estimator = RandomForestClassifier(
            numTrees=NUM_TREES, maxDepth=14, featureSubsetStrategy="onethird", seed=0
        )
        forest = estimator.fit(
            stage(
                _with_features(sample, dictionary, context_words).select(
                    "label", "features"
                )
            )
        )
    # Save and reload to drop the training summary, which references the session and cannot be serialised to tasks.
    path = scratch_path(findings.sparkSession, "forest")
    forest.save(path)
    return SecretFilter(
        RandomForestClassificationModel.load(path), dictionary, context_words
    )


def classify_candidates(candidates: DataFrame, model: SecretFilter) -> DataFrame:
    """Return each candidate's `doc_id`, `start`, `end`, model `score` and `is_secret` flag (score >= 0.5).

    The value is replaced by `value_sha256` so that occurrences of a secret can be traced without exposing it.
    """
    if model.forest is None:
        scored = candidates.withColumn("score", F.lit(1.0))
    else:
        predictions = model.forest.transform(
            _with_features(candidates, model.dictionary, model.context_words)
        )
        scored = predictions.withColumn("score", vector_to_array("probability")[1])
    is_secret = (F.col("score") >= 0.5).alias("is_secret")
    return scored.select(
        "doc_id",
        "start",
        "end",
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        is_secret,
    )


def _context_words() -> Column:
    """Return the path's words, the two words before the value and the one after, prefixed with their source column."""

    def tokenize(column: str) -> Column:
        matches = F.regexp_extract_all(
            column, F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"), 0
        )
        return F.transform(
            matches, lambda word: F.concat(F.lit(f"{column}:"), F.lower(word))
        )

    return F.concat(
        tokenize("path"),
        F.slice(F.reverse(tokenize("before")), 1, 2),
        F.slice(tokenize("after"), 1, 1),
    )


def _with_features(
    findings: DataFrame, dictionary: Sequence[str], context_words: Sequence[str]
) -> DataFrame:
    prepare_workers(findings.sparkSession)

    @F.arrow_udf("double")
    def dictionary_coverage(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            automaton.add_word(word.lower())
        automaton.make_automaton()
        for values in batches:
            yield pa.array(
                [
                    _dictionary_coverage(automaton, value)
                    for value in values.to_pylist()
                ],
                pa.float64(),
            )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / F.greatest(
            F.length("value"), F.lit(1)
        )

    char_classes = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")
    features = [
        F.length("value"),
        *map(match_ratio, (*char_classes, "[0-9A-Fa-f]")),
        *map(
            match_ratio,
            ("[a-z](?=[A-Z])", "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", r"(.)(?=\1)"),
        ),
        dictionary_coverage(F.lower("value")),
        F.col("before").rlike(r"""[:=]\s*["']?$"""),
        *(F.array_contains("context_words", word) for word in context_words),
    ]
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return findings.withColumn("context_words", _context_words()).withColumn(
        "features", vector
    )


def _dictionary_coverage(automaton: ahocorasick.Automaton, value: str) -> float:
    """Return the fraction of characters in `value` covered by at least one dictionary word."""
    covered = bytearray(len(value))
    for end_index, length in automaton.iter(value) if len(automaton) else ():
        covered[end_index + 1 - length : end_index + 1] = b"\1" * length
    return covered.count(1) / max(len(value), 1)
