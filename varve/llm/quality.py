"""A weakly supervised document quality classifier.

Heuristic labellers vote on every document, and expectation-maximisation uses their agreement to estimate labeller
accuracies and a probability per document. These soft labels train a logistic regression on hashed word features,
which can also score texts on which the labellers abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    Columns,
    flatten_lists,
    to_list_array,
    map_slices,
    score_column,
)
from varve.llm.labellers import LABELLERS, LabelModel, apply_labellers
from varve.llm.learning import SparseRows, logistic_loss, minimise, sigmoid
from varve.llm.sampling import SampleLimit, sample_texts
from varve.llm.tables import select_id_and_text, whole_text
from varve.llm.words import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    Words,
    hash_strings,
    count_within_groups,
)

FEATURE_BITS = 16
TRAINING_SAMPLE = SampleLimit(rows=8_000, text_bytes=24 << 20)
KEEP_THRESHOLD = 0.5
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model (`labellers`) and the linear classifier trained on its posterior labels."""

    labellers: LabelModel
    weights: np.ndarray
    intercept: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 for texts without words."""
        words, features = _extract_word_features(texts)
        margins = words.mean(sum(self.weights[feature] for feature in features))
        return sigmoid(self.intercept + margins) * (words.counts > 0)


def train_quality_model(
    documents: DataFrame, sample: SampleLimit = TRAINING_SAMPLE
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the classifier on a `sample` of distinct texts.

    If the training data contains no words, the classifier scores every text that has words as 0.5.
    """
    texts = (
        select_id_and_text(documents).select("text").filter(F.col("text").rlike(r"\S"))
    )
    label_model = _fit_labellers(texts)

    def build_examples(batch: pa.RecordBatch) -> Columns:
        words, features = _extract_word_features(batch["text"])
        frequencies = SparseRows.of_shares(
            np.tile(words.owners, len(features)), np.concatenate(features), words.counts
        )
        return {
            "order": hash_strings(batch["text"]).view(np.int64),
            "good": label_model.posterior(apply_labellers(batch["text"])),
            "features": to_list_array(frequencies.columns, frequencies.bounds),
            "shares": to_list_array(frequencies.values, frequencies.bounds),
        }

    schema = "order bigint, good double, features array<int>, shares array<float>"
    examples = (
        map_slices(sample_texts(texts, sample), build_examples, schema)
        .toArrow()
        .sort_by("order")
    )
    matrix = SparseRows.of_lists(
        flatten_lists(examples["features"]), examples["shares"]
    )
    soft_labels = examples["good"].to_numpy()

    def objective(
        weights: np.ndarray, intercept: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        loss, logit_gradients = logistic_loss(
            matrix.times(weights) + intercept, soft_labels
        )
        gradient = (
            matrix.transposed_times(logit_gradients, len(weights))
            + _L2_PENALTY * weights
        )
        return loss + _L2_PENALTY * (weights @ weights) / 2, [
            gradient,
            logit_gradients.sum(),
        ]

    weights, intercept = minimise(objective, [np.zeros(2**FEATURE_BITS), np.zeros(())])
    return QualityModel(label_model, weights, float(intercept))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return each document's quality `score` (0 to 1) and a `keep` flag that is true when `score >= threshold`.

    Null texts and texts without words score 0. Long texts are not truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    score = score_column(documents.sparkSession, model, whole_text())
    return documents.select("doc_id", score.alias("score")).withColumn(
        "keep", F.col("score") >= threshold
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Drop rows that score below `threshold`, preserving all columns. Texts without words score 0."""
    return documents.filter(
        score_column(documents.sparkSession, model, whole_text()) >= threshold
    )


def _fit_labellers(texts: DataFrame) -> LabelModel:
    def count_vote_patterns(batch: pa.RecordBatch) -> Columns:
        patterns, counts = np.unique(
            apply_labellers(batch["text"]), axis=0, return_counts=True
        )
        return {"votes": list(patterns), "texts": counts}

    # Safe to collect: each vote has three possible values, so there are at most 3 ** len(LABELLERS) distinct rows.
    votes = map_slices(texts, count_vote_patterns, "votes array<tinyint>, texts bigint")
    patterns = (
        votes.groupBy("votes")
        .agg(F.sum("texts").alias("texts"))
        .orderBy("votes")
        .toArrow()
    )
    return LabelModel.fit(
        flatten_lists(patterns["votes"]).reshape(-1, len(LABELLERS)),
        patterns["texts"].to_numpy(),
    )


def _extract_word_features(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Return the words and their hashed features: identity, shape, and word and trigram repetition within the text."""
    words = Words.split(texts, WHITE_SPACE, fold_case=False)
    shapes = words.vocabulary
    for regex, replacement in (
        (r"[\p{Ll}\p{Lo}\pM]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\pN+", "9"),
    ):
        shapes = pc.replace_substring_regex(shapes, regex, replacement)
    frequency_buckets = (
        10
        * (count_within_groups(words.owners, words.codes) - 1)
        // words.counts[words.owners]
    )
    trigram_counts = np.minimum(
        count_within_groups(words.owners, words.run_hashes(3)), 4
    )
    word_hashes, shape_hashes = (
        hash_strings(strings)[words.codes] for strings in (words.vocabulary, shapes)
    )
    values = [
        word_hashes,
        shape_hashes,
        words.echoes,
        frequency_buckets,
        trigram_counts,
    ]
    keys = (
        value.astype(np.uint64) * np.uint64(len(values)) + np.uint64(index)
        for index, value in enumerate(values)
    )
    return words, [
        (key * HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        for key in keys
    ]
