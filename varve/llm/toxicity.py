"""A bag-of-subwords toxicity classifier.

A word's embedding is the sum of its character n-gram embeddings. A text's embedding is the mean over its words and
feeds a linear softmax layer. The embeddings and softmax are trained jointly. Misspelt or inflected words that are
out of vocabulary retain most of their n-grams, and therefore most of their meaning.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import Columns, to_list_array, map_slices, score_column
from varve.llm.learning import SparseRows, logistic_loss, minimise, sigmoid
from varve.llm.sampling import SampleLimit, sample_texts
from varve.llm.tables import select_id_and_text, whole_text
from varve.llm.words import (
    NOT_ALPHANUMERIC,
    HASH_MULTIPLIER,
    Words,
    hash_strings,
    text_bytes,
)
from varve.operators.frames import union_all
from varve.scratch import Stager, workspace

SUBWORD_LENGTHS = range(3, 8)
EMBEDDED_SUBWORDS = 16_384
DIMENSIONS = 8
SAMPLE_PER_CLASS = SampleLimit(rows=4_000, text_bytes=12 << 20)

_L2_PENALTY = 1e-5
_MAX_SCALE = 30
_WORDS_PER_BATCH = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: hashed `subwords`, their embedding `vectors`, and per-class softmax `weights` and `bias`."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. Texts with no words embed to zero, so only the bias applies."""
        words = Words.split(texts, NOT_ALPHANUMERIC)
        word, subword = _look_up_subword_indices(words.vocabulary, self.subwords)
        # All steps are linear, so embeddings can be projected onto the logit difference before averaging.
        margins = np.bincount(
            word,
            (self.vectors @ np.diff(self.weights)).ravel()[subword],
            len(words.vocabulary),
        )
        return sigmoid(words.mean(margins[words.codes]) + np.diff(self.bias))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: SampleLimit = SAMPLE_PER_CLASS,
    max_subwords: int = EMBEDDED_SUBWORDS,
) -> ToxicityModel:
    """Train on a bounded sample of the distinct texts labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Text is the only input feature. Label rows containing nulls are ignored, and a document with conflicting labels
    is treated as toxic. Only the most discriminative subwords are embedded, with ties going to the smaller hash;
    all others map to the zero vector. With no labels, every score is 0.5.
    """
    toxic = F.col("toxic")
    valid_labels = (
        labels.select(F.col("doc_id").cast("bigint"), toxic.cast("int"))
        .dropna()
        .filter(toxic.isin(0, 1))
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))

    def sample_by_class(
        df: DataFrame, sampler: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return union_all(sampler(df.filter(toxic == label)) for label in (0, 1))

    with workspace(documents.sparkSession) as stage:
        # Sampling the labels first bounds the broadcast size, so the corpus is read once and never shuffled.
        id_sample = sample_by_class(
            doc_labels,
            lambda df: df.orderBy(F.xxhash64("doc_id")).limit(sample_per_class.rows),
        )
        labelled = stage(
            select_id_and_text(documents)
            .join(F.broadcast(id_sample), "doc_id")
            .select("text", "toxic")
            .distinct()
        )
        sample = stage(
            sample_by_class(labelled, lambda df: sample_texts(df, sample_per_class))
        )
        subwords, scales = _select_discriminative_subwords(sample, max_subwords, stage)
        bags = map_slices(
            sample,
            _build_bags_of_words,
            "order bigint, toxic int, words array<string>, shares array<float>",
        ).toArrow()
        return _fit(
            bags.sort_by([("order", "ascending"), ("toxic", "ascending")]),
            subwords,
            scales,
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `score` in [0, 1] and its `predicted` label (1 if score >= 0.5).

    Null or empty texts are scored on the bias alone, and long texts are scored in full. Each input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored, and empty input produces an
    empty result.
    """
    scored = documents.select(
        "doc_id",
        score_column(documents.sparkSession, model, whole_text()).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and subword hashes for each word and its boundary-padded n-grams."""
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        text_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_indices = [np.arange(len(padded), dtype=np.int32)]
    hashes = [hash_strings(vocabulary)]
    char_to_word = np.repeat(word_indices[0], pc.utf8_length(padded).to_numpy())
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, SUBWORD_LENGTHS.stop):
        last_code_points = code_points[length - 1 :]
        rolling_hashes = rolling_hashes[: len(last_code_points)] + last_code_points
        rolling_hashes = (
            rolling_hashes ^ rolling_hashes >> np.uint64(32)
        ) * HASH_MULTIPLIER
        if length in SUBWORD_LENGTHS:
            within_word = (
                char_to_word[: len(rolling_hashes)] == char_to_word[length - 1 :]
            )
            word_indices.append(char_to_word[: len(rolling_hashes)][within_word])
            hashes.append(rolling_hashes[within_word])
    return np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _look_up_subword_indices(vocabulary: pa.Array, subwords: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of (word index, subword index) pairs, omitting subwords that are not in `subwords`."""
    index_pairs = [np.empty((2, 0), np.int32)]
    for start in range(0, len(vocabulary), _WORDS_PER_BATCH):
        word_indices, hashes = _hash_subwords(vocabulary.slice(start, _WORDS_PER_BATCH))
        positions = pc.index_in(hashes, pa.array(subwords)).fill_null(-1).to_numpy()
        index_pairs.append(
            np.stack([word_indices[positions >= 0] + start, positions[positions >= 0]])
        )
    return np.concatenate(index_pairs, axis=1)


def _build_bags_of_words(rows: pa.RecordBatch) -> Columns:
    words = Words.split(rows["text"], NOT_ALPHANUMERIC)
    # Dictionary codes vary by batch. Sort the words so the summation order and the fitted model are deterministic.
    sort_order = pc.sort_indices(words.vocabulary).to_numpy()
    term_freqs = SparseRows.of_shares(
        words.owners, sort_order.argsort()[words.codes], words.counts
    )
    return {
        "order": hash_strings(rows["text"]).view(np.int64),
        "toxic": rows["toxic"],
        "words": to_list_array(
            words.vocabulary.take(sort_order[term_freqs.columns]), term_freqs.bounds
        ),
        "shares": to_list_array(term_freqs.values, term_freqs.bounds),
    }


def _select_discriminative_subwords(
    sample: DataFrame, limit: int, stage: Stager
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords whose frequency differs most significantly between classes, and their embedding scales.

    A few words can make a long text toxic, and unscaled training tends to overfit the remaining words. Each scale
    is derived from the subword's smoothed log odds, so class-specific subwords are regularised less than others.
    """

    def count_subwords(rows: pa.RecordBatch) -> Columns:
        words = Words.split(rows["text"], NOT_ALPHANUMERIC)
        term_freqs = SparseRows.of_shares(words.owners, words.codes, words.counts)
        toxic_counts = np.bincount(
            term_freqs.columns,
            np.repeat(rows["toxic"].to_numpy(), np.diff(term_freqs.bounds)),
        )
        word, hashes = _hash_subwords(words.vocabulary)
        hashes, inverse = np.unique(hashes, return_inverse=True)
        totals = (
            np.bincount(inverse, counts[word])
            for counts in (np.bincount(term_freqs.columns), toxic_counts)
        )
        return dict(zip(("subword", "uses", "toxic"), (hashes, *totals)))

    sums = [F.sum(name).alias(name) for name in ("uses", "toxic")]
    counts = stage(
        map_slices(sample, count_subwords, "subword bigint, uses double, toxic double")
        .groupBy("subword")
        .agg(*sums)
    )
    overall = counts.agg(*sums).fillna(0).first()
    prior = (overall.toxic + 1) / (overall.uses + 2)
    total = F.col("uses")
    toxic = F.col("toxic")
    significance = F.abs(toxic - total * prior) / F.sqrt(
        total * prior * (1 - prior) + 1
    )
    log_odds = F.log((toxic / prior + 4) / ((total - toxic) / (1 - prior) + 4)).alias(
        "log_odds"
    )
    selected = (
        counts.orderBy(significance.desc(), "subword")
        .limit(limit)
        .select("subword", log_odds)
        .toArrow()
    )
    scales = selected["log_odds"].to_numpy() ** 2
    return selected["subword"].to_numpy(), _MAX_SCALE * scales / scales.max(
        initial=1e-9
    )


def _fit(bags: pa.Table, subwords: np.ndarray, scales: np.ndarray) -> ToxicityModel:
    encoded = pc.list_flatten(bags["words"]).combine_chunks().dictionary_encode()
    freqs = SparseRows.of_lists(encoded.indices.to_numpy(), bags["shares"])
    labels = bags["toxic"].to_numpy()
    (word, subword), vocab_size = _look_up_subword_indices(
        encoded.dictionary, subwords
    ), len(encoded.dictionary)
    class_signs = np.array([-1, 1])

    def objective(
        vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        direction = weights @ class_signs
        margins = np.bincount(
            word, (scales * (vectors @ direction))[subword], vocab_size
        )
        loss, grads = logistic_loss(freqs.times(margins) + bias @ class_signs, labels)
        subword_grads = scales * np.bincount(
            subword, freqs.transposed_times(grads, vocab_size)[word], len(subwords)
        )
        return loss + _L2_PENALTY * (
            np.square(vectors).sum() + np.square(weights).sum()
        ) / 2, [
            np.outer(subword_grads, direction) + _L2_PENALTY * vectors,
            np.outer(subword_grads @ vectors, class_signs) + _L2_PENALTY * weights,
            grads.sum() * class_signs,
        ]

    params = [
        np.zeros((len(subwords), DIMENSIONS)),
        np.random.default_rng(0).normal(size=(DIMENSIONS, 2)),
        np.zeros(2),
    ]
    vectors, weights, bias = minimise(objective, params)
    return ToxicityModel(subwords, scales[:, None] * vectors, weights, bias)
