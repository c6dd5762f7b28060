"""Document scoring by cross-entropy difference between a target and a whole-corpus (background) language model.

Both are bigram models with the same smoothing and the same vocabulary (every word in the corpus), so their
per-token losses are directly comparable. Counts are not pruned, and neither model is collected or broadcast.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.llm.batches import Columns
from varve.llm.counting import TextBlocks
from varve.llm.tables import select_id_and_text
from varve.llm.words import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    Words,
    hash_strings,
    count_within_groups,
)
from varve.operators.lookup import lookup
from varve.scratch import stage, workspace

PRIOR_WEIGHT = 100.0

# Boundary token marking both the start and the end of every text.
_BOUNDARY_HASH = HASH_MULTIPLIER


def cross_entropy_difference(
    documents: DataFrame, target_ids: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return `n_tokens`, `target_loss`, `background_loss` and the loss difference `score` for each document.

    Losses are in bits per token. A lower score means closer to the target set: the documents whose `doc_id` is in
    `target_ids`, flagged by `in_target`. The background model uses all documents, with counts scaled down to the
    target's size so that neither model benefits from more training data. With n tokens, vocabulary size v and
    counts c, both models are

        P(w) = (c(w) + 1) / (n + v)        P(w | u) = (c(u, w) + prior_weight * P(w)) / (c(u) + prior_weight)

    Tokens are whitespace-separated words with A-Z lowercased, plus an end-of-text token, so a null or empty text
    has one token. N-grams are counted by hash, and about one in a million collides with another. Scoring is
    leave-one-out: a row's own tokens are excluded from the counts, so target membership gives no advantage. Tokens
    from duplicates of the row still count.

    Every row is scored without truncation, including duplicates. A null id is never in the target, and other
    columns are ignored. Empty input produces empty output. With no target documents, both models are uniform and
    every score is 0.
    """
    if prior_weight <= 0:
        raise InvalidRequestError("The prior weight must be positive.")
    with workspace(documents.sparkSession) as stage_temp:
        targets = stage_temp(
            target_ids.select(
                F.col("doc_id").cast("bigint"), F.lit(True).alias("in_target")
            ).distinct()
        )
        blocks = TextBlocks(
            lookup(select_id_and_text(documents), targets, "doc_id").fillna(
                {"in_target": False}
            ),
            stage_temp,
        )
        schema = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"
        scorer = partial(_Scorer, _model_sizes(blocks), prior_weight)
        losses = blocks.with_corpus_counts(
            scorer, schema, key_bytes=5, subsets=["in_target"]
        )
        return stage(
            losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
        )


def _model_sizes(blocks: TextBlocks) -> Row:
    """Return the `target` and `background` token counts and the approximate `vocabulary` size (about 2% error).

    Both models use the same vocabulary size, so an exact distinct count is not worth a shuffle.
    """

    def count_tokens(rows: pa.RecordBatch) -> Columns:
        words = Words.split(rows["text"], WHITE_SPACE)
        in_target = rows["in_target"].to_numpy(zero_copy_only=False)
        target_counts = np.bincount(
            words.codes[in_target[words.owners]], minlength=len(words.vocabulary)
        )
        return {
            "token": np.append(hash_strings(words.vocabulary), _BOUNDARY_HASH).view(
                np.int64
            ),
            "target": np.append(target_counts, in_target.sum()),
            "background": np.append(np.bincount(words.codes), len(in_target)),
        }

    sums = (F.sum(name).alias(name) for name in ("target", "background"))
    counts = blocks.map(count_tokens, "token bigint, target bigint, background bigint")
    return counts.agg(
        F.approx_count_distinct("token", 0.02).alias("vocabulary"), *sums
    ).first()


class _Scorer:
    """Scores a block of texts from n-gram counts. `keys` holds all unigram hashes followed by all bigram hashes."""

    def __init__(self, sizes: Row, prior_weight: float, rows: pa.RecordBatch):
        words = Words.split(rows["text"], WHITE_SPACE)
        self._sizes = sizes
        self._prior_weight = prior_weight
        self._rows = rows
        self._lengths = words.counts + 1
        tokens = np.insert(
            hash_strings(words.vocabulary)[words.codes],
            words.bounds[1:],
            _BOUNDARY_HASH,
        )
        prev_tokens = np.roll(tokens, 1)
        self.keys = np.append(
            tokens,
            ((prev_tokens ^ prev_tokens >> 32) * HASH_MULTIPLIER + tokens)
            * HASH_MULTIPLIER,
        )
        self.owners = np.tile(np.repeat(np.arange(len(rows)), self._lengths), 2)

    def result(
        self, keys: np.ndarray, background: np.ndarray, target: np.ndarray
    ) -> Columns:
        in_doc_counts, (row_indices, _) = count_within_groups(
            self.owners, keys
        ), np.split(self.owners, 2)

        def compute_loss(
            counts: np.ndarray, total_tokens: int, in_model: np.ndarray
        ) -> np.ndarray:
            scale = self._sizes.target / max(total_tokens, 1)
            unigram_counts, bigram_counts = np.split(
                scale * (counts - in_model[self.owners] * in_doc_counts), 2
            )
            prior = (unigram_counts + 1) / (
                scale * (total_tokens - in_model * self._lengths)
                + self._sizes.vocabulary
            )[row_indices]
            # The context of a text's first token is the boundary token, which is also the text's last token.
            context_counts = np.roll(unigram_counts, 1)
            ends = np.cumsum(self._lengths)
            context_counts[ends - self._lengths] = unigram_counts[ends - 1]
            bits = np.log2(
                (context_counts + self._prior_weight)
                / (bigram_counts + self._prior_weight * prior)
            )
            return np.bincount(row_indices, bits) / self._lengths

        in_target = self._rows["in_target"].to_numpy(zero_copy_only=False)
        return {
            "doc_id": self._rows["doc_id"],
            "in_target": in_target,
            "n_tokens": self._lengths,
            "target_loss": compute_loss(target, self._sizes.target, in_target),
            "background_loss": compute_loss(
                background, self._sizes.background, np.ones_like(in_target)
            ),
        }
