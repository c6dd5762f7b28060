"""Weak supervision for text quality: heuristic labellers and a model of their accuracy that needs no ground truth."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.learning import sigmoid
from varve.llm.words import WHITE_SPACE, Words, count_within_groups

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as by this are be from at
    der die das und den von zu mit ist des sich im für auf nicht ein eine dem als
    le la les de et un une du en que qui dans pour est pas sur par au avec
    el los las y del se por con para no su al lo es
""".split()


@dataclass(frozen=True)
class Labeller:
    """Votes good if its metric is at most `good` and bad if at least `bad`. Abstains otherwise and on short texts."""

    name: str
    good: float
    bad: float
    min_words: int = 1


LABELLERS = (
    Labeller("odd_words", good=0.15, bad=0.35),
    Labeller("symbol_words", good=0.1, bad=0.3),
    Labeller("non_letters", good=0.12, bad=0.25, min_words=20),
    Labeller("capitals", good=0.2, bad=0.5, min_words=4),
    Labeller("commonest_word", good=0.2, bad=0.35, min_words=12),
    Labeller("echoed_words", good=0.1, bad=0.3, min_words=8),
    Labeller("reused_words", good=0.6, bad=0.85, min_words=12),
    Labeller("repeated_triples", good=0.3, bad=0.7, min_words=12),
    Labeller("content_words", good=0.9, bad=0.97, min_words=30),
    Labeller("unfinished", good=0, bad=1),
)


def apply_labellers(texts: pa.Array) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    words = Words.split(texts, WHITE_SPACE, fold_case=False)
    vocabulary = words.vocabulary

    def mean_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return words.mean(vocabulary_values.to_numpy(zero_copy_only=False)[words.codes])

    trimmed_words = pc.utf8_trim(
        vocabulary, r"""!"#$%&'()*+,-./0123456789:;<=>?@[\]^_`{|}~"""
    )
    max_frequency = np.zeros(len(texts), np.int64)
    term_frequency = count_within_groups(words.owners, words.codes)
    np.maximum.at(max_frequency, words.owners, term_frequency)
    metrics = {
        "odd_words": 1
        - mean_per_text(
            pc.match_substring_regex(vocabulary, r"^\pP?\pL[\pL\pM'’-]*[)\"”»]?\pP?$")
        ),
        "symbol_words": mean_per_text(
            pc.match_substring_regex(vocabulary, r"[#$%&*|^~<>{}\\]|[!?]{2}")
        ),
        "non_letters": 1
        - mean_per_text(pc.utf8_length(trimmed_words))
        / np.maximum(mean_per_text(pc.utf8_length(vocabulary)), 1),
        "capitals": mean_per_text(
            pc.and_(
                pc.utf8_is_upper(trimmed_words),
                pc.greater(pc.utf8_length(trimmed_words), 1),
            )
        ),
        "commonest_word": max_frequency / np.maximum(words.counts, 1),
        "echoed_words": words.mean(words.echoes),
        "reused_words": words.mean(1 - 1 / term_frequency),
        "repeated_triples": words.mean(
            count_within_groups(words.owners, words.run_hashes(3)) > 2
        ),
        "content_words": 1
        - mean_per_text(
            pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS, vocabulary.type))
        ),
        "unfinished": ~pc.match_substring_regex(texts, r"[.!?。][)\"”»]?\s*$").to_numpy(
            zero_copy_only=False
        ),
    }
    votes = np.full((len(texts), len(LABELLERS)), ABSTAIN, np.int8)
    for column, labeller in zip(votes.T, LABELLERS):
        metric = metrics[labeller.name]
        has_min_words = words.counts >= labeller.min_words
        column[has_min_words & (metric <= labeller.good)] = GOOD
        column[has_min_words & (metric >= labeller.bad)] = BAD
    return votes


# The priors, and their weight as a fraction of the document count. They determine which class is good and which is
# bad, and prevent a clean corpus from being split on an irrelevant feature.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.6
_PRIOR_SHARE = 0.005
# No heuristic detects every kind of low-quality text. Without this cap, correlated labellers would define the bad
# class as whatever they detect, and their good votes would outweigh labellers that detect another kind.
_MAX_RATE_ON_BAD = 0.75
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each labeller's accuracy `on_good` and `on_bad` texts, excluding abstentions."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct rows of `votes`, weighted by their text `counts`."""
        model = cls(
            _PRIOR_GOOD_SHARE,
            *(
                np.full(votes.shape[1], prior)
                for prior in (_PRIOR_ON_GOOD, _PRIOR_ON_BAD)
            )
        )
        prior_weight = 1 + _PRIOR_SHARE * counts.sum()
        voted = votes != ABSTAIN
        while True:
            expected_good = counts * model.posterior(votes)
            expected_bad = counts - expected_good
            previous_model = model
            model = cls(
                (expected_good.sum() + prior_weight * _PRIOR_GOOD_SHARE)
                / (counts.sum() + prior_weight),
                (expected_good @ (votes == GOOD) + prior_weight * _PRIOR_ON_GOOD)
                / (expected_good @ voted + prior_weight),
                np.minimum(
                    (expected_bad @ (votes == BAD) + prior_weight * _PRIOR_ON_BAD)
                    / (expected_bad @ voted + prior_weight),
                    _MAX_RATE_ON_BAD,
                ),
            )
            if np.allclose(
                model.posterior(votes),
                previous_model.posterior(votes),
                rtol=0,
                atol=_TOLERANCE,
            ):
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of votes."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(self.on_good / (1 - self.on_bad))
            + (votes == BAD) @ np.log((1 - self.on_good) / self.on_bad)
        )
        return sigmoid(log_odds)
