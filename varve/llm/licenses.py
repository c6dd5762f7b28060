"""License notice detection using an exact set-containment join of text blocks and templates, in pure Spark SQL.

Tokens are word bigrams, so matching tolerates line wrapping, punctuation and minor rewording but is not triggered
by the same words scattered through a text. Blocks overlap by 50%, so any passage of up to half a block is fully
contained in at least one block.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.llm.license_templates import PHRASES, TEMPLATES
from varve.llm.tables import select_id_and_text
from varve.llm.words import ALPHANUMERIC_WORD
from varve.operators.frames import literal_frame
from varve.scratch import stage

CONTAINMENT_THRESHOLD = 0.8
BLOCK_WORDS = 80


@dataclass(frozen=True)
class _Template:
    label: str
    text: str
    tokens: frozenset[str]
    needed: int


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = CONTAINMENT_THRESHOLD,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `n_words` and sorted arrays of phrase `mentions` and template `matches` for each document.

    A mention holds the phrase's zero-based start index (`word`) and its `label`. A match is a block containing at
    least the fraction `min_containment` of a template's tokens. It holds the block's start index (`word`), the
    `label`, the `template` and the actual `containment`. All matching block-template pairs are returned, including
    ties, and phrases are also treated as templates. Matching is case-insensitive.

    Null texts and texts without words get two empty arrays. Long texts are not truncated. Each input row produces
    one output row, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    labelled = [(label, text) for label, texts in templates.items() for text in texts]
    labelled += [(label, phrase) for phrase, label in phrases.items()]
    compiled = [
        _build_template(label, text, min_containment, block_words)
        for label, text in dict.fromkeys(labelled)
    ]
    doc_hits = stage(
        _extract_template_tokens(
            select_id_and_text(documents),
            {token for tpl in compiled for token in tpl.tokens},
            phrases,
        )
    )

    match = F.struct("word", "label", "template", "containment")
    block_matches = _containment_join(
        stage(_blocks(doc_hits, block_words // 2)), compiled
    )
    matches = block_matches.groupBy("row").agg(
        F.array_sort(F.collect_list(match)).alias("matches")
    )
    return doc_hits.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _words(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD, text.lower())


def _build_template(
    label: str, text: str, min_containment: float, block_words: int
) -> _Template:
    words = _words(text)
    if not 2 <= len(words) <= block_words // 2 or not 0 < min_containment <= 1:
        raise InvalidRequestError(
            f"Need 2 to {block_words // 2} words in {text!r} and a containment in (0, 1]."
        )
    tokens = frozenset(map(" ".join, zip(words, words[1:])))
    return _Template(
        label, text, tokens, math.ceil(Fraction(str(min_containment)) * len(tokens))
    )


def _extract_template_tokens(
    documents: DataFrame, tokens: set[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Locate template tokens and phrase mentions in each text. Other tokens cannot affect the join."""
    words = F.col("words")

    def token_at(pos: Column) -> Column:
        return F.concat_ws(" ", words[pos], F.get(words, pos + 1))

    def position_if_hit(word: Column, pos: Column) -> Column:
        is_first_word = word.isin(sorted({token.split(" ")[0] for token in tokens}))
        return F.when(is_first_word & token_at(pos).isin(sorted(tokens)), pos)

    def find_mentions(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            "places", lambda pos: F.slice(words, pos + 1, len(phrase)) == F.lit(phrase)
        )
        return F.transform(
            starts, lambda pos: F.struct(pos.alias("word"), F.lit(label).alias("label"))
        )

    by_phrase = F.array(
        *(find_mentions(_words(phrase), label) for phrase, label in phrases.items())
    )
    mentions = F.flatten(
        by_phrase.cast("array<array<struct<word: bigint, label: string>>>")
    )
    return (
        documents.select(
            "doc_id",
            F.regexp_extract_all(F.lower("text"), F.lit(ALPHANUMERIC_WORD), 0).alias(
                "words"
            ),
        )
        .withColumn("places", F.array_compact(F.transform(words, position_if_hit)))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(words).cast("bigint").alias("n_words"),
            F.array_sort(mentions).alias("mentions"),
            F.transform(
                "places",
                lambda pos: F.struct(pos.alias("at"), token_at(pos).alias("token")),
            ).alias("hits"),
        )
    )


def _blocks(doc_hits: DataFrame, stride: int) -> DataFrame:
    """Collect the distinct `tokens` starting in each two-stride block, keyed by `row` and start index (`word`)."""
    block_start = F.col("at") - F.col("at") % stride
    return (
        doc_hits.select("row", F.inline("hits"))
        .select(
            "row",
            "token",
            F.explode(F.array(block_start - stride, block_start)).alias("word"),
        )
        .filter(F.col("word") >= 0)
        .groupBy("row", "word")
        .agg(F.collect_set("token").alias("tokens"))
    )


def _containment_join(blocks: DataFrame, templates: list[_Template]) -> DataFrame:
    """Return all block-template pairs that meet the template's minimum token overlap."""
    # Safe to collect: there is at most one row per template token, regardless of corpus size.
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ranked_tokens = sorted(
        {t for tpl in templates for t in tpl.tokens},
        key=lambda t: (frequency.get(t, 0), t),
    )
    rank_by_token = {token: rank for rank, token in enumerate(ranked_tokens)}

    # Prefix filter: a matching block must contain at least one of the template's (size - needed + 1) rarest tokens.
    prefixes = []
    for template in templates:
        ranks = sorted(rank_by_token[token] for token in template.tokens)
        prefix = ranks[: len(ranks) - template.needed + 1]
        prefixes += [
            (rank, template.label, template.text, ranks, template.needed)
            for rank in prefix
        ]
    schema = (
        "rank int, label string, template string, template_ranks array<int>, needed int"
    )

    rank_map = F.map_from_arrays(
        F.lit(ranked_tokens), F.sequence(F.lit(0), F.lit(len(ranked_tokens) - 1))
    )
    size = F.size("ranks")
    min_overlap = F.col("needed")
    overlap = F.array_intersect("template_ranks", "ranks")
    length_filter = size >= min_overlap
    positional_filter = size - F.col("position") >= min_overlap
    return (
        blocks.withColumn(
            "ranks", F.sort_array(F.transform("tokens", lambda token: rank_map[token]))
        )
        .select("row", "word", "ranks", F.posexplode("ranks").alias("position", "rank"))
        .join(F.broadcast(literal_frame(blocks.sparkSession, prefixes, schema)), "rank")
        .filter(length_filter & positional_filter)
        # Deduplicate without a shuffle by keeping each pair only at its rarest shared token.
        .filter(
            (F.array_min(overlap) == F.col("rank")) & (F.size(overlap) >= min_overlap)
        )
        .select(
            "row",
            "word",
            "label",
            "template",
            (F.size(overlap) / F.size("template_ranks")).alias("containment"),
        )
    )
