"""PII detection and redaction by bootstrapping from validated seeds, in pure Spark SQL.

The seeds are well-formed email addresses, IP addresses, card numbers and phone numbers. Adjacent words become
context patterns, and a pattern's confidence is the fraction of its corpus occurrences that are next to known
identifiers. Candidate strings next to a high-confidence pattern are accepted as identifiers, and in turn provide
support for further patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.tables import (
    attach_by_text,
    select_id_and_text,
    text_key,
    temp_column_name,
    whole_text,
)
from varve.llm.words import ALPHANUMERIC_WORD
from varve.operators.lookup import lookup
from varve.scratch import Stager, stage, workspace

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED_KIND)

# Possessive quantifiers and lookbehinds do not affect the matches. They prevent quadratic backtracking and stack
# overflows on long character runs.
_SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Alphanumeric segments joined by single separators, or digit groups, with a digit, _ or @ in the first two.
    DISCOVERED_KIND: r"(?<![\w.-])[+(]?(?=[A-Za-z]*+[.-]?[A-Za-z]*+[0-9_@])@?\w++"
    r"(?:[.@/+-]\w++|(?<=[0-9])(?:\) ?| \(?)[0-9]++)*+",
}
_MIN_IDENTIFIER_LENGTH = 6
# Only words within this many characters of an identifier count as its context.
_CONTEXT_CHARACTERS = 80
_CHUNK_CHARACTERS = 256


@dataclass(frozen=True)
class BootstrapConfig:
    """The minimum `confidence` and `support` (distinct identifiers) to trust a pattern, and the maximum `iterations`.

    Each iteration moves one pattern further from the seeds, so capping the iterations limits semantic drift.
    """

    confidence: float = 0.6
    support: int = 3
    iterations: int = 3


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each document's PII `spans`, sorted in `KINDS` order and then by start, or an empty array if it has none.

    A span has `kind`, `start` and exclusive `end` in code points, `confidence`, and the `pattern` that discovered
    it. Seeds are the leftmost non-overlapping matches of their kind that pass validation, with confidence 1 and a
    null pattern. Seeds of different kinds may overlap, but a discovered identifier never overlaps a seed.
    Confidence ties go to the pattern that sorts last.

    Null and empty texts have no spans. Long texts are not truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    documents = select_id_and_text(documents)
    joined, pii_col = attach_by_text(
        documents, _find_spans_by_text(documents, bootstrap).drop("cuts")
    )
    return joined.select(
        "doc_id", F.coalesce(F.col(pii_col).spans, F.array()).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`.

    Overlapping spans are merged and take the tag of the earliest span, with ties going to the longest. Null texts
    and texts without spans are unchanged. Duplicate rows and all other columns, regardless of name, are preserved.
    """
    joined, pii_col = attach_by_text(
        documents,
        _find_spans_by_text(select_id_and_text(documents), bootstrap).drop("spans"),
    )
    # substring scans from the start of its input, so slice from chunks to keep the total time linear with many spans.
    chunks_col = temp_column_name()
    redactions = F.col(pii_col).cuts

    def slice_text(start: Column, end: Column) -> Column:
        first, last = (
            F.floor(pos / _CHUNK_CHARACTERS).cast("int") for pos in (start, end)
        )
        enclosing_text = F.array_join(
            F.slice(chunks_col, first + 1, last - first + 1), ""
        )
        return F.substring(enclosing_text, start % _CHUNK_CHARACTERS + 1, end - start)

    def render_segment(span: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.when(
            span.start >= span.kept_from,
            F.concat(slice_text(span.kept_from, span.start), tag),
        )

    chunks = F.regexp_extract_all(
        whole_text(), F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0
    )
    suffix = slice_text(
        F.array_max(redactions.end), F.size(chunks_col) * _CHUNK_CHARACTERS
    )
    redacted = F.concat(
        F.array_join(F.transform(redactions, render_segment), ""), suffix
    )
    return (
        joined.withColumn(chunks_col, F.when(redactions.isNotNull(), chunks))
        .withColumn(
            "text", F.when(redactions.isNull(), F.col("text")).otherwise(redacted)
        )
        .drop(pii_col, chunks_col)
    )


def _find_spans_by_text(documents: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return `spans` for each `text_key` containing PII, plus the same spans in text order as `cuts` for redaction."""
    with workspace(documents.sparkSession) as stage_temp:
        mentions = stage_temp(_extract_mentions(documents))
        discovered = _discover_identifiers(mentions, documents, bootstrap, stage_temp)
        seeds = mentions.filter("seed").withColumn("confidence", F.lit(1.0))
        accepted = lookup(mentions.filter(~F.col("seed")), discovered, "value", "inner")

        text_window = Window.partitionBy("text_key").orderBy(
            "start", F.desc("end"), "kind"
        )
        prev_max_end = F.max("end").over(
            text_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = seeds.unionByName(accepted, allowMissingColumns=True).withColumn(
            "kept_from", F.nvl(prev_max_end, F.lit(0))
        )
        span = F.struct("kind", "start", "end", "confidence", "pattern").alias("span")
        ranked_span = F.struct(
            F.array_position(F.lit(list(KINDS)), F.col("kind")), span
        )
        redaction = F.struct("start", "kept_from", "end", "kind")
        return stage(
            spans.groupBy("text_key").agg(
                F.sort_array(F.collect_list(ranked_span)).span.alias("spans"),
                F.sort_array(F.collect_list(redaction)).alias("cuts"),
            )
        )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(ALPHANUMERIC_WORD), 0)


def _matches(documents: DataFrame) -> DataFrame:
    """Extract all regex matches with their index and preceding gap length. Duplicate texts are counted in `copies`."""

    def split_on_matches(kind: str) -> Column:
        regex = _SEED_PATTERNS[kind]
        values = F.regexp_extract_all("text", F.lit(regex), 0)
        gaps = F.split("text", regex)
        return F.struct(
            F.lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
        )

    gap = F.col("gaps")[F.col("number")]
    next_gap = F.col("gaps")[F.col("number") + 1]
    return (
        documents.filter(F.col("text").rlike("[0-9_@]"))
        .select(text_key("text").alias("text_key"), "text")
        .select("text_key", F.inline(F.array(*map(split_on_matches, KINDS))))
        .select(
            "text_key", "kind", "gaps", F.posexplode("values").alias("number", "value")
        )
        .groupBy(
            "text_key",
            "kind",
            "number",
            "value",
            F.length(gap).alias("gap"),
            F.slice(
                F.reverse(_words(F.right(gap, F.lit(_CONTEXT_CHARACTERS)))), 1, 2
            ).alias("before"),
            F.slice(_words(F.left(next_gap, F.lit(_CONTEXT_CHARACTERS))), 1, 2).alias(
                "after"
            ),
        )
        .agg(F.count("*").alias("copies"))
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return the seeds and the candidate identifiers that overlap no seed, with their offsets and context words."""
    value = F.col("value")
    is_seed = F.col("seed")
    start = F.col("start")
    end = F.col("end")
    cumulative_window = Window.partitionBy("text_key", "kind").orderBy("number")
    mentions = (
        _matches(documents)
        .repartition("text_key")
        .withColumn(
            "end", F.sum(F.col("gap") + F.length(value)).over(cumulative_window)
        )
        .withColumn("start", end - F.length(value))
        .filter(_is_valid(F.col("kind"), value))
        .withColumn("seed", F.col("kind") != DISCOVERED_KIND)
    )
    text_window = Window.partitionBy("text_key")
    no_left_overlap = F.coalesce(
        F.max(F.when(is_seed, end)).over(text_window.orderBy(start)) <= start,
        F.lit(True),
    )
    no_right_overlap = F.coalesce(
        F.min(F.when(is_seed, start)).over(text_window.orderBy(start.desc())) >= end,
        F.lit(True),
    )
    return mentions.withColumn("free", no_left_overlap & no_right_overlap).filter(
        is_seed | F.col("free")
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda part: part.rlike(f"^{octet}$")),
        )
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == DISCOVERED_KIND, F.length(value) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _build_pattern_graph(
    mentions: DataFrame,
    documents: DataFrame,
    bootstrap: BootstrapConfig,
    stage_temp: Stager,
) -> DataFrame:
    """Build edges from each `pattern` to each adjacent `value`, weighted by its `share` of the pattern's occurrences.

    Patterns that could not meet the thresholds even if all their values were known identifiers are pruned.
    """

    def build_pattern(template: str, *words: Column) -> Column:
        context = F.concat(
            words[0], *(part for word in words[1:] for part in (F.lit(" "), word))
        )
        return F.struct(
            F.format_string(template, context).alias("pattern"),
            context.alias("context"),
        )

    patterns = F.array(
        build_pattern("%s _", F.get("before", 0)),
        build_pattern("%s _", F.get("before", 1), F.get("before", 0)),
        build_pattern("_ %s", F.get("after", 0), F.get("after", 1)),
    )
    edges = stage_temp(
        mentions.select("value", "seed", "copies", F.inline(patterns))
        .filter(F.col("context").isNotNull())
        .groupBy("pattern", "context", "value")
        .agg(F.max("seed").alias("seed"), F.sum("copies").alias("together"))
    )
    supported = stage_temp(
        edges.groupBy("pattern", "context")
        .agg(F.count("*").alias("values"), F.sum("together").alias("filled"))
        .filter(F.col("values") >= bootstrap.support)
    )

    word = F.col("word")
    next_word = F.get("words", F.col("at") + 1)
    contexts = (
        documents.select(_words(F.col("text")).alias("words"))
        .select("words", F.posexplode_outer("words").alias("at", "word"))
        .select(
            F.explode(F.array(word, F.concat(word, F.lit(" "), next_word))).alias(
                "context"
            )
        )
    )
    supported_contexts = supported.select("context").distinct()
    occurrences = (
        lookup(contexts, supported_contexts, "context", "inner")
        .groupBy("context")
        .count()
    )
    # Smooth the denominator so that a rarely seen pattern cannot reach a confidence of 1.
    smoothed_count = F.greatest("count", "filled") + 1
    candidates = supported.join(occurrences, "context").filter(
        F.col("filled") / smoothed_count >= bootstrap.confidence
    )
    weighted = lookup(
        edges,
        stage_temp(candidates.select("pattern", smoothed_count.alias("seen"))),
        "pattern",
        "inner",
    )
    return stage_temp(
        weighted.select(
            "pattern",
            "value",
            "seed",
            (F.col("together") / F.col("seen")).alias("share"),
        )
    )


def _discover_identifiers(
    mentions: DataFrame,
    documents: DataFrame,
    bootstrap: BootstrapConfig,
    stage_temp: Stager,
) -> DataFrame:
    """Return each non-seed `value` next to a trusted pattern, with the best such `pattern` and its `confidence`."""
    graph = _build_pattern_graph(mentions, documents, bootstrap, stage_temp)
    discovered = graph.select("value", F.lit(0.0).alias("confidence"), "pattern").limit(
        0
    )
    value_score = F.when(F.col("seed"), 1.0).otherwise(F.col("confidence"))
    total = None
    for _ in range(bootstrap.iterations):
        trusted = (
            lookup(graph, discovered.drop("pattern"), "value")
            .groupBy("pattern")
            .agg(
                F.round(F.sum(value_score * F.col("share")), 9).alias("confidence"),
                F.count(value_score).alias("support"),
            )
            .filter(
                (F.col("confidence") >= bootstrap.confidence)
                & (F.col("support") >= bootstrap.support)
            )
        )
        accepted = lookup(
            graph.filter(~F.col("seed")), stage_temp(trusted), "pattern", "inner"
        )
        best = accepted.groupBy("value").agg(
            F.max(F.struct("confidence", "pattern")).alias("best")
        )
        discovered = stage_temp(best.select("value", "best.*"))
        prev_total = total
        total = discovered.agg(F.round(F.sum("confidence"), 6)).first()[0]
        if total == prev_total:
            break
    return discovered
