"""Near-duplicate detection using an exact Jaccard self-join on word n-grams.

Each text's shingles are ordered by corpus frequency, rarest first. Two texts can only meet the threshold if they
share a shingle in short prefixes of that order, so only prefixes are joined (prefix filtering), and shingles that
occur once are never shuffled for the join. Length, positional and suffix filters prune the candidate pairs, and each
remaining pair is verified once on the full sets, with shingles compared by 64-bit hashes.

Any number of exact duplicates collapses into a single node of the join.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.llm.batches import Columns, sizes_to_offsets, to_list_array, map_slices
from varve.llm.components import connected_components
from varve.llm.counting import TextBlocks
from varve.llm.tables import attach_by_text, select_id_and_text, join_by_text, text_key
from varve.llm.words import WHITE_SPACE, Words
from varve.operators.frames import with_columns_once
from varve.operators.ranking import top_per_group
from varve.operators.sizing import broadcast_if_small
from varve.scratch import Stager, stage, workspace

# A token is treated as hot if more than this many of its postings are outside its largest component.
CROWDED_TOKEN = 128
SAMPLED_PIVOTS = 4
POSTINGS_PER_LOT = 1024

# Resample pivots only if the previous round left less than this fraction of the unresolved pairs.
_MAX_UNRESOLVED_RATIO = 0.8
_SKETCH_COLUMNS = ("sketch_0", "sketch_1", "sketch_2", "sketch_3")
_POSTING_SCHEMA = ", ".join(
    ["token bigint", "position bigint", *(f"{name} bigint" for name in _SKETCH_COLUMNS)]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text shorter than a shingle yields its whole word
    sequence as one shingle. A text with no words has no shingles and matches nothing, not even its exact duplicates.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InvalidRequestError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached(self, shared: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their intersection size `shared` and summed `total_size`."""
        numerator, denominator = self.ratio
        return shared * denominator >= (total_size - shared) * numerator


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and the mapping from documents to text keys.

    The first DataFrame has `left_key` < `right_key` and their `jaccard`; the second has `doc_id`, `text_key` and
    `n_shingles` for every row. A group of n near duplicates has up to n * n / 2 pairs; `near_duplicate_groups` finds
    the group without enumerating them.
    """
    with workspace(documents.sparkSession) as stager:
        prefix_join = _PrefixJoin(documents, similarity, stager)
        matches = prefix_join.verified(
            prefix_join.candidates(
                prefix_join.postings,
                prefix_join.postings,
                F.col("a.node") < F.col("b.node"),
            )
        )
        for side in "ab":
            matches = matches.join(
                prefix_join.texts.select("node", "text_key").toDF(side, f"key_{side}"),
                side,
            )
        keys = F.least("key_a", "key_b").alias("left_key"), F.greatest(
            "key_a", "key_b"
        ).alias("right_key")
        return stage(matches.select(*keys, "jaccard")), stage(prefix_join.members)


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (its component's smallest `doc_id`) and `component_size`.

    Repeated rows count as exact duplicates. A row with a null `doc_id` matches like any other but supplies no id,
    so a component of only such rows has a null id. A null or empty text forms a singleton component, and long texts
    are not truncated. The threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    with workspace(documents.sparkSession) as stager:
        prefix_join = _PrefixJoin(documents, similarity, stager)
        grouped = join_by_text(
            prefix_join.members, stager(prefix_join.groups())
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
        return stage(grouped)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest `doc_id` per component of `near_duplicate_groups`, preserving all columns.

    If that id has several texts in the component, the smallest hash breaks the tie. All rows with no words are kept.
    """
    with workspace(documents.sparkSession) as stager:
        groups = stage(_PrefixJoin(documents, similarity, stager).groups())
    joined, group_column = attach_by_text(documents, groups)
    group = F.col(group_column)
    representatives = joined.filter(
        group.is_first & F.col("doc_id").cast("bigint").eqNullSafe(group.component_id)
    )
    return (
        joined.filter(group.isNull())
        .union(representatives.dropDuplicates([group_column]))
        .drop(group_column)
    )


class _Shingles:
    """The sorted shingle sets of a block of texts."""

    def __init__(self, similarity: SimilarityConfig, rows: pa.RecordBatch):
        words = Words.split(rows["text"], WHITE_SPACE)
        ngram_hashes = words.run_hashes(similarity.shingle_words)
        counts = np.maximum(
            words.counts - similarity.shingle_words + 1, words.counts > 0
        )
        keys = np.concatenate(
            [
                np.sort(ngram_hashes[start : start + count])
                for start, count in zip(words.bounds, counts)
            ]
        )
        row_indices = np.repeat(np.arange(len(rows)), counts)
        is_first_occurrence = np.ones(len(keys), bool)
        is_first_occurrence[1:] = (keys[1:] != keys[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        self.keys = keys[is_first_occurrence]
        self.owners = row_indices[is_first_occurrence]
        self.sizes = np.bincount(self.owners, minlength=len(rows))
        self._rows, self._similarity = rows, similarity

    def result(self, tokens: np.ndarray, frequency: np.ndarray) -> Columns:
        """Build each text's prefix, omitting shingles unique to that text, which sort first and cannot match."""
        shared = np.flatnonzero(frequency > 1)
        # The sort is stable, so shingles of equal frequency stay in key order.
        shared = shared[np.lexsort((frequency[shared], self.owners[shared]))]
        tokens = tokens[shared]
        row_indices = self.owners[shared]
        row_ends = np.cumsum(np.bincount(row_indices, minlength=len(self.sizes)))[
            row_indices
        ]
        sizes = self.sizes[row_indices]
        suffix_sizes = row_ends - np.arange(len(tokens))
        numerator, denominator = self._similarity.ratio
        prefix = np.flatnonzero(suffix_sizes * denominator >= sizes * numerator)

        # Each sketch bit is the parity of the number of later shingles in one bucket of the key space.
        posting_columns = {
            "token": tokens[prefix].view(np.int64),
            "position": (sizes - suffix_sizes)[prefix],
        }
        sketch_index, bit_index = np.divmod(
            tokens % np.uint64(64 * len(_SKETCH_COLUMNS)), np.uint64(64)
        )
        for index, name in enumerate(_SKETCH_COLUMNS):
            parity = np.bitwise_xor.accumulate(
                (sketch_index == index).astype(np.uint64) << bit_index
            ).view(np.int64)
            posting_columns[name] = parity[prefix] ^ parity[row_ends[prefix] - 1]
        postings = pa.StructArray.from_arrays(
            posting_columns.values(), posting_columns.keys()
        )
        return {
            "doc_id": self._rows["doc_id"],
            "text_key": self._rows["text_key"],
            "n_shingles": self.sizes,
            "prefix": to_list_array(
                postings,
                row_indices[prefix].searchsorted(np.arange(len(self.sizes) + 1)),
            ),
        }


class _PrefixJoin:
    """A prefix-filtered self-join, with `members` per input row, `texts` per distinct text, and prefix `postings`."""

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig, stager: Stager
    ):
        self._similarity, self._hold = similarity, stager
        keyed_documents = select_id_and_text(documents).withColumn(
            "text_key", text_key("text")
        )
        schema = f"doc_id bigint, text_key binary, n_shingles bigint, prefix array<struct<{_POSTING_SCHEMA}>>"
        # Short keys suffice: a hash collision only adds a false-positive candidate, which verification drops.
        rows = stager(
            TextBlocks(keyed_documents, stager).with_corpus_counts(
                partial(_Shingles, similarity), schema, key_bytes=4
            )
        )
        self.members = rows.drop("prefix")
        grouped_by_text = rows.filter(F.size("prefix") > 0).groupBy(
            "text_key", "n_shingles", "prefix"
        )
        texts = grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        self.texts = stager(texts.withColumn("node", F.monotonically_increasing_id()))
        self.postings = stager(self._useful_postings())
        self._sets = stager(self._sets_of(keyed_documents))

    def candidates(
        self, probes: DataFrame, postings: DataFrame, condition: Column
    ) -> DataFrame:
        """Return pairs of a probe `a` and a posting `b` that share a token, satisfy `condition` and pass the filters.

        Postings are salted and each probe is replicated to every salt, so a hot token cannot overload a single task.
        """
        num_salts = F.ceil(F.col("nodes") / POSTINGS_PER_LOT)
        a = probes.withColumn(
            "lot", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).alias("a")
        b = postings.withColumn("lot", F.pmod(F.xxhash64("node"), num_salts)).alias("b")
        candidate_pairs = a.join(b, ["token", "lot"]).filter(
            condition & self._may_link(F.col("a.entry"), F.col("b.entry"))
        )
        return _distinct_pairs(candidate_pairs, "b.node", hub="a.node")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Filter the distinct candidate `pairs` to those that meet the threshold, and add their `jaccard`."""
        # Join the hub's set last. Rows are wide by then, so adaptive execution splits skewed partitions by true cost.
        spokes = pairs.withColumn("spoke", F.col("a") + F.col("b") - F.col("hub"))
        with_sets = spokes.join(self._sets.toDF("spoke", "one"), "spoke").join(
            self._sets.toDF("hub", "other"), "hub"
        )
        shared = F.size(F.array_intersect("one", "other")).cast("bigint")
        total_size = F.size("one") + F.size("other")
        matches = with_columns_once(with_sets, {"shared": shared}).filter(
            self._similarity.reached(F.col("shared"), total_size)
        )
        return matches.select(
            "a",
            "b",
            (F.col("shared") / (total_size - F.col("shared"))).alias("jaccard"),
        )

    def groups(self) -> DataFrame:
        """Return `root`, `component_id`, `component_size` and `is_first` per `text_key` in a multi-row component."""
        texts = _with_roots(
            self.texts.select("node", "text_key", "doc_id", "copies"), self._roots()
        )
        representative = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", "text_key")
        ).alias("first")
        components = texts.groupBy("root").agg(
            representative, F.sum("copies").alias("component_size")
        )
        return texts.join(
            broadcast_if_small(self._hold(components.filter("component_size > 1"))),
            "root",
        ).select(
            "text_key",
            "root",
            F.col("first.doc_id").alias("component_id"),
            "component_size",
            (F.col("first.text_key") == F.col("text_key")).alias("is_first"),
        )

    def _roots(self) -> DataFrame:
        """Compute the connected components of the similarity graph without verifying already connected pairs.

        Each posting is first compared with its token's pivot only, which connects a group of near duplicates with
        about one pair per member. For tokens with many unconnected postings, more pivots are sampled for as long as
        that makes progress. The full join then needs only cross-component pairs, where at least one side is outside
        the token's largest component. Pivots are only an optimisation and do not affect the result.
        """
        checked_pairs = self._hold(
            _distinct_pairs(self.postings.filter("meets_pivot"), "node", hub="pivot")
        )
        roots = connected_components(
            self._hold(self.verified(checked_pairs).drop("jaccard")), self._hold
        )
        unresolved_count = math.inf
        for iteration in itertools.count():
            postings_with_roots = _with_roots(self.postings, roots)
            tokens = self._hold(_find_cross_component_tokens(postings_with_roots))
            hot_tokens = tokens.filter(F.col("outsiders") > CROWDED_TOKEN)
            previous_count = unresolved_count
            unresolved_count = hot_tokens.agg(F.sum("open_pairs")).first()[0] or 0
            should_sample = (
                0 < unresolved_count < _MAX_UNRESOLVED_RATIO * previous_count
            )
            postings_with_roots = postings_with_roots.join(
                broadcast_if_small(self._hold(hot_tokens) if should_sample else tokens),
                "token",
            )
            probes = (
                _sample_pivots(postings_with_roots, iteration)
                if should_sample
                else postings_with_roots.filter("root != largest")
            )
            cross_component_pairs = self.candidates(
                probes, postings_with_roots, F.col("a.root") != F.col("b.root")
            )
            new_pairs = self._hold(
                cross_component_pairs.join(checked_pairs, ["a", "b"], "left_anti")
            )
            checked_pairs = checked_pairs.union(new_pairs)
            new_edges = self._hold(self.verified(new_pairs).drop("jaccard"))
            if not new_edges.isEmpty():
                roots = connected_components(roots.union(new_edges), self._hold)
            if not should_sample:
                return roots

    def _useful_postings(self) -> DataFrame:
        """Return postings that could match another on their token, with the lowest-position one's node as `pivot`."""
        entry = F.struct(
            "position", F.col("n_shingles").alias("size"), "node", *_SKETCH_COLUMNS
        ).alias("entry")
        postings = self.texts.select("node", "n_shingles", F.inline("prefix")).select(
            "token", "node", entry
        )
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("nodes"),
            F.min("entry.size").alias("least_size"),
            F.min("entry").alias("central"),
        )
        entry = F.col("entry")
        pivot_entry = F.col("central")
        may_match_pivot = (entry.node != pivot_entry.node) & self._may_link(
            entry, pivot_entry
        )
        # Adaptive execution can split a hot token only if the join does not share its stage with an aggregate.
        return (
            postings.join(self._hold(token_stats.filter(F.col("nodes") > 1)), "token")
            .filter(
                self._similarity.reached(
                    entry.size - entry.position, entry.size + F.col("least_size")
                )
            )
            .select(
                "token",
                "nodes",
                "node",
                "entry",
                pivot_entry.node.alias("pivot"),
                may_match_pivot.alias("meets_pivot"),
            )
        )

    def _may_link(self, a: Column, b: Column) -> Column:
        """Apply the length, positional and suffix filters.

        A matching pair passes them at its rarest common shingle, since no earlier shingle is shared.
        """
        total_size = a.size + b.size
        suffix_size_a = a.size - a.position
        suffix_size_b = b.size - b.position
        length_bound = F.least(a.size, b.size)
        position_bound = F.least(suffix_size_a, suffix_size_b)
        # Each differing sketch bit implies a shingle present in only one of the two suffixes.
        suffix_bound = F.shiftright(
            suffix_size_a
            + suffix_size_b
            - sum(F.bit_count(a[name].bitwiseXOR(b[name])) for name in _SKETCH_COLUMNS),
            1,
        )
        return self._similarity.reached(
            F.least(length_bound, position_bound, suffix_bound), total_size
        )

    def _sets_of(self, keyed_documents: DataFrame) -> DataFrame:
        """Recompute the full shingle set of each node with a posting, which is cheaper than storing all sets."""
        similarity = self._similarity

        def build_shingle_sets(rows: pa.RecordBatch) -> Columns:
            shingles = _Shingles(similarity, rows)
            return {
                "node": rows["node"],
                "shingles": to_list_array(
                    shingles.keys.view(np.int64), sizes_to_offsets(shingles.sizes)
                ),
            }

        candidate_nodes = self.texts.select("node", "text_key").join(
            self.postings.select("node").distinct(), "node"
        )
        texts = (
            join_by_text(keyed_documents, self._hold(candidate_nodes), "inner")
            .select("node", "text")
            .distinct()
        )
        return map_slices(
            texts, build_shingle_sets, "node bigint, shingles array<bigint>"
        )


def _distinct_pairs(rows: DataFrame, node: str, hub: str) -> DataFrame:
    """Deduplicate pairs as `a` < `b`. `hub` is the potentially skewed side, which may appear in very many pairs."""
    return rows.groupBy(
        F.least(node, hub).alias("a"), F.greatest(node, hub).alias("b")
    ).agg(F.max(hub).alias("hub"))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_cross_component_tokens(postings_with_roots: DataFrame) -> DataFrame:
    """Return multi-component tokens with the `largest` one and counts of postings outside it and unresolved pairs."""
    component_counts = (
        postings_with_roots.groupBy("token", "root").count().groupBy("token")
    )
    count_outside_largest = F.sum("count") - F.max("count")
    unresolved_count = (count_outside_largest.cast("double") * F.sum("count")).alias(
        "open_pairs"
    )
    largest_component = F.max_by("root", "count").alias("largest")
    return component_counts.agg(
        largest_component, count_outside_largest.alias("outsiders"), unresolved_count
    ).filter("outsiders > 0")


def _sample_pivots(postings_with_roots: DataFrame, seed: int) -> DataFrame:
    """Sample a few components per token, weighted by size, and return the lowest-position posting of each."""
    sample_key = F.min(F.xxhash64("node", F.lit(seed))).alias("draw")
    component_pivots = postings_with_roots.groupBy("token", "nodes", "root").agg(
        F.min("entry").alias("entry"), sample_key
    )
    return top_per_group(
        component_pivots, ["token"], ["draw"], SAMPLED_PIVOTS, "place"
    ).withColumn("node", F.col("entry.node"))
