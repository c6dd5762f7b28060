"""Sequence packing for tokenised documents, using non-negative least squares on their length histogram.

Documents longer than a sequence are split into pieces. Spark counts the pieces per size bucket, a packing plan is
built from that histogram, and each piece is placed according to its rank within its bucket. Pieces that cannot be
packed efficiently (e.g. many just over half a sequence long) are concatenated and split at sequence boundaries.
"""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.llm.batches import (
    Columns,
    sizes_to_offsets,
    to_list_array,
    map_slices,
    concat_ranges,
)
from varve.llm.packing_plan import PackingStrategy, plan_windows
from varve.llm.tables import select_id_and_text, join_by_text, text_key
from varve.llm.tokenizing import encoder_for
from varve.operators.frames import literal_frame
from varve.operators.lookup import lookup
from varve.scratch import Stager, stage, workspace

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# Maximum number of size buckets. Rounding lengths up wastes half a bucket width per piece on average.
SIZE_BUCKETS = 256
MAX_PACKING_DEPTH = 4
MIN_FILL_RATIO = 0.97

_PLACEMENT_SCHEMA = "size bigint, first_rank bigint, end_rank bigint, first_position bigint, together int, stride int"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    depth: int = MAX_PACKING_DEPTH,
    least_fill: float = MIN_FILL_RATIO,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise documents, append `end_id` to each and pack them into sequences, returning one row per piece.

    Each row has `doc_id`, `start`, `length`, `ids_crc32` (over the little-endian 32-bit token ids), `doc_tokens`,
    `sequence_id`, a contiguous `offset` and, if `keep_ids` is set, `ids`. A null or empty text produces one piece
    containing only `end_id`. Pieces in the same size bucket are interchangeable, so which ones share a sequence
    depends on the input partitioning. Every row is packed, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces empty output.

    The solver combines up to `depth` pieces per sequence. Pieces whose sequence would have a fill ratio below
    `least_fill` may be split once more; set it to 0 to disable this. The tokenizer file is read on the driver and
    defaults to `TOKENIZER_FILE` in the directory given by the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    slicer = _TokenSlicer(
        spark,
        Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)),
        end_id,
        keep_ids,
    )
    bucket_width = next(
        n
        for n in range(-(-sequence_tokens // SIZE_BUCKETS), sequence_tokens + 1)
        if sequence_tokens % n == 0
    )
    texts = select_id_and_text(documents).withColumn("text_key", text_key("text"))
    # Stage token ids once and exclude them from planning. Staging also pins the piece ids, which a retry would change.
    pieces = stage(
        slicer.first_cut(texts, sequence_tokens).withColumn(
            "piece", F.monotonically_increasing_id()
        )
    )
    with workspace(spark) as stage_temp:
        ranked, histogram = _rank_by_size(
            pieces.drop("ids"),
            bucket_width,
            sequence_tokens // bucket_width,
            stage_temp,
        )
        placements = _plan_placements(
            plan_windows(histogram, depth), bucket_width, sequence_tokens, least_fill
        )
        assigned = stage(
            _assign_to_sequences(
                ranked,
                literal_frame(spark, placements, _PLACEMENT_SCHEMA),
                sequence_tokens,
            )
        )

    packed = assigned.filter("NOT recut")
    resplit = assigned.filter("recut")
    if keep_ids:
        packed = pieces.select("piece", "ids").join(packed, "piece")
    if not resplit.isEmpty():
        packed = packed.unionByName(slicer.refill(resplit, texts))
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packed.select(*columns, "ids") if keep_ids else packed.select(*columns)


def assemble_sequences(
    packed: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return the concatenated `ids` of each `sequence_id`, with `piece_lengths` for building attention masks.

    Sequences are padded to `sequence_tokens` unless their length is a power of two.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .withColumn("ids", F.flatten("pieces.ids"))
    )
    padding = F.when(F.bit_count(F.size("ids")) == 1, 0).otherwise(
        sequence_tokens - F.size("ids")
    )
    ids = F.concat("ids", F.array_repeat(F.lit(pad_id), padding))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("piece_lengths")
    )


class _TokenSlicer:
    """Tokenises texts on the executors and slices their token ids."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: Path, end_id: int, keep_ids: bool
    ):
        self._definition = spark.sparkContext.broadcast(
            tokenizer_file.read_text(encoding="utf-8")
        )
        self._end_id = end_id
        self._content = (
            "ids_crc32 bigint, ids array<int>" if keep_ids else "ids_crc32 bigint"
        )

    def first_cut(self, texts: DataFrame, max_tokens: int) -> DataFrame:
        """Split each text into pieces of `max_tokens` tokens. The last piece may be shorter."""

        def split_batch(batch: pa.RecordBatch) -> Columns:
            ids, offsets = self._encode(batch)
            doc_tokens = np.diff(offsets)
            counts = -(-doc_tokens // max_tokens)
            row_indices = np.repeat(np.arange(len(batch)), counts)
            starts = concat_ranges(np.zeros_like(counts), counts) * max_tokens
            lengths = np.minimum(doc_tokens[row_indices] - starts, max_tokens)
            key_columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "text_key")
            }
            range_columns = {
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
            }
            return (
                key_columns
                | range_columns
                | _build_piece_columns(ids, offsets[row_indices] + starts, lengths)
            )

        schema = f"doc_id bigint, text_key binary, start bigint, length bigint, doc_tokens bigint, {self._content}"
        return map_slices(texts, split_batch, schema)

    def refill(self, pieces: DataFrame, texts: DataFrame) -> DataFrame:
        """Recompute token ids and checksums for `pieces` whose ranges changed, re-tokenising only their source texts.

        Splits fall on multiples of the bucket width, so a text has at most two distinct ranges per size bucket,
        regardless of how many duplicates it has.
        """
        ranges = pieces.select("text_key", "start", "length").distinct()
        source_texts = join_by_text(
            texts.drop("doc_id"), ranges.select("text_key").distinct(), "inner"
        ).distinct()

        def slice_batch(batch: pa.RecordBatch) -> Columns:
            ids, offsets = self._encode(batch)
            piece_columns = _build_piece_columns(
                ids,
                offsets[:-1] + batch["start"].to_numpy(),
                batch["length"].to_numpy(),
            )
            return dict(zip(batch.column_names, batch.columns)) | piece_columns

        recomputed = map_slices(
            ranges.join(source_texts, "text_key"),
            slice_batch,
            f"{ranges.schema.toDDL()}, {self._content}",
        )
        return lookup(
            pieces.drop("ids_crc32", "ids"), stage(recomputed), ranges.columns, "inner"
        )

    def _encode(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encoder_for(self._definition.value).encode(batch["text"])
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def _build_piece_columns(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Columns:
    pieces = [ids[start : start + length] for start, length in zip(starts, lengths)]
    flat_ids = np.concatenate(pieces).view("<i4")
    return {
        "ids_crc32": list(map(zlib.crc32, pieces)),
        "ids": to_list_array(flat_ids, sizes_to_offsets(lengths)),
    }


def _rank_by_size(
    pieces: DataFrame, bucket_width: int, num_buckets: int, stage_temp: Stager
) -> tuple[DataFrame, np.ndarray]:
    """Return the pieces with their `size` bucket and zero-based `rank` within it, along with the size histogram."""
    # Salt the window partition key so that a dominant size or a heavily duplicated row does not cause skew.
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumns(
        {
            "size": F.ceil(F.col("length") / bucket_width),
            "lot": F.pmod(F.xxhash64("piece"), num_salts),
        }
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("lot")
    ) - F.col("count")
    salt_counts = stage_temp(
        salted.groupBy("size", "lot").count().withColumn("earlier", rank_offset)
    )
    histogram = np.zeros(num_buckets + 1, np.int64)
    for size, count in salt_counts.groupBy("size").sum("count").collect():
        histogram[size] = count

    salted_window = Window.partitionBy("size", "lot").orderBy("piece")
    ranked = lookup(
        salted.withColumn("rank", F.row_number().over(salted_window) - 1),
        salt_counts,
        ["size", "lot"],
        "inner",
    )
    return (
        ranked.select(
            *pieces.columns, "size", (F.col("earlier") + F.col("rank")).alias("rank")
        ),
        histogram,
    )


def _plan_placements(
    strategies: list[PackingStrategy],
    bucket_width: int,
    sequence_tokens: int,
    least_fill: float,
) -> list[tuple]:
    """Map each size bucket's rank ranges to global token positions, producing a few rows per bucket.

    Starting at `first_position`, the position advances by `stride` for every `together` ranks. The stride is one
    sequence for strategies that meet `least_fill`, and the piece's bucketed length for underfilled strategies,
    which are placed last.
    """

    def is_underfilled(strategy: PackingStrategy) -> bool:
        return (
            sum(strategy.sizes.elements()) * bucket_width < least_fill * sequence_tokens
        )

    placements, next_rank, position = [], Counter(), 0
    for strategy in sorted(strategies, key=is_underfilled):
        for size, count in strategy.sizes.items():
            num_pieces = count * strategy.repeats
            group_size, stride = (
                (1, size * bucket_width)
                if is_underfilled(strategy)
                else (count, sequence_tokens)
            )
            placements.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + num_pieces,
                    position,
                    group_size,
                    stride,
                )
            )
            next_rank[size] += num_pieces
            position += num_pieces * stride if is_underfilled(strategy) else 0
        position += (
            0 if is_underfilled(strategy) else strategy.repeats * sequence_tokens
        )
    return placements


def _assign_to_sequences(
    ranked: DataFrame, placements: DataFrame, sequence_tokens: int
) -> DataFrame:
    """Add `sequence_id` and `offset`. Pieces that cross a sequence boundary are split in two and flagged `recut`."""
    placed = (
        ranked.join(F.broadcast(placements), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "position",
            F.expr("first_position + (rank - first_rank) div together * stride"),
        )
    )
    length = F.col("length")
    head_length = F.least(length, sequence_tokens - F.col("position") % sequence_tokens)
    splits = F.explode(
        F.create_map(F.lit(0), head_length, head_length, length - head_length)
    ).alias("skipped", "kept")
    shifted_columns = {
        name: F.col(name) + F.col("skipped") for name in ("start", "position")
    }
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "position", F.desc("size"), "rank"
    )
    return (
        placed.select("*", splits)
        .filter("kept > 0")
        .withColumns(
            {
                **shifted_columns,
                "recut": F.col("kept") < length,
                "length": F.col("kept"),
            }
        )
        .withColumn("sequence_id", F.expr(f"position div {sequence_tokens}"))
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
        .select(*ranked.drop("size", "rank").columns, "sequence_id", "offset", "recut")
    )
