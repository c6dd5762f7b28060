"""Count n-grams across a corpus and join the counts back to each document.

One row per n-gram would shuffle several times the size of the corpus, so rows carry packed bytes instead. Each block
of documents pre-aggregates its distinct keys, partitions them into hash buckets, and receives the corpus totals in
the same order. The bucket count scales with the corpus, and even the hottest key adds only a few bytes per block to
its bucket.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    Columns,
    arrow_schema,
    sizes_to_offsets,
    map_slices,
    concat_ranges,
)
from varve.llm.words import text_bytes
from varve.scratch import Stager

TEXT_BYTES_PER_BUCKET = 8 << 20
MIN_BUCKETS = 256


class NgramBlock(Protocol):
    """The n-grams of a block of rows: uniformly distributed 64-bit `keys`, with their row indices in `owners`."""

    keys: np.ndarray
    owners: np.ndarray

    def result(self, keys: np.ndarray, *totals: np.ndarray) -> Columns:
        """Build the block's output from each n-gram's key, as truncated for counting, and its corpus totals."""


class BlockReader(Protocol):
    def __call__(self, rows: pa.RecordBatch) -> NgramBlock: ...


class TextBlocks:
    """Rows with a `text` column, materialised once as compressed blocks that are stable across passes and retries."""

    def __init__(self, rows: DataFrame, stager: Stager):
        serialized = map_slices(
            rows, _serialize_batch, "text_bytes bigint, content binary"
        )
        self._blocks = stager(
            serialized.withColumn("block", F.monotonically_increasing_id())
        )

    def map(
        self, transform: Callable[[pa.RecordBatch], Columns], schema: str
    ) -> DataFrame:
        """Apply `transform` to each block and prepend the `block` id column to its output."""
        output_schema = arrow_schema(schema)

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, content in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                output = pa.RecordBatch.from_pydict(
                    transform(_deserialize_batch(content)), schema=output_schema
                )
                yield output.add_column(0, "block", pa.repeat(block_id, len(output)))

        return self._blocks.select("block", "content").mapInArrow(
            transform_blocks, f"block bigint, {schema}"
        )

    def with_corpus_counts(
        self,
        read_ngrams: BlockReader,
        schema: str,
        key_bytes: int,
        subsets: Sequence[str] = (),
    ) -> DataFrame:
        """Compute corpus-wide n-gram totals and return every block's `result`.

        The first total covers all rows. Each boolean column in `subsets` adds a total over the rows where it is true.
        Within a bucket of roughly a million keys, each key is identified by `key_bytes` bytes.
        """
        corpus_bytes = self._blocks.agg(F.sum("text_bytes")).first()[0] or 0
        bucket_bits = math.ceil(
            math.log2(max(MIN_BUCKETS, corpus_bytes / TEXT_BYTES_PER_BUCKET))
        )
        key_bits = min(8 * key_bytes, 64 - bucket_bits)
        dropped_bits = 64 - bucket_bits - key_bits

        count_columns = [f"count_{index}" for index in range(1 + len(subsets))]
        counts_ddl = ", ".join(f"{name} binary" for name in count_columns)
        partial_ddl = f"bucket bigint, keys binary, {counts_ddl}"
        totals_ddl = f"block bigint, bucket bigint, {counts_ddl}"
        totals_schema = arrow_schema(totals_ddl)
        result_schema = arrow_schema(schema)

        def count_block_ngrams(rows: pa.RecordBatch) -> Columns:
            ngrams = read_ngrams(rows)
            keys, inverse = np.unique(ngrams.keys >> dropped_bits, return_inverse=True)
            buckets, sizes = np.unique(keys >> key_bits, return_counts=True)
            masks = [
                slice(None),
                *(
                    rows[name].to_numpy(zero_copy_only=False)[ngrams.owners]
                    for name in subsets
                ),
            ]
            partial_counts = (
                _encode_varints(
                    np.bincount(inverse[mask], minlength=len(keys)),
                    sizes_to_offsets(sizes),
                )
                for mask in masks
            )
            low_bytes = (
                keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes].ravel()
            )
            packed_keys = _to_binary_array(
                low_bytes, sizes_to_offsets(sizes) * key_bytes
            )
            return {
                "bucket": buckets.view(np.int64),
                "keys": packed_keys,
                **dict(zip(count_columns, partial_counts)),
            }

        def sum_bucket_counts(partial_counts: pa.Table) -> pa.Table:
            low_bytes, offsets = text_bytes(partial_counts["keys"].combine_chunks())
            keys = (
                np.pad(low_bytes.reshape(-1, key_bytes), [(0, 0), (0, 8 - key_bytes)])
                .view("<u8")
                .ravel()
            )
            _, inverse = np.unique(keys, return_inverse=True)
            sums = (
                np.bincount(inverse, _decode_varints(partial_counts[name])).astype(
                    np.int64
                )
                for name in count_columns
            )
            totals = (
                _encode_varints(key_sums[inverse], offsets // key_bytes)
                for key_sums in sums
            )
            return pa.table(
                [partial_counts["block"], partial_counts["bucket"], *totals],
                schema=totals_schema,
            )

        def build_block_result(block: pa.Table, bucket_totals: pa.Table) -> pa.Table:
            ngrams = read_ngrams(_deserialize_batch(block["content"][0]))
            keys = ngrams.keys >> dropped_bits
            _, inverse = np.unique(keys, return_inverse=True)
            bucket_totals = bucket_totals.sort_by("bucket")
            totals = (
                _decode_varints(bucket_totals[name])[inverse] for name in count_columns
            )
            return pa.table(ngrams.result(keys, *totals), schema=result_schema)

        corpus_totals = (
            self.map(count_block_ngrams, partial_ddl)
            .groupBy("bucket")
            .applyInArrow(sum_bucket_counts, totals_ddl)
        )
        grouped_blocks = self._blocks.select("block", "content").groupBy("block")
        return grouped_blocks.cogroup(corpus_totals.groupBy("block")).applyInArrow(
            build_block_result, schema
        )


def _encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the counts between consecutive `offsets` as varints: seven data bits and a continuation bit per byte."""
    sizes = 1 + (128 ** np.arange(1, 9)).searchsorted(counts, side="right")
    data = (np.repeat(counts, sizes) >> 7 * concat_ranges(0, sizes)).astype(
        np.uint8
    ) | 128
    byte_offsets = sizes_to_offsets(sizes)
    data[byte_offsets[1:] - 1] &= 127
    return _to_binary_array(data, byte_offsets[offsets])


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    data, _ = text_bytes(column.combine_chunks())
    sizes = np.diff(np.flatnonzero(data < 128), prepend=-1)
    return np.add.reduceat(
        (data & 127) << 7 * concat_ranges(0, sizes), sizes_to_offsets(sizes)[:-1]
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _serialize_batch(rows: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return {
        "text_bytes": [rows["text"].nbytes],
        "content": [sink.getvalue().to_pybytes()],
    }


def _deserialize_batch(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
