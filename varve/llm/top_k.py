"""Exact top-k inner-product search using score-at-a-time evaluation on an impact-ordered index.

The index is a table of shards. Within a shard, each dimension's postings are grouped into segments by quantised
value. A query accumulates segments in descending order of impact and tracks an upper bound on the remaining score.
It terminates early once that bound prunes all but a few candidates, which are then rescored exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.llm.batches import (
    arrow_schema,
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    prepare_workers,
)
from varve.operators.lookup import lookup
from varve.scratch import stage

SCALE = 256
SHARD_VALUES = 1 << 20
QUERIES_PER_BLOCK = 2048

_NUM_LEVELS = 32
_NUM_ROUNDS = 8
# Once at most this fraction of a shard remains as candidates, exact rescoring is cheaper than reading more segments.
_RESCORE_FRACTION = 0.1
_SHARD_SCHEMA = """vec_ids array<bigint>, values array<bigint>, postings array<int>,
    sizes array<int>, dimensions array<int>, lows array<bigint>, highs array<bigint>"""
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return `vec_id` and an integer `vector` holding floor(scale * x) for each component x of `embedding`.

    Rows are dropped if the id, the vector or a component is null, if a component is not finite, or if the
    vector's norm is so large that a score could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, values_per_shard: int = SHARD_VALUES) -> DataFrame:
    """Index the output of `quantise_embeddings` without a shuffle.

    Each row of the result is a shard of about `values_per_shard` vector components.
    """
    prepare_workers(vectors.sparkSession)
    schema = arrow_schema(_SHARD_SCHEMA)

    def build_shard(table: pa.Table) -> pa.RecordBatch:
        matrix = _matrix(table["vector"])
        row_indices, dimensions = np.nonzero(matrix)
        values = matrix[row_indices, dimensions]
        step = np.abs(values).max(initial=0) // _NUM_LEVELS + 1
        segments = dimensions * 2 * _NUM_LEVELS + values // step
        order = np.argsort(segments, kind="stable")
        _, starts, sizes = np.unique(
            segments[order], return_index=True, return_counts=True
        )
        lows, highs = (
            ufunc.reduceat(values[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        segment_stats = sizes, dimensions[order[starts]], lows, highs
        columns = (
            table["vec_id"].to_numpy(),
            matrix.ravel(),
            row_indices[order],
            *segment_stats,
        )
        return pa.record_batch(
            [to_list_array(column, [0, len(column)]) for column in columns],
            schema=schema,
        )

    def generate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, num_dims = [], 1
        for batch in batches:
            num_dims = max(
                num_dims, pc.max(pc.list_value_length(batch["vector"])).as_py() or 0
            )
            table, shard_size = pa.Table.from_batches([*buffered, batch]), math.ceil(
                values_per_shard / num_dims
            )
            full_shards_end = len(table) - len(table) % shard_size
            yield from (
                build_shard(table.slice(start, shard_size))
                for start in range(0, full_shards_end, shard_size)
            )
            buffered = [
                remainder
                for remainder in table.slice(full_shards_end).to_batches()
                if len(remainder)
            ]
        if buffered:
            yield build_shard(pa.Table.from_batches(buffered))

    return vectors.select("vec_id", "vector").mapInArrow(generate_shards, _SHARD_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top k hits (`query_id`, `rank`, `vec_id`, `score`) for each query from `quantise_embeddings`.

    Indexed rows with the query's own id are excluded, and ties go to the smaller id. If there are fewer than k
    candidates, all are returned. Shorter vectors are zero-padded. Duplicate indexed rows are separate candidates,
    duplicate queries are deduplicated, and queries with the same id share one ranking. Other columns are ignored,
    and an empty index or query set produces an empty result.
    """
    if k < 1:
        raise InvalidRequestError("k must be at least 1.")
    prepare_workers(index.sparkSession)
    distinct_queries = stage(queries.select("vec_id", "vector").distinct())
    block_count = max(1, math.ceil(distinct_queries.count() / queries_per_block))
    block = F.pmod(F.hash("vec_id", "vector"), F.lit(block_count)).alias("block")
    blocks = stage(
        distinct_queries.groupBy(block).agg(
            F.collect_list(F.struct("vec_id", "vector")).alias("queries")
        )
    )
    schema = arrow_schema(_HITS_SCHEMA)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            shard, (ids, vectors) = _Shard(row), row["queries"].values.flatten()
            results = [
                shard.best(query_id, query, k)
                for query_id, query in zip(ids.to_numpy(), _matrix(vectors))
            ]
            query_ids = np.repeat(
                ids.to_numpy(), [len(scores) for _, scores in results]
            )
            yield pa.record_batch(
                [query_ids, *map(np.concatenate, zip(*results))], schema=schema
            )

    replicated_index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    hits = lookup(replicated_index, blocks, "block", "inner").mapInArrow(
        search_shards, _HITS_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten_lists(vectors)
    return matrix


class _Shard:
    """One row of the index, deserialised for querying."""

    def __init__(self, row: pa.StructScalar):
        def read_arrays(*names: str) -> list[np.ndarray]:
            return [row[name].values.to_numpy() for name in names]

        self._ids, self._sizes, self._dimensions = read_arrays(
            "vec_ids", "sizes", "dimensions"
        )
        values, postings, lows, highs = read_arrays(
            "values", "postings", "lows", "highs"
        )
        self._matrix = values.reshape(len(self._ids), len(values) // len(self._ids))
        self._segments = np.split(
            postings.astype(np.intp), sizes_to_offsets(self._sizes)[1:-1]
        )
        self._middles = (lows + highs) / 2
        self._errors = (highs - lows) / 2
        self._peaks = np.maximum(-lows, highs)

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the shard's top k vectors for a query."""
        num_dims = self._matrix.shape[1]
        query = np.append(query, np.zeros(num_dims, np.int64))[:num_dims]
        candidates = self.possible_members(
            query, np.flatnonzero(self._ids != query_id), k
        )
        ids = self._ids[candidates]
        scores = self._matrix[candidates] @ query
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune `candidates` by score upper bound and return the row indices that could still be in the top k."""
        weights = query[self._dimensions].astype(float)
        # Each segment's bound on the score error: its maximum impact until read, then only its quantisation error.
        error_bounds = np.abs(weights) * self._peaks
        order = np.argsort(-error_bounds)[: np.count_nonzero(error_bounds)]
        float_error = 1e-9 * error_bounds.sum()
        partial_scores = np.zeros(len(self._ids))
        for segments in np.array_split(order, _NUM_ROUNDS):
            if not len(segments) or len(candidates) <= max(
                k, _RESCORE_FRACTION * len(partial_scores)
            ):
                break
            postings = np.concatenate(
                [self._segments[segment] for segment in segments.tolist()]
            )
            impacts = weights[segments] * self._middles[segments]
            partial_scores += np.bincount(
                postings, np.repeat(impacts, self._sizes[segments]), len(partial_scores)
            )
            error_bounds[segments] = np.abs(weights[segments]) * self._errors[segments]

            # A vector is in at most one segment per dimension, and the minimum of any k exact scores is a lower
            # bound on the k-th best score.
            dimension_bounds = np.zeros(len(query))
            np.maximum.at(dimension_bounds, self._dimensions, error_bounds)
            candidate_scores = partial_scores[candidates]
            threshold = (
                self._matrix[candidates[np.argpartition(candidate_scores, -k)[-k:]]]
                @ query
            ).min()
            candidates = candidates[
                candidate_scores + dimension_bounds.sum() + float_error >= threshold
            ]
        return candidates
