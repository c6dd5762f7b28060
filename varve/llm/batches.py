"""Run vectorized code in Spark tasks, on Arrow batch slices small enough to fit in worker memory."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.shipping import ship_package

# Vectorized code needs tens of bytes of memory per byte of input text.
SLICE_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and set the Arrow batch size to `SLICE_BYTES` unless already configured.

    By default Spark sends batches of up to 64 MB, and each task holds several copies of a batch off-heap.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, ending each once its total size reaches `max_bytes`. Texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = min(
            int(np.searchsorted(end_offsets, start_offset + max_bytes)) + 1, len(texts)
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch slice of `df`. The `text` column must not contain nulls."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    func(batch[row_slice]), schema=output_schema
                )

    return df.mapInArrow(process_batches, schema)


def score_column(
    spark: SparkSession, scorer: Callable[[pa.Array], np.ndarray], text: Column
) -> Column:
    """Score each text in an Arrow UDF. `scorer` and its fixed-size model are broadcast once to each executor."""
    prepare_workers(spark)
    scorer_bc = spark.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(
                        scorer_bc.value(texts[row_slice])
                        for row_slice in text_slices(texts)
                    ),
                ]
            )
        )

    return scores(text)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array where list i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
