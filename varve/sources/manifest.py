"""Sizes and checksums of landed files."""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKSUM_DIGITS = 16

_FINGERPRINT_SCHEMA = (
    "file_name string, size_bytes bigint, sha256_16 string, landed_at timestamp_ntz"
)


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Compute each file's size and SHA-256 prefix from its full content in `file_bytes`."""
    return files.select(
        "file_name",
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
        F.sha2("file_bytes", 256).substr(1, CHECKSUM_DIGITS).alias("sha256_16"),
        "landed_at",
    )


def fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 prefix of arbitrarily large files from their numbered lines.

    A line feed is appended to each line. If `lines` has a `file_size` column, the content is truncated to that
    size, which handles files without a trailing line feed.
    SHA-256 is sequential, so each file is streamed through a single task, one batch of lines at a time.
    """
    output_schema = to_arrow_schema(StructType.fromDDL(_FINGERPRINT_SCHEMA))

    def split_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()
            yield from (
                batch[start:end] for start, end in itertools.pairwise([0, *run_ends])
            )

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in itertools.groupby(
            split_by_file(batches), key=lambda chunk: chunk["file_name"][0].as_py()
        ):
            checksum = hashlib.sha256()
            bytes_read = 0
            landed_at = None
            for chunk in chunks:
                data = b"".join(chunk["data"].to_numpy(zero_copy_only=False))
                file_size = chunk["file_size"][0].as_py()
                data = data if file_size is None else data[: file_size - bytes_read]
                checksum.update(data)
                bytes_read += len(data)
                landed_at = max(
                    filter(None, (landed_at, pc.max(chunk["landed_at"]).as_py())),
                    default=None,
                )
            checksum_prefix = checksum.hexdigest()[:CHECKSUM_DIGITS]
            yield pa.record_batch(
                [[name], [bytes_read], [checksum_prefix], [landed_at]],
                schema=output_schema,
            )

    with_size_df = (
        lines
        if "file_size" in lines.columns
        else lines.withColumn("file_size", F.lit(None).cast("bigint"))
    )
    line_bytes = (
        F.concat(F.coalesce("content", F.lit("")), F.lit("\n"))
        .cast("binary")
        .alias("data")
    )
    sorted_df = with_size_df.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    return sorted_df.select(
        "file_name", "landed_at", "file_size", line_bytes
    ).mapInArrow(hash_files, _FINGERPRINT_SCHEMA)
