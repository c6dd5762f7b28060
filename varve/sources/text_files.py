"""Read landed files as numbered lines or as whole binary files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.operators.frames import literal_frame
from varve.operators.lookup import lookup
from varve.scratch import stage
from varve.sources.storage import Storage, escape_glob

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
BYTE_ORDER_MARK = "\ufeff"


def decode(data: Column, encoding: str) -> Column:
    """Decode bytes to a string. Invalid UTF-8 becomes the replacement character instead of failing the job."""
    return (
        F.make_valid_utf8(data.cast("string"))
        if encoding == UTF_8
        else F.decode(data, encoding)
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one row per line: `path`, `landed_at`, `file_size`, 1-based `line_no` and byte-exact `content`.

    Lines are split on LF only; a preceding CR is preserved. Large files are read in parallel splits, and each
    split's line numbers are offset by the line count of the preceding splits. The scan is staged because Spark
    may split the files differently on recomputation.
    """
    staged_df = stage(
        spark.read.text([escape_glob(path) for path in paths], lineSep="\n").select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_size"),
            F.monotonically_increasing_id().alias("position"),
            (F.octet_length("value") + 1).alias("line_size"),
            F.col("value").alias("content"),
        )
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split")
    )
    # Spark strips a leading byte order mark (BOM), the only reason a file can be larger than the sum of its lines.
    has_bom = F.col("file_size") > F.sum("size").over(Window.partitionBy("uri"))
    splits_df = (
        staged_df.groupBy("uri", "split", "modified", "file_size")
        .agg(
            F.count("*").alias("lines"),
            F.max("position").alias("last"),
            F.sum("line_size").alias("size"),
        )
        .select(
            "uri",
            "split",
            _decode_uri_path(F.col("uri")).alias("path"),
            _to_utc_timestamp_ntz(F.col("modified")).alias("landed_at"),
            (cumulative_line_count - F.col("last")).alias("shift"),
            has_bom.alias("had_mark"),
        )
    )
    line_no = F.col("position") + F.col("shift")
    bom = F.when(F.col("had_mark") & (line_no == 1), BYTE_ORDER_MARK).otherwise("")
    return lookup(staged_df, splits_df, ["uri", "split"]).select(
        "path",
        "landed_at",
        "file_size",
        line_no.alias("line_no"),
        F.concat(bom, "content").alias("content"),
    )


def read_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one row per file (up to 2 GB each): `file_name`, `landed_at` and `file_bytes`."""
    files = spark.read.load(
        [escape_glob(path) for path in paths], format="binaryFile"
    ).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        _to_utc_timestamp_ntz(F.col("modificationTime")).alias("landed_at"),
        F.col("content").alias("file_bytes"),
    )
    return files.unionByName(_create_files_df(spark, paths, [b""]))


def find_files_without_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the empty and BOM-only files, which `read_lines` omits, with the same schema as `read_whole_files`."""
    return _create_files_df(spark, paths, [b"", BYTE_ORDER_MARK.encode()])


def _create_files_df(
    spark: SparkSession, paths: Sequence[str], contents: Sequence[bytes]
) -> DataFrame:
    storage = Storage(spark)
    candidates = (
        (path, storage.read_bytes(path))
        for path in paths
        if storage.size(path) in map(len, contents)
    )
    rows = [
        (path.rsplit("/", 1)[-1], storage.modified_at(path), data)
        for path, data in candidates
        if data in contents
    ]
    return literal_frame(
        spark, rows, "file_name string, landed_at timestamp_ntz, file_bytes binary"
    )


def split_lines(files: DataFrame, encoding: str) -> DataFrame:
    """Explode whole files into one row per line: `file_name`, `line_no`, `content`, `landed_at` and `file_size`."""
    lines = F.posexplode(F.split(decode(F.col("file_bytes"), encoding), "\n")).alias(
        "index", "content"
    )
    return files.select(
        "file_name", "landed_at", F.octet_length("file_bytes").alias("file_size"), lines
    ).select(
        "file_name",
        (F.col("index") + 1).cast("bigint").alias("line_no"),
        "content",
        "landed_at",
        "file_size",
    )


def _decode_uri_path(uri: Column) -> Column:
    """Percent-decode a URI, preserving plus signs, which `url_decode` alone would turn into spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
