"""Read raw quote files and validate their structure before ingestion."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.text import any_of, strip_carriage_return
from varve.functions.times import timestamp_ntz_literal
from varve.operators.frames import literal_frame
from varve.quotes.records import HEADER, RECORD_BYTES, TRADE, TRAILER
from varve.quotes.years import extract_file_year
from varve.sources.storage import Storage, escape_glob
from varve.sources.tables import SCHEMAS, read_table
from varve.sources.text_files import read_lines

# Glob pattern for a year's files, relative to the raw directory.
YEAR_FILES = "ano={year}/COTAHIST_A{year}*.TXT"

FILE_KEY = ["source_file", "loaded_at"]


@dataclass(frozen=True)
class Delivery:
    """A listing of delivered `files` and their `lines`. Empty files appear only in `files`."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        return cls(
            read_table(spark, data_dir, "quote_files"),
            read_table(spark, data_dir, "quote_lines"),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, raw_dir: str, years: range | None, loaded_at: datetime
    ) -> "Delivery":
        """Read the files for `years` (all if None) as one load of plain text lines, with no header or quoting."""
        storage = Storage(spark)
        year_globs = ["[0-9]" * 4] if years is None else years
        patterns = (
            f"{escape_glob(raw_dir)}/{YEAR_FILES.format(year=year)}"
            for year in year_globs
        )
        paths = [
            entry.path
            for pattern in patterns
            for entry in storage.glob(pattern)
            if not entry.is_folder
        ]
        files = literal_frame(
            spark, [(path, loaded_at) for path in paths], SCHEMAS["quote_files"]
        )
        lines = read_lines(spark, paths).select(
            F.col("path").alias("source_file"),
            timestamp_ntz_literal(loaded_at).alias("loaded_at"),
            "line_no",
            "content",
        )
        relative_path = F.substring_index("source_file", "/", -2)
        return cls(
            files.withColumn("source_file", relative_path),
            lines.withColumn("source_file", relative_path),
        )

    def listed_years(self) -> set[int]:
        years = self.files.select(extract_file_year("source_file")).dropna().distinct()
        return {year for (year,) in years.collect()}


def get_line_fault(line: Column) -> Column:
    """Return the first structural check that `line` fails, or null. The line ending must already be stripped."""
    return (
        F.when(line == "", "blank_line")
        .when(F.octet_length(line) != RECORD_BYTES, "bad_width")
        .when(
            ~any_of(
                line.startswith(record_type) for record_type in (HEADER, TRADE, TRAILER)
            ),
            "bad_type",
        )
    )


def find_raw_faults(delivery: Delivery) -> DataFrame:
    """Return each invalid line with its `fault` and `width` in bytes, plus one row per empty file."""
    line = strip_carriage_return(F.col("content"))
    invalid_lines = delivery.lines.select(
        *FILE_KEY,
        "line_no",
        get_line_fault(line).alias("fault"),
        F.octet_length(line).alias("width"),
    ).filter(F.col("fault").isNotNull())
    empty_files = delivery.files.join(
        delivery.lines.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti"
    ).select(
        *FILE_KEY,
        F.lit(0).cast("bigint").alias("line_no"),
        F.lit("empty_file").alias("fault"),
        F.lit(0).alias("width"),
    )
    return invalid_lines.unionByName(empty_files.distinct())
