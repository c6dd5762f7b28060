"""Read standard CSV files with schema inference."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from varve.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from varve.functions.text import column_named, is_full_match
from varve.operators.frames import literal_frame
from varve.operators.profile import profile_columns

_TYPES = {
    "integer": "bigint",
    "float": "double",
    "timestamp": "timestamp_ntz",
    "text": "string",
}
_NON_FINITE_PATTERN = r"(?i:nan|[+-]?inf(?:inity)?)"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?{_TIMEZONE_PATTERN}?)?)?"
)


@dataclass(frozen=True)
class InferredCsv:
    """The typed `rows` and a `profile` of each column's position, inferred type, and missing and non-empty counts."""

    rows: DataFrame
    profile: DataFrame


def read_csv_inferred(
    spark: SparkSession, path: str, view: str | None = None, multiline: bool = True
) -> InferredCsv:
    """Read CSV files with a header, inferring each column's type from all of its values.

    If `view` is set, also register the result as a temporary view with that name.
    Supporting quoted line breaks forces one task per file; pass `multiline=False` to split large files that have none.
    """
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=multiline)
    profile_df = profile_columns(raw_df, _build_profile_aggregates)
    column_stats = profile_df.collect()
    df = raw_df.select(
        *(
            column_named(stats.column_name).try_cast(_infer_column_type(stats))
            for stats in column_stats
        )
    )
    if view:
        df.createOrReplaceTempView(view)
    return InferredCsv(
        df,
        literal_frame(spark, column_stats, profile_df.schema).drop(
            "data_type", "zoned"
        ),
    )


def _build_profile_aggregates(field: Column) -> dict[str, Column]:
    non_empty_count = F.count_if(field != "")

    def all_match(condition: Column) -> Column:
        return (non_empty_count > 0) & (F.count_if(condition) == non_empty_count)

    is_timestamp = (
        is_full_match(field, _ISO_TIMESTAMP_PATTERN)
        & field.try_cast("timestamp_ntz").isNotNull()
    )
    inferred_type = (
        F.when(
            all_match(
                is_full_match(field, INTEGER_PATTERN)
                & field.try_cast("bigint").isNotNull()
            ),
            "integer",
        )
        .when(
            all_match(is_full_match(field, f"{NUMBER_PATTERN}|{_NON_FINITE_PATTERN}")),
            "float",
        )
        .when(all_match(is_timestamp), "timestamp")
        .otherwise("text")
    )
    return {
        "kind": inferred_type,
        "zoned": F.bool_or(
            is_full_match(field, rf"[\d-]{{10}}[T ][\d:.]++{_TIMEZONE_PATTERN}")
        ),
        "row_count": F.count("*"),
        "missing": F.count("*") - non_empty_count,
        "filled": non_empty_count,
    }


def _infer_column_type(stats: Row) -> str:
    """Return the Spark type for a profiled column. Time-zone-aware values need `timestamp` so their offset applies."""
    return (
        "timestamp" if stats.kind == "timestamp" and stats.zoned else _TYPES[stats.kind]
    )
