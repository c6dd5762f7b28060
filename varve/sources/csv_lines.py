"""Parse CSV files that have a preamble above the header from a DataFrame of numbered lines.

Spark's CSV source cannot skip a preamble and assumes all files share one column order. This reader resolves
columns from each file's own header while preserving the parallelism of the input.
The input columns are `file_name`, `line_no`, `content` and `landed_at`.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.delimited import Dialect
from varve.functions.text import strip_carriage_return
from varve.operators.frames import with_columns_once
from varve.operators.lookup import lookup
from varve.operators.sizing import materialise_for_size_estimate


@dataclass(frozen=True)
class CsvLayout:
    """Expected CSV layout. `columns` maps each required header name to its output column name."""

    columns: Mapping[str, str]
    dialect: Dialect = Dialect()
    header_line: int = 2


class CsvFiles:
    """Validates headers and parses records for the CSV files in `lines`."""

    def __init__(self, lines: DataFrame, layout: CsvLayout):
        self._lines = lines
        self._layout = layout
        self._required = F.lit(list(layout.columns))
        # Zero-based index of each required column's first occurrence in the header, or -1 if missing.
        positions = F.transform(
            self._required,
            lambda name: F.array_position("fields", name).cast("int") - 1,
        )
        headers = self._with_fields(
            lines.filter(F.col("line_no") == layout.header_line)
        )
        self._headers = materialise_for_size_estimate(
            headers.select("file_name", positions.alias("positions"))
        )

    def check(self) -> DataFrame:
        """Validate headers and return each file's `accepted` flag, `missing_columns` and `records` count."""
        record_counts = self._lines.groupBy("file_name").agg(
            F.count_if(self._is_record()).alias("records")
        )
        missing = F.filter(
            self._required,
            lambda _, index: F.coalesce(F.get("positions", index), F.lit(-1)) < 0,
        )
        return (
            record_counts.join(self._headers, "file_name", "left")
            .withColumn("missing_columns", F.array_join(missing, " | "))
            .select(
                "file_name",
                (F.col("missing_columns") == "").alias("accepted"),
                "missing_columns",
                "records",
            )
        )

    def records(self) -> DataFrame:
        """Parse records into the layout's columns, plus `file_name` and `landed_at`.

        Empty or missing fields become null. Files whose header lacks a required column are skipped.
        """
        column_names = self._layout.columns.values()
        data_lines = self._lines.filter(self._is_record())
        accepted_df = lookup(
            data_lines,
            self._headers.filter(F.array_min("positions") >= 0),
            "file_name",
            "inner",
        )
        field_exprs = {
            name: F.get("fields", F.get("positions", index))
            for index, name in enumerate(column_names)
        }
        values = (F.nullif(name, F.lit("")).alias(name) for name in column_names)
        return with_columns_once(self._with_fields(accepted_df), field_exprs).select(
            *values, "file_name", "landed_at"
        )

    def _is_record(self) -> Column:
        return (F.col("line_no") > self._layout.header_line) & ~F.col("content").isin(
            "", "\r"
        )

    def _with_fields(self, lines: DataFrame) -> DataFrame:
        stripped_df = lines.withColumn(
            "content", strip_carriage_return(F.col("content"))
        )
        return with_columns_once(
            stripped_df, {"fields": self._layout.dialect.split(F.col("content"))}
        )
