"""Helpers for creating, unioning and reshaping DataFrames."""

import functools
import itertools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with the mapping key of each row's source."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, evaluating expensive expressions such as parsers only once per row.

    The new columns come last. Catalyst inlines a projected expression at every reference in a downstream filter,
    so validating parsed values would parse each row many times. Generator output is not inlined.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    exploded = df.select("*", F.explode(F.array(computed)).alias("_computed"))
    return exploded.drop(*columns).select("*", "_computed.*").drop("_computed")


def fill_missing(
    df: DataFrame, column: str, fill_value: object, flag_col: str = "was_null"
) -> DataFrame:
    """Replace nulls in `column` with `fill_value` and flag the affected rows in `flag_col`."""
    return df.withColumns(
        {
            flag_col: F.col(column).isNull(),
            column: F.coalesce(column, F.lit(fill_value)),
        }
    )


def unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append `_2`, `_3`, etc. to each name that collides with `taken` or an earlier name, ignoring case."""
    names, used, result = list(names), {name.lower() for name in taken}, []
    input_names = {name.lower() for name in names}
    for name in names:
        if name.lower() in used:
            candidates = (f"{name}_{suffix}" for suffix in itertools.count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used | input_names
            )
        used.add(name.lower())
        result.append(name)
    return result
