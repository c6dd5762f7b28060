"""Helpers for file years, the unit in which quotes are delivered, validated and overwritten.

Years have four digits, so there are at most 10,000 and jobs can safely collect one row per year to the driver.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError, MissingInputError
from varve.functions.text import extract_first_match
from varve.operators.frames import union_labelled
from varve.scratch import checkpoint

# Captures the year in a file name.
FILE_YEAR_PATTERN = r"COTAHIST_A(\d{4})"
LAST_YEAR = 9999


def extract_file_year(file_column: str) -> Column:
    """Extract the year from the file name, or null if absent. The directory's year and record dates are ignored."""
    return extract_first_match(file_column, FILE_YEAR_PATTERN).cast("int")


def broadcast_years(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame with a fixed number of rows per year, which stays small regardless of data volume."""
    return F.broadcast(df)


def year_range(
    first: int | None, last: int | None, known: Collection[int] = ()
) -> range:
    """Return the years from `first` to `last` inclusive. A missing bound extends to cover the `known` years."""
    years = [year for year in (first, last, *known) if year is not None]
    if not years:
        return range(0)
    first, last = min(years) if first is None else first, (
        max(years) if last is None else last
    )
    if not 0 <= first <= last <= LAST_YEAR:
        raise InvalidRequestError(
            f"{first} to {last} is not an ascending range of four-digit years."
        )
    return range(first, last + 1)


def find_missing_years(
    layers: Mapping[str, DataFrame], first: int | None = None, last: int | None = None
) -> DataFrame:
    """Return the (`layer`, `year`) pairs that have no rows. By default, the range spans the years of all layers."""
    layer_years = union_labelled(
        {name: df.select("year") for name, df in layers.items()}, "layer"
    )
    present = checkpoint(layer_years.distinct()).dropna()
    years = year_range(first, last, known=[row.year for row in present.collect()])
    expected = present.sparkSession.range(
        years.start, years.stop, numPartitions=1
    ).select(
        F.explode(F.lit(list(layers))).alias("layer"),
        F.col("id").cast("int").alias("year"),
    )
    return expected.join(broadcast_years(present), ["layer", "year"], "left_anti")


def require_years(years: Iterable[int], present: Collection[int], layer: str) -> None:
    """Raise `MissingInputError` listing any `years` that are not in `present`."""
    missing = sorted(set(years) - set(present))
    if missing:
        raise MissingInputError(
            f"There is no {layer} data for: {', '.join(map(str, missing))}"
        )
