"""Field definitions for parsing fixed-width records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnTransform = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A fixed-width field at the 1-based character position `start`. Short records yield a truncated value.

    `convert` casts the raw text, which must first pass `is_valid`. The steps are separate so that a job that has
    already validated a load can convert it without validating again.
    """

    start: int
    length: int
    convert: ColumnTransform | None = None
    is_valid: ColumnTransform | None = None

    def text(self, record_col: str) -> Column:
        return F.substring(record_col, self.start, self.length)

    def value(self, text: Column) -> Column:
        """Convert text that has already been validated."""
        return self.convert(text) if self.convert else text

    def value_or_null(self, text: Column) -> Column:
        return (
            F.when(self.is_valid(text), self.value(text))
            if self.is_valid
            else self.value(text)
        )
