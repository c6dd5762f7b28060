"""Column expressions for strings and codes."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that file headers may contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Empty input evaluates to false."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Empty input evaluates to true."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def is_non_empty(*columns: str) -> Column:
    """Check that all columns are non-null and non-empty. Whitespace-only strings count as non-empty."""
    return all_of(F.col(name).isNotNull() & (F.col(name) != "") for name in columns)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether `pattern` matches all of `text`. Avoids `$`, which would also accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_first_match(column: str, pattern: str) -> Column:
    """Extract the single capture group from the first match. Return null, not an empty string, if nothing matches."""
    return F.get(F.regexp_extract_all(column, F.lit(pattern)), 0)


def decode_utf8_or_latin1(text: Column) -> Column:
    """Decode the text as UTF-8, falling back to Latin-1 so that invalid bytes do not shift character offsets."""
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.decode(text.cast("binary"), "ISO-8859-1")
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF ending. Operates on bytes to be encoding-agnostic."""
    stripped = (
        line.cast("binary").substr(F.lit(1), F.octet_length(line) - 1).cast("string")
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def name_or_placeholder(name: Column, placeholder: str, code: Column) -> Column:
    """Return `name`, falling back to `placeholder (code)` if it is null. Return null if `code` is also null."""
    return F.coalesce(name, F.concat(F.lit(f"{placeholder} ("), code, F.lit(")")))


def format_pair_label(first: Column, second: Column) -> Column:
    """Return `first - second` as a label, or null if either value is null."""
    return F.concat(first, F.lit(" - "), second)
