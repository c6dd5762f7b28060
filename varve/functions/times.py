"""Column expressions for dates and wall-clock (TIMESTAMP_NTZ) timestamps.

`date_format` and `timestampdiff` convert TIMESTAMP_NTZ values through the session time zone, which shifts those
that fall in a daylight-saving gap. The expressions here avoid both functions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.functions.text import is_full_match

# yyyy-MM-dd HH:mm:ss with up to nine fractional digits, and yyyyMMdd. Year 0000 is not a valid calendar year.
TIMESTAMP_NTZ_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?"
COMPACT_DATE_PATTERN = r"(?!0000)\d{8}"


def parse_wall_clock(text: Column) -> Column:
    """Parse the text as TIMESTAMP_NTZ, truncated to microseconds. Return null if it is incomplete or invalid."""
    return F.when(
        is_full_match(text, TIMESTAMP_NTZ_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd string as a date. Return null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(is_full_match(text, COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def is_compact_date(text: Column) -> Column:
    return parse_compact_date(text).isNotNull()


def date_literal(value: date | None) -> Column:
    """Build a date literal. Passing a date to `lit` converts it via the Julian calendar and fails on early years."""
    return F.lit(value and value.isoformat()).cast("date")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal from a naive datetime, which `lit` would interpret in the system time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def clock_time(moment: Column) -> Column:
    """Extract the time of day as HH:mm from a TIMESTAMP_NTZ or its string form. String input is much cheaper."""
    return moment.cast("string").substr(12, 5)


def folder_label(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd_HH-mm-ss, which is path-safe and sorts chronologically."""
    timestamp_str = moment.cast("string").substr(1, 19)
    return F.replace(
        F.replace(timestamp_str, F.lit(" "), F.lit("_")), F.lit(":"), F.lit("-")
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes from `start` to `end`, truncated toward zero, or null on int overflow."""
    return (end - start).cast("interval minute").cast("bigint").try_cast("int")
