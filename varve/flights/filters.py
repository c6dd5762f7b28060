"""Wide table filters and date period parsing for natural-language questions."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.functions.times import date_literal

MONTH_OF_YEAR_EXPR = "month(mes_referencia)"
MONTH_NAMES = """
    january february march april may june july august september october november december
    janeiro fevereiro marco abril maio junho julho agosto setembro outubro novembro dezembro
""".split()
_DATE_BOUND_PATTERN = (
    "(since|from|desde|a partir de)|(until|ate)|(after|depois de)|before|antes de"
)
_YEAR_PATTERN = r"(?:19|20)\d\d"


@dataclass(frozen=True)
class InFilter:
    """Matches rows where `column`, a SQL expression defined by the vocabulary, is in `values`."""

    column: str
    values: tuple

    def condition(self) -> Column:
        return F.expr(self.column).isin(*self.values)

    def __str__(self) -> str:
        return f"{self.column} = {' or '.join(map(str, self.values))}"


@dataclass(frozen=True)
class DateRangeFilter:
    """Matches rows whose scheduled departure date is between `first` and `last`, inclusive."""

    first: date = date.min
    last: date = date.max
    column = "partida_prevista_data"

    def condition(self) -> Column:
        return F.col(self.column).between(
            date_literal(self.first), date_literal(self.last)
        )

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"


Filter = InFilter | DateRangeFilter


def parse_period(phrase: str) -> Filter | None:
    """Parse a phrase such as `march`, `2026-03-01`, `since 2025` or `de maio a julho de 2026`; None if unrecognized."""
    range_match = re.fullmatch(
        "(?:between|entre) (.+) (?:and|e) (.+)|(?:from |de )?(.+) (?:to|until|a|ate) (.+)",
        phrase,
    )
    if range_match:
        return _build_range_filter(
            *(_parse_single_period(bound) for bound in range_match.groups() if bound)
        )
    bound_match = re.fullmatch(f"(?:{_DATE_BOUND_PATTERN}) (.+)", phrase)
    if not bound_match:
        return _parse_single_period(phrase)
    since, until, after, period = *bound_match.groups()[:3], _parse_single_period(
        bound_match[4]
    )
    if not isinstance(period, DateRangeFilter):
        return None
    if since or after:
        return DateRangeFilter(
            first=period.first if since else period.last + timedelta(1)
        )
    return DateRangeFilter(last=period.last if until else period.first - timedelta(1))


def _parse_single_period(phrase: str) -> Filter | None:
    if name_match := re.fullmatch(
        f"({'|'.join(MONTH_NAMES)})(?:(?: de| of)? ({_YEAR_PATTERN}))?", phrase
    ):
        month = MONTH_NAMES.index(name_match[1]) % 12 + 1
        return (
            _build_month_filter(int(name_match[2]), month)
            if name_match[2]
            else InFilter(MONTH_OF_YEAR_EXPR, (month,))
        )
    if not (
        numeric_match := re.fullmatch(
            rf"(?:year |ano de )?({_YEAR_PATTERN})(?:-(0[1-9]|1[0-2])(?:-(\d\d))?)?",
            phrase,
        )
    ):
        return None
    year, month, day = (part and int(part) for part in numeric_match.groups())
    period = (
        _build_month_filter(year, month)
        if month
        else DateRangeFilter(date(year, 1, 1), date(year, 12, 31))
    )
    if day is None:
        return period
    return (
        DateRangeFilter(*[date(year, month, day)] * 2)
        if 1 <= day <= period.last.day
        else None
    )


def _build_range_filter(start: Filter | None, end: Filter | None) -> Filter | None:
    match start, end:
        case DateRangeFilter(), DateRangeFilter():
            return DateRangeFilter(start.first, end.last)
        case InFilter(values=[month]), DateRangeFilter():
            return DateRangeFilter(
                date(end.last.year - (month > end.last.month), month, 1), end.last
            )
        case InFilter(values=[first]), InFilter(values=[last]):
            return InFilter(
                MONTH_OF_YEAR_EXPR,
                tuple((first - 1 + n) % 12 + 1 for n in range((last - first) % 12 + 1)),
            )
    return None


def _build_month_filter(year: int, month: int) -> DateRangeFilter:
    return DateRangeFilter(
        date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
    )
