"""Job run metadata for audit columns. Transformations take a `Run` instead of reading the system clock."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column

from varve.functions.times import timestamp_ntz_literal


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the lake stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    id: str
    started_at: datetime

    @classmethod
    def start(cls, run_id: str | None = None) -> "Run":
        """Create a run starting now. Without a scheduler-provided ID, use `manual-` followed by the start time."""
        now = utc_now()
        return cls(run_id or f"manual-{now:%Y%m%dT%H%M%S%fZ}", now)

    @property
    def time(self) -> Column:
        """The start time as a literal column."""
        return timestamp_ntz_literal(self.started_at)
