"""Streaming jobs for incoming quote lines.

Unlike the batch load, which overwrites an entire year, these jobs upsert individual quotes and never delete any.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.lake.lake import Lake
from varve.quotes.bronze import to_bronze_lines
from varve.quotes.candles import MONTHLY, daily_candles, roll_up
from varve.quotes.records import flag_malformed, parse_fields, filter_well_formed_trades
from varve.quotes.silver import (
    BRONZE_LINEAGE,
    DEDUP_ORDER_COLUMNS,
    QUOTE_COLUMNS,
    deduplicate_quotes,
)
from varve.streaming.job import StreamJob


class QuoteStream(StreamJob):
    """Upserts the most recently loaded record for each quote and appends malformed trades to `quarantine`.

    Stored quotes retain their raw line, so the same deduplication rule applies regardless of arrival order.
    Each batch rewrites only the trading-month partitions it has quotes for.
    """

    name = "quotes_upsert"

    def __init__(self, lake: Lake, lines: DataFrame):
        bronze = to_bronze_lines(lines).filter(F.col("year").isNotNull())
        super().__init__(lake, bronze.select(*DEDUP_ORDER_COLUMNS, "line_no"))
        self.quarantine = self._log("malformed", self.stream.schema)
        deduplicated_df = deduplicate_quotes(self.stream, within=())
        self._quotes = self._table(
            "quotes", deduplicated_df.schema, F.trunc("data_pregao", "month")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, flag_malformed(batch_df).filter("malformed"))
        trades = filter_well_formed_trades(batch_df).select(*DEDUP_ORDER_COLUMNS)
        months = self._quotes.count_by_part(
            trades.withColumns(parse_fields(["data_pregao"]))
        )
        existing_df = self._quotes.read(months).withColumnsRenamed(
            {new: old for old, new in BRONZE_LINEAGE.items()}
        )
        self._quotes.replace(
            batch_id,
            deduplicate_quotes(
                trades.union(existing_df.select(*DEDUP_ORDER_COLUMNS)), within=()
            ),
            months,
        )
        self._follow_up(months, batch_id)

    def quotes(self) -> DataFrame:
        """Return the current quotes."""
        return self._quotes.read().select(*QUOTE_COLUMNS)

    def _follow_up(self, months: Collection[str], batch_id: int) -> None:
        """Hook for subclasses to refresh downstream tables for the months that a batch changed."""


class MonthlyCandleStream(QuoteStream):
    """Extends `QuoteStream` to maintain monthly `candles`.

    A correction can lower a high or invalidate a day, which a running aggregate cannot retract, so each
    affected month is recomputed from the stored quotes.
    """

    name = "monthly_candles"

    def __init__(self, lake: Lake, lines: DataFrame):
        super().__init__(lake, lines)
        self.candles = self._table(
            "candles", _build_monthly_candles(self.quotes()).schema, F.col("time")
        )

    def _follow_up(self, months: Collection[str], batch_id: int) -> None:
        self.candles.replace(
            batch_id, _build_monthly_candles(self._quotes.read(months)), months
        )


def _build_monthly_candles(quotes: DataFrame) -> DataFrame:
    return roll_up(daily_candles(quotes), [MONTHLY]).drop("timeframe")
