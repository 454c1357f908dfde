"""The stored table of OHLC price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.defaults import WINDOW_MS
from quoteloom.operators.columns import aggregate
from quoteloom.operators.compaction import get_latest_per_key, get_latest_per_timed_key
from quoteloom.operators.joins import merge_late_changes
from quoteloom.operators.prices import OHLC_EXPRS, build_price_bars
from quoteloom.runtime import cached
from quoteloom.schemas import DOUBLE, LONG, STRING, build_schema
from quoteloom.sources.buckets import BucketedLog, overlaps
from quoteloom.tables.changelog import (
    MERGED_COUNT_EXPR,
    HAS_CHANGE_EXPR,
    union_with_stored,
)

_KEYS = ("start_time", "symbol")
_TICK_SCHEMA = build_schema(record_ms=LONG, seq=LONG, trade_value=DOUBLE)
_BAR_SCHEMA = build_schema(
    symbol=STRING,
    start_time=LONG,
    opening=_TICK_SCHEMA,
    high_value=DOUBLE,
    low_value=DOUBLE,
    closing=_TICK_SCHEMA,
    quote_count=LONG,
)


def _merge_bars(changes: DataFrame, stored: DataFrame) -> DataFrame:
    return aggregate(
        union_with_stored(changes, stored).groupBy(*_KEYS),
        opening="min(opening)",
        high_value="max(high_value)",
        low_value="min(low_value)",
        closing="max(closing)",
        quote_count=MERGED_COUNT_EXPR,
        is_change=HAS_CHANGE_EXPR,
    ).filter("is_change")


class BarTable(BucketedLog):
    """Open, high, low and close prices per symbol and window.

    Late quotes always update their bar, so no bar is ever final. Bars are stored in files rather
    than in streaming state, and each batch reads only the time buckets it affects.
    """

    def __init__(self, spark: SparkSession, path: str, width_ms: int = WINDOW_MS):
        super().__init__(spark, path, _BAR_SCHEMA, "start_time")
        self.width_ms = width_ms

    def merge(self, quotes: DataFrame, batch_id: int) -> None:
        """Merge quotes into the bars. Quotes must have valid prices and may arrive in any order."""
        changes = build_price_bars(quotes, self.width_ms)
        if self.last_batch() < 0:
            self.publish(changes, batch_id)
        elif self.needs(batch_id):
            with cached(changes):
                self.publish(self._with_stored(changes), batch_id)

    def bars(self) -> DataFrame:
        """Return the current bars with OHLC prices as scalar columns."""
        return self.read().selectExpr(
            "symbol", "start_time", *OHLC_EXPRS, "quote_count"
        )

    def _with_stored(self, changes: DataFrame) -> DataFrame:
        spans = self.spans(changes, self.time)
        time_col = col(self.time)
        stored = self._records_to_merge_with(spans).filter(
            overlaps(time_col, time_col, spans)
        )
        if self.is_small(spans):
            return _merge_bars(changes, stored)
        latest = self._newest_within(spans)
        return merge_late_changes(
            changes, stored, _KEYS, self.time, latest, _merge_bars
        )

    def _current(self, records: DataFrame) -> DataFrame:
        return get_latest_per_key(records, _KEYS, ["batch"])

    def _compacted(self, buckets: list[int]) -> DataFrame:
        if self.is_small(buckets):
            return super()._compacted(buckets)
        return get_latest_per_timed_key(self.records(buckets), _KEYS, self.time)
