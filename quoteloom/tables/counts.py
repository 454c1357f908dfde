"""Tables of total and windowed quote counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quoteloom import schemas
from quoteloom.defaults import RETENTION_MS, WINDOW_MS
from quoteloom.operators.columns import aggregate
from quoteloom.operators.counts import (
    count_windows_with_first_seq,
    count_totals,
    count_windows,
)
from quoteloom.operators.lateness import StreamClock, get_stream_time_advances
from quoteloom.runtime import cached
from quoteloom.tables.changelog import MERGED_COUNT_EXPR, HAS_CHANGE_EXPR, Changelog

_EXPIRIES_PER_RETENTION = 4


def _merge_counts(versions: DataFrame) -> DataFrame:
    keys = [
        name for name in versions.columns if name not in ("quote_count", "is_change")
    ]
    return aggregate(
        versions.groupBy(*keys),
        quote_count=MERGED_COUNT_EXPR,
        is_change=HAS_CHANGE_EXPR,
    )


class TotalsTable(Changelog):
    """Quote counts per symbol."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.TOTALS, ["symbol"])

    def merge(self, quotes: DataFrame, batch_id: int) -> None:
        """Merge a batch of quotes into the totals."""
        self.upsert(count_totals(quotes), batch_id, _merge_counts)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Merge a batch of pre-aggregated counts, which may have multiple rows per symbol."""
        totals = aggregate(counts.groupBy("symbol"), quote_count="sum(quote_count)")
        self.upsert(totals, batch_id, _merge_counts)


class WindowTable(Changelog):
    """Quote counts per symbol and window, with no limit on lateness."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width_ms: int = WINDOW_MS,
        retention_ms: int = RETENTION_MS,
    ):
        if retention_ms <= 0 or retention_ms % width_ms:
            raise ValueError("the retention must be a positive whole number of windows")
        keys = ["symbol", "start_time"]
        super().__init__(
            spark, path, schemas.WINDOW_COUNTS, keys, time_key="start_time"
        )
        self.width_ms = width_ms
        self.retention_ms = retention_ms
        self._newest_window: tuple[int, int | None] = (-1, None)

    def merge(self, quotes: DataFrame, batch_id: int) -> None:
        """Merge a batch of quotes into the window counts."""
        self.upsert(count_windows(quotes, self.width_ms), batch_id, _merge_counts)

    def newest_window(self, through: int | None = None) -> int | None:
        """Return the start time of the latest window, or None if the table is empty.

        That window contains the current stream time, so it never expires. Stream time is therefore
        derived from the table itself, and a crash cannot leave the two out of sync.
        """
        batch_id = self.updates.last_batch(through)
        cached_batch_id, latest_start = self._newest_window
        if batch_id != cached_batch_id:
            latest_start = self.records(batch_id).agg(F.max("start_time")).first()[0]
            self._newest_window = batch_id, latest_start
        return latest_start

    def retained(self, through: int | None = None) -> DataFrame:
        """Return only the windows in the retention period, even if expired ones are still stored."""
        through = self.updates.last_batch(through)
        return self.read(through, self._is_retained("start_time", through))

    def holds_expired(self) -> bool:
        """Return whether ``expire`` has any windows to remove."""
        return not self.records().filter(~self._is_retained("start_time")).isEmpty()

    def expire(self) -> None:
        """Remove the windows that are past the retention period."""
        self.compact(self._is_retained("start_time"))

    def _is_retained(self, time_col: str, through: int | None = None) -> Column:
        latest_start = self.newest_window(through)
        if latest_start is None:
            return lit(True)
        return col(time_col) >= latest_start - self.retention_ms + self.width_ms


class LiveWindowTable(WindowTable):
    """Window counts that close after the retention period, dropping late quotes and old windows."""

    def merge(self, quotes: DataFrame, batch_id: int) -> None:
        """Merge the next batch of the quote log. The result is independent of batch boundaries."""
        with cached(count_windows_with_first_seq(quotes, self.width_ms)) as counts:
            self.merge_counted(quotes, counts, batch_id)

    def merge_counted(
        self, quotes: DataFrame, counts: DataFrame, batch_id: int
    ) -> None:
        """Like ``merge``, given the cached ``count_windows_with_first_seq`` result for the quotes.

        Only quotes in windows that this batch closes are reread, to determine which arrived on
        time. Small batches rarely contain any.
        """
        if not self.needs(batch_id):
            return
        counts = counts.filter(self._is_retained("start_time", batch_id - 1))
        first_offsets = aggregate(
            counts.groupBy(col("start_time").alias("ms")), seq="min(first_seq)"
        )
        with cached(first_offsets):
            clock = StreamClock(
                first_offsets, self.width_ms, [self.retention_ms - self.width_ms]
            )
            on_time_counts = self._without_late(counts.drop("first_seq"), quotes, clock)
            self.add_on_time(on_time_counts, batch_id, clock.newest_window)

    def _without_late(
        self, counts: DataFrame, quotes: DataFrame, clock: StreamClock
    ) -> DataFrame:
        earliest_start = clock.oldest_window
        latest_start = clock.newest_window
        if latest_start is None or latest_start - earliest_start < self.retention_ms:
            return counts
        first_open_start = latest_start - self.retention_ms + self.width_ms
        late_candidates = quotes.filter(
            col("record_ms").between(earliest_start, first_open_start - 1)
        )
        on_time_quotes = clock.mark(
            late_candidates.select("seq", "symbol", "record_ms")
        ).filter("NOT late")
        open_window_counts = counts.filter(col("start_time") >= first_open_start)
        return open_window_counts.unionByName(
            count_windows(on_time_quotes, self.width_ms)
        )

    def merge_on_time(self, quotes: DataFrame, batch_id: int) -> None:
        """Merge quotes that can only be late relative to earlier batches, e.g. time-ordered ones."""
        self.add_on_time(count_windows(quotes, self.width_ms), batch_id)

    def add_on_time(
        self, counts: DataFrame, batch_id: int, latest_start: int | None = None
    ) -> None:
        """Merge window counts, skipping windows closed by an earlier batch.

        Pass ``latest_start``, the start time of the latest window in ``counts``, to avoid a lookup.
        """
        if not self.needs(batch_id):
            return
        prev_latest = self.newest_window(batch_id - 1)
        open_window_counts = counts.filter(
            self._is_retained("start_time", batch_id - 1)
        )
        self.upsert(
            open_window_counts.select(*schemas.WINDOW_COUNTS.names),
            batch_id,
            _merge_counts,
        )
        if latest_start is not None:
            self._newest_window = batch_id, (
                latest_start if prev_latest is None else max(prev_latest, latest_start)
            )
        expiry_interval_ms = self.retention_ms // _EXPIRIES_PER_RETENTION or 1
        if (
            prev_latest is not None
            and self.newest_window(batch_id) // expiry_interval_ms
            > prev_latest // expiry_interval_ms
        ):
            self.expire()

    def compact(self, predicate: Column | None = None) -> None:
        """Compact the table, evicting closed windows by default."""
        super().compact(
            self._is_retained("start_time") if predicate is None else predicate
        )
