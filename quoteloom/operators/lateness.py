"""Per-record stream time tracking and late quote detection.

Stream time is the maximum publish time of the quotes received so far. A window closes when
stream time reaches its end plus the grace period, and quotes that arrive for it afterwards are
late. Unlike a watermark, which advances between micro-batches, this is independent of batching.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
)

from quoteloom.defaults import DAY_MS, GRACE_MS, HOUR_MS, MINUTE_MS, WINDOW_MS
from quoteloom.functions.times import floor_to_window
from quoteloom.operators.joins import fits_broadcast, salted_join
from quoteloom.operators.ordered import SlicedOrder
from quoteloom.operators.quotes import with_window
from quoteloom.runtime import get_broadcast_threshold, truncate_lineage

CANDIDATE_GRACE_PERIODS_MS = (
    0,
    WINDOW_MS,
    5 * MINUTE_MS,
    HOUR_MS,
    6 * HOUR_MS,
    GRACE_MS,
    2 * DAY_MS,
)
_WINDOW_CLOSE_ROW_BYTES = 32
_WINDOWS_PER_BLOCK = 256


def get_final_stream_time(quotes: DataFrame) -> int | None:
    """Return the stream time after all ``quotes`` have arrived, or None if there are none."""
    return quotes.agg(F.max("record_ms")).first()[0]


def with_stream_time(quotes: DataFrame) -> DataFrame:
    """Add the ``stream_time`` just before each quote arrived (null for the first quote)."""
    arrival_order = SlicedOrder.fit(quotes, [], ["seq"])
    return arrival_order.earlier_max(quotes, col("record_ms"), "stream_time")


def find_late_quotes(
    quotes: DataFrame, width_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Return late quotes with their window's ``start_time`` and the ``stream_time`` on arrival.

    Only late quotes and the first arrival for each millisecond are sorted. Only those first
    arrivals can advance stream time, and their count scales with the time range, not quote volume.
    """
    first_arrivals = truncate_lineage(
        quotes.groupBy("record_ms").agg(F.min("seq").alias("seq"))
    )
    late_quotes = (
        StreamClock.of(first_arrivals, width_ms, [grace_ms]).mark(quotes).filter("late")
    )
    timeline = truncate_lineage(late_quotes).unionByName(
        first_arrivals, allowMissingColumns=True
    )
    return with_stream_time(timeline).filter("late").drop("late", "grace_ms")


def _explode_grace_periods(grace_periods_ms: Sequence[int]) -> Column:
    return explode(lit(sorted(set(grace_periods_ms))).cast("array<bigint>")).alias(
        "grace_ms"
    )


def get_stream_time_advances(
    quotes: DataFrame,
    width_ms: int = WINDOW_MS,
    grace_periods_ms: Sequence[int] = (GRACE_MS,),
) -> DataFrame:
    """Return the minimum offset (``seq``) and time (``ms``) per interval between window deadlines.

    This is enough to determine when each window closed. Windows close for all symbols at once, so
    the result scales with the time range, not quote volume. ``last_seq`` is the maximum offset.
    """
    # Each grace period puts the deadline at the same offset within every window.
    offsets = sorted({grace_ms % width_ms for grace_ms in grace_periods_ms} | {0})
    intervals = [
        floor_to_window(col("record_ms") - offset, width_ms) for offset in offsets
    ]
    return (
        quotes.groupBy(*intervals)
        .agg(
            F.min("record_ms").alias("ms"),
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
        )
        .select("ms", "seq", "last_seq")
    )


class StreamClock:
    """Flags late quotes by joining them to window close offsets, which avoids sorting them.

    ``advances`` is the cached or checkpointed output of ``get_stream_time_advances`` for the same
    window width and grace periods.
    """

    def __init__(
        self,
        advances: DataFrame,
        width_ms: int = WINDOW_MS,
        grace_periods_ms: Sequence[int] = (GRACE_MS,),
    ):
        self._ticks = advances
        self._width_ms = width_ms
        self._graces_ms = grace_periods_ms
        window_start = floor_to_window("ms", width_ms)
        stats = advances.agg(
            count("*"), F.min(window_start), F.max(window_start)
        ).first()
        self._tick_count, self.oldest_window, self.newest_window = stats

    @classmethod
    def of(
        cls, quotes: DataFrame, width_ms: int, grace_periods_ms: Sequence[int]
    ) -> "StreamClock":
        return cls(
            truncate_lineage(
                get_stream_time_advances(quotes, width_ms, grace_periods_ms)
            ),
            width_ms,
            grace_periods_ms,
        )

    def mark(self, quotes: DataFrame, own_quotes: bool = False) -> DataFrame:
        """Add ``start_time`` and the ``late`` flag.

        With multiple grace periods a quote may repeat, flagged once per ``grace_ms`` it missed.
        Set ``own_quotes`` if the clock was built from these same quotes. A large table of close
        offsets can then be pruned to the windows that received a late quote.
        """
        windowed_quotes = with_window(quotes, self._width_ms)
        close_offsets = self._closings()
        max_size_bytes = (
            self._tick_count * len(self._graces_ms) * _WINDOW_CLOSE_ROW_BYTES
        )
        can_broadcast = max_size_bytes <= get_broadcast_threshold(quotes.sparkSession)
        if own_quotes and not can_broadcast:
            close_offsets = truncate_lineage(self._with_late_quotes(close_offsets))
            can_broadcast = fits_broadcast(close_offsets)
        if can_broadcast:
            joined = windowed_quotes.join(
                broadcast(close_offsets), "start_time", "left"
            )
        else:
            joined = self._join_long_calendar(windowed_quotes, close_offsets)
        return joined.selectExpr(
            *quotes.columns,
            "start_time",
            "grace_ms",
            "coalesce(seq > closing_seq, false) AS late"
        )

    def _with_late_quotes(self, close_offsets: DataFrame) -> DataFrame:
        """Filter ``close_offsets`` to windows whose last quote arrived after they closed."""
        last_arrivals = self._ticks.select(
            floor_to_window("ms", self._width_ms).alias("_start"), "last_seq"
        )
        has_late_quote = expr("start_time = _start AND closing_seq < last_seq")
        return close_offsets.join(last_arrivals, has_late_quote, "left_semi")

    def _join_long_calendar(
        self, quotes: DataFrame, close_offsets: DataFrame
    ) -> DataFrame:
        """Join quotes to close offsets that are too large to broadcast.

        Where possible, shuffle only quotes that arrived after a window in their time block closed.
        """
        block = floor_to_window(
            "start_time", _WINDOWS_PER_BLOCK * self._width_ms
        ).alias("_block")
        blocks = close_offsets.groupBy(block).agg(
            F.min("closing_seq").alias("_first_closing")
        )
        if not fits_broadcast(blocks):
            return salted_join(quotes, close_offsets, ["start_time"], "left")
        block_quotes = quotes.select("*", block).join(
            broadcast(blocks), "_block", "left"
        )
        may_be_late = expr("coalesce(seq > _first_closing, false)")
        on_time_quotes = block_quotes.filter(~may_be_late).select(*quotes.columns)
        late_candidates = block_quotes.filter(may_be_late).select(*quotes.columns)
        joined = salted_join(late_candidates, close_offsets, ["start_time"], "left")
        return joined.unionByName(on_time_quotes, allowMissingColumns=True)

    def _closings(self) -> DataFrame:
        """Return the close offset (``closing_seq``) per grace period and window; null if open."""
        width_ms = self._width_ms
        latest_closed_start = (
            floor_to_window(expr("ms - grace_ms"), width_ms) - width_ms
        )
        window_starts = array(latest_closed_start, floor_to_window("ms", width_ms))
        timeline = (
            self._ticks.select("*", _explode_grace_periods(self._graces_ms))
            .select(
                "grace_ms",
                "seq",
                posexplode(window_starts).alias("is_window", "start_time"),
            )
            .selectExpr("*", "~start_time AS age")
        )
        # A record that closes a window also closes all older ones, so take a running minimum from
        # newest to oldest. It is computed as a maximum over the bitwise complement of the offsets.
        row_count = 2 * self._tick_count * len(self._graces_ms)
        newest_first = SlicedOrder.fit(
            timeline, ["grace_ms"], ["age", "is_window"], row_count
        )
        return (
            newest_first.earlier_max(
                timeline, expr("if(is_window = 0, ~seq, NULL)"), "closer"
            )
            .filter("is_window = 1")
            .selectExpr("grace_ms", "start_time", "~closer AS closing_seq")
            .distinct()
        )


def mark_late(
    quotes: DataFrame, width_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Add ``start_time`` and the ``late`` flag."""
    clock = StreamClock.of(quotes, width_ms, [grace_ms])
    return clock.mark(quotes, own_quotes=True).drop("grace_ms")


def filter_on_time_quotes(
    quotes: DataFrame, width_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Return ``seq``, ``symbol``, ``record_ms`` and ``start_time`` for on-time quotes."""
    arrivals = quotes.select("seq", "symbol", "record_ms")
    return mark_late(arrivals, width_ms, grace_ms).filter("NOT late").drop("late")


def count_drops_by_grace_period(
    quotes: DataFrame,
    grace_periods_ms: Sequence[int] = CANDIDATE_GRACE_PERIODS_MS,
    width_ms: int = WINDOW_MS,
) -> DataFrame:
    """Count the quotes each grace period would drop, and the windows and symbols affected."""
    arrivals = quotes.select("seq", "symbol", "record_ms")
    drops_by_symbol = (
        StreamClock.of(arrivals, width_ms, grace_periods_ms)
        .mark(arrivals)
        .filter("late")
        .groupBy("grace_ms", "symbol")
        .agg(count("*").alias("dropped"), count_distinct("start_time").alias("windows"))
    )
    zero_counts = quotes.sparkSession.range(1, numPartitions=1).select(
        _explode_grace_periods(grace_periods_ms),
        lit(0).alias("dropped"),
        lit(0).alias("windows"),
    )
    return (
        drops_by_symbol.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("grace_ms")
        .agg(
            F.sum("dropped").alias("dropped_quotes"),
            F.sum("windows").alias("short_windows"),
            count("symbol").alias("symbol_count"),
        )
    )
