"""Range queries over the window counts.

A range selects the windows that *start* within its inclusive bounds, and each is counted in full.
A range that matches no windows returns no row, which is distinct from a count of zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from quoteloom.defaults import LOOK_BACK_MINUTES, MINUTE_MS, RETENTION_MS, WINDOW_MS
from quoteloom.functions.times import floor_to_window, minutes_before, clamp_time_bound
from quoteloom.operators.joins import narrow_to, salted_join
from quoteloom.operators.ordered import with_cumulative_totals
from quoteloom.operators.quotes import with_window
from quoteloom.runtime import truncate_lineage

# Range join grid sizes, as timestamp bit shifts: cells of 17 minutes, 12 days, 35 years, ...
_GRID_SHIFTS = (20, 30, 40, 50, 60)
_MAX_CELLS_PER_RANGE = 1024


def get_valid_range_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate range requests, dropping any with a null symbol or null or reversed bounds."""
    return requests.filter("symbol IS NOT NULL AND start_ms <= end_ms").distinct()


def filter_windows_between(windows: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return the windows in a range. The filter is pushed down to the scan of a stored table."""
    return windows.filter(col("start_time").between(start_ms, end_ms))


def count_between(windows: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return each symbol's quote count over a range, with the requested bounds."""
    return (
        filter_windows_between(windows, start_ms, end_ms)
        .groupBy("symbol")
        .agg(
            lit(start_ms).cast("long").alias("start_time"),
            lit(end_ms).cast("long").alias("end_time"),
            F.sum("quote_count").alias("quote_count"),
        )
    )


def count_past_minutes(
    windows: DataFrame, now_ms: int, minutes: int = LOOK_BACK_MINUTES
) -> DataFrame:
    """Count quotes per symbol over the ``minutes`` up to ``now_ms``, including the open window."""
    return count_between(windows, now_ms - minutes * MINUTE_MS, now_ms)


def _cell(time_col: str, shift: int | str = "_grid") -> Column:
    return expr(f"shiftright({time_col}, {shift})")


def range_join_windows(windows: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each range request to the windows in its range.

    The range join is rewritten as an equi-join on time grid cells, so a request is only compared
    with windows in or near its range. Each request uses the finest grid on which it spans a bounded
    number of cells, which keeps the cost of open-ended ranges proportional to their output.
    """
    candidate_grids = [
        when(
            _cell("end_ms", shift) - _cell("start_ms", shift) <= _MAX_CELLS_PER_RANGE,
            shift,
        )
        for shift in _GRID_SHIFTS
    ]
    ranges = get_valid_range_requests(requests).withColumn(
        "_grid", coalesce(*candidate_grids)
    )
    grids = sorted(ranges.agg(collect_set("_grid")).first()[0])
    request_cells = ranges.withColumn(
        "_cell", explode(sequence(_cell("start_ms"), _cell("end_ms")))
    )
    window_cells = windows.withColumn(
        "_grid", explode(lit(grids).cast("array<int>"))
    ).withColumn("_cell", _cell("start_time"))
    return (
        salted_join(request_cells, window_cells, ["_cell", "_grid", "symbol"], "inner")
        .filter("start_time BETWEEN start_ms AND end_ms")
        .select("request_id", *windows.columns)
    )


def _sum_counts_in_ranges(
    ranges: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``quote_count``: the sum of the key's ``counts`` with a ``time`` in [first, last]."""
    cutoffs = {"_before": clamp_time_bound("first") - 1, "_through": col("last")}
    totals = with_cumulative_totals(
        ranges, counts, keys, "time", col("quote_count"), cutoffs
    )
    return totals.selectExpr(
        *ranges.columns, "greatest(_through - _before, 0) AS quote_count"
    )


def _format_replies(request_counts: DataFrame) -> DataFrame:
    return request_counts.filter("quote_count > 0").selectExpr(
        "request_id",
        "symbol",
        "start_ms AS start_time",
        "end_ms AS end_time",
        "quote_count",
    )


def count_ranges(windows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each range request's quote count and bounds. ``windows`` is read several times."""
    ranges = get_valid_range_requests(requests).selectExpr(
        "*", "start_ms AS first", "end_ms AS last"
    )
    counts = windows.selectExpr("symbol", "start_time AS time", "quote_count")
    return _format_replies(_sum_counts_in_ranges(ranges, counts, ["symbol"]))


def count_look_backs(
    windows: DataFrame,
    quotes: DataFrame,
    requests: DataFrame,
    width_ms: int = WINDOW_MS,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Count the quotes in each request's look-back period, as of the request time.

    Windows that had closed by then are read from ``windows``, unless they had expired. The window
    that was still open is recounted from ``quotes`` up to the request time.
    """
    ranges = truncate_lineage(
        requests.filter("past_minutes >= 0")
        .distinct()
        .select(
            "request_id",
            "symbol",
            minutes_before("requested_ms", "past_minutes").alias("start_ms"),
            col("requested_ms").alias("end_ms"),
            floor_to_window("requested_ms", width_ms).alias("open_start"),
        )
    )
    min_start_sql = f"greatest(start_ms, end_ms - {retention_ms} + 1)"
    closed_ranges = ranges.selectExpr(
        "*", "false AS open", f"{min_start_sql} AS first", "open_start - 1 AS last"
    )
    open_ranges = ranges.filter(f"open_start >= {min_start_sql}").selectExpr(
        "*", "true AS open", "open_start AS first", "end_ms AS last"
    )

    open_counts = narrow_to(
        with_window(quotes, width_ms),
        open_ranges.selectExpr("symbol", "open_start AS start_time"),
    ).selectExpr(
        "symbol", "true AS open", "record_ms AS time", "1 AS quote_count", "seq"
    )
    stored_counts = windows.selectExpr(
        "symbol", "false AS open", "start_time AS time", "quote_count"
    )
    counts = open_counts.unionByName(stored_counts, allowMissingColumns=True)
    return _format_replies(
        _sum_counts_in_ranges(
            closed_ranges.union(open_ranges), counts, ["symbol", "open"]
        )
        .groupBy(*ranges.columns)
        .agg(F.sum("quote_count").alias("quote_count"))
    )


def measure_boundary_errors(
    quotes: DataFrame, requests: DataFrame, width_ms: int = WINDOW_MS
) -> DataFrame:
    """Compare each request's window-aligned count with the exact number of quotes in its range."""
    before_start = clamp_time_bound("start_ms") - 1
    end = clamp_time_bound("end_ms")
    totals = with_cumulative_totals(
        get_valid_range_requests(requests),
        quotes.select("seq", "symbol", "record_ms"),
        ["symbol"],
        "record_ms",
        lit(1),
        {
            "before_range": before_start,
            "through_range": end,
            "before_windows": floor_to_window(before_start, width_ms) + width_ms - 1,
            "through_windows": floor_to_window(end, width_ms) + width_ms - 1,
        },
    )
    return totals.selectExpr(
        "request_id",
        "symbol",
        "through_windows - before_windows AS answered_count",
        "through_range - before_range AS true_count",
        "least(before_windows, through_range) - before_range AS missed_quotes",
        "through_windows - greatest(before_windows, through_range) AS extra_quotes",
    )
