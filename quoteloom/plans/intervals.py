"""Plans that query quote counts by symbol and time range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.defaults import LOOK_BACK_MINUTES, MINUTE_MS, WINDOW_MS
from quoteloom.jobs.services import serve_counts
from quoteloom.operators.counts import count_windows
from quoteloom.operators.intervals import (
    count_past_minutes,
    count_ranges,
    measure_boundary_errors,
    range_join_windows,
)
from quoteloom.operators.lateness import get_final_stream_time
from quoteloom.operators.replies import format_count_replies
from quoteloom.plans.inputs import read_quotes, replay_quote_log
from quoteloom.runtime import truncate_lineage, new_workspace_path
from quoteloom.sources.inputs import read_table
from quoteloom.streaming.counts import start_windows
from quoteloom.tables.counts import LiveWindowTable


def window_range_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each interval request to its symbol's counts for windows starting in its range."""
    windows = count_windows(read_quotes(spark, data_dir))
    return range_join_windows(windows, read_table(spark, data_dir, "interval_requests"))


def interval_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each interval request, sum its symbol's counts over windows starting in its range."""
    windows = truncate_lineage(count_windows(read_quotes(spark, data_dir)))
    return count_ranges(windows, read_table(spark, data_dir, "interval_requests"))


def interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON response with ISO 8601 bounds for each interval request that has a result."""
    return format_count_replies(interval_count(spark, data_dir))


def interval_edge_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each interval's boundary error by comparing whole-window and exact counts."""
    requests = read_table(spark, data_dir, "interval_requests")
    return measure_boundary_errors(read_quotes(spark, data_dir), requests)


def trailing_count(
    spark: SparkSession,
    data_dir: str,
    minutes: int = LOOK_BACK_MINUTES,
    now_ms: int | None = None,
) -> DataFrame:
    """Count quotes per symbol in the ``minutes`` up to ``now_ms`` (default: latest quote time)."""
    quotes = read_quotes(spark, data_dir)
    if now_ms is None:
        now_ms = get_final_stream_time(quotes) or 0
    # Extend the upper bound so that the window containing now_ms is counted in full.
    is_recent = col("record_ms").between(
        now_ms - minutes * MINUTE_MS, now_ms + WINDOW_MS
    )
    return count_past_minutes(count_windows(quotes.filter(is_recent)), now_ms, minutes)


def count_service_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the service's response to each trailing-count request as of its request time."""
    return serve_counts(
        read_quotes(spark, data_dir),
        read_table(spark, data_dir, "count_requests"),
        output_dir or new_workspace_path(spark, "count-service"),
    )


def stream_interval_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes into a window table with 24-hour retention and serve requests from it."""
    replay = replay_quote_log(spark, data_dir)
    windows = LiveWindowTable(spark, f"{replay.output_dir}/window_counts")
    replay.play(start_windows, windows)
    return count_ranges(
        windows.retained(), read_table(spark, data_dir, "interval_requests")
    )
