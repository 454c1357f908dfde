"""Quote activity metrics over time, per symbol and for the whole feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.defaults import DEFAULT_TOPIC, HOUR_MS, LOOK_BACK_MINUTES, MINUTE_MS
from quoteloom.operators.counts import rank_top_symbols, count_windows
from quoteloom.operators.routing import route
from quoteloom.operators.series import (
    find_bursts,
    find_outages,
    with_smoothed_count,
    with_trailing_count,
)
from quoteloom.operators.sessions import SESSION_GAP_MS
from quoteloom.operators.sketches import (
    active_symbols,
    estimate_delay_quantiles,
    find_heavy_hitters,
    build_hourly_symbol_sketches,
)
from quoteloom.plans.inputs import read_quotes, replay_quote_log
from quoteloom.runtime import new_workspace_path
from quoteloom.sources.datasets import Snapshot
from quoteloom.streaming.counts import start_sessions
from quoteloom.tables.sessions import SessionTable


def _read_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_windows(read_quotes(spark, data_dir)).drop("end_time")


def trailing_count_series(
    spark: SparkSession, data_dir: str, minutes: int = LOOK_BACK_MINUTES
) -> DataFrame:
    """Compute each symbol's rolling count over the last ``minutes`` at every non-empty window."""
    return with_trailing_count(
        _read_window_counts(spark, data_dir), minutes * MINUTE_MS
    )


def count_bursts(
    spark: SparkSession, data_dir: str, min_count: int = 10, factor: float = 10
) -> DataFrame:
    """Find windows where a symbol's quote rate spikes relative to the preceding hour."""
    return find_bursts(_read_window_counts(spark, data_dir), min_count, factor)


def smoothed_quote_rate(
    spark: SparkSession, data_dir: str, weight: float = 0.1
) -> DataFrame:
    """Compute an exponentially weighted moving average of each symbol's window counts."""
    return with_smoothed_count(_read_window_counts(spark, data_dir), weight)


def top_symbols_per_hour(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the most quoted symbols per hour, with their share of that hour's quotes."""
    hourly_counts = count_windows(read_quotes(spark, data_dir), HOUR_MS)
    return rank_top_symbols(hourly_counts, places).withColumnRenamed(
        "start_time", "hour_start"
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least five minutes with little or no traffic across the whole feed."""
    return find_outages(read_quotes(spark, data_dir))


def stream_quote_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Sessionize the quote stream by symbol and return the resulting session table."""
    replay = replay_quote_log(spark, data_dir)
    sessions = SessionTable(spark, f"{replay.output_dir}/sessions", gap_ms)
    replay.play(start_sessions, sessions)
    return sessions.read()


def approx_active_symbols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate hourly and daily distinct symbols per topic from persisted hourly sketches."""
    hourly_sketches = build_hourly_symbol_sketches(route(read_quotes(spark, data_dir)))
    path = (
        f"{output_dir or new_workspace_path(spark, 'active-symbols')}/hourly_sketches"
    )
    return active_symbols(
        Snapshot(spark, path, hourly_sketches.schema).replace(hourly_sketches)
    )


def approx_heavy_symbols(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter symbols in the default topic that may warrant a dedicated topic."""
    routed_quotes = route(read_quotes(spark, data_dir))
    return find_heavy_hitters(
        routed_quotes.filter(col("topic") == DEFAULT_TOPIC), share
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 trade-to-publish delay per topic and hour."""
    return estimate_delay_quantiles(route(read_quotes(spark, data_dir)))
