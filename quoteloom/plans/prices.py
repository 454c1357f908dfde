"""Batch and streaming plans for price analytics."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators.clipping import sigma_clip_daily_prices, find_outlier_quotes
from quoteloom.operators.comovement import find_comoving_groups
from quoteloom.operators.prices import daily_summary
from quoteloom.operators.sketches import estimate_price_bands
from quoteloom.plans.inputs import (
    read_leverage_log,
    read_priced_quotes,
    replay_quote_log,
)
from quoteloom.runtime import new_workspace_path
from quoteloom.sources.datasets import PartitionedTable, Snapshot
from quoteloom.streaming.prices import PriceJumpMonitor, start_bars, start_jump_alerts
from quoteloom.tables.prices import BarTable


def daily_symbol_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a daily summary per symbol, overwriting only the date partitions in the input."""
    summary = daily_summary(
        read_priced_quotes(spark, data_dir), read_leverage_log(spark, data_dir)
    )
    path = f"{output_dir or new_workspace_path(spark, 'daily')}/daily_summary"
    table = PartitionedTable(spark, path, summary.schema, ["utc_day"])
    table.replace_partitions(summary)
    return table.read()


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's typical price band as a plausibility check for incoming quotes."""
    return estimate_price_bands(read_priced_quotes(spark, data_dir))


def bad_tick_clipping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deviations: float = 3.29,
) -> DataFrame:
    """Write sigma-clipped daily price ranges per symbol, saving outliers to a separate table."""
    output_dir = output_dir or new_workspace_path(spark, "clipping")
    quotes = read_priced_quotes(spark, data_dir)
    daily_ranges = sigma_clip_daily_prices(quotes, deviations)
    daily_ranges = Snapshot(
        spark, f"{output_dir}/clean_ranges", daily_ranges.schema
    ).replace(daily_ranges)
    outliers = find_outlier_quotes(quotes, daily_ranges)
    Snapshot(spark, f"{output_dir}/removed_quotes", outliers.schema).replace(outliers)
    return daily_ranges


def comoving_symbol_groups(
    spark: SparkSession,
    data_dir: str,
    min_hours: int = 20,
    min_correlation: float = 0.9,
) -> DataFrame:
    """Group symbols with correlated price movements, such as aliases of the same instrument."""
    return find_comoving_groups(
        read_priced_quotes(spark, data_dir), min_hours, min_correlation
    )


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes into a table of open-high-low-close (OHLC) bars per window."""
    replay = replay_quote_log(spark, data_dir)
    table = BarTable(spark, f"{replay.output_dir}/bars")
    replay.play(start_bars, table)
    return table.bars()


def stream_price_jumps(
    spark: SparkSession, data_dir: str, low_ratio: float = 0.9, high_ratio: float = 1.1
) -> DataFrame:
    """Stream quotes and alert on price jumps relative to each symbol's previous price."""
    replay = replay_quote_log(spark, data_dir)
    monitor = PriceJumpMonitor(spark, replay.output_dir, low_ratio, high_ratio)
    replay.play(start_jump_alerts, monitor)
    return monitor.alerts.read()
