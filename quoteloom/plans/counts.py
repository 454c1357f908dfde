"""Batch, changelog, streaming and maintenance plans for total and windowed quote counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.defaults import (
    GRACE_MS,
    RETENTION_MS,
    TOTALS_TOPIC,
    WINDOW_MS,
    WINDOWS_TOPIC,
)
from quoteloom.jobs.maintenance import CountTables, compact_log
from quoteloom.operators.counts import (
    count_totals,
    count_windows,
    roll_up,
    with_running_totals,
    with_running_window_counts,
)
from quoteloom.operators.lateness import find_late_quotes
from quoteloom.plans.inputs import read_quotes, replay_quote_log, split_log
from quoteloom.runtime import new_workspace_path
from quoteloom.sources.datasets import Snapshot
from quoteloom.sources.inputs import read_table
from quoteloom.streaming.counts import (
    start_totals,
    start_watermarked_windows,
    start_windows,
)
from quoteloom.tables.counts import LiveWindowTable, TotalsTable, WindowTable
from quoteloom.tables.loads import merge_load


def total_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quote count per symbol."""
    return count_totals(read_quotes(spark, data_dir))


def window_counts(
    spark: SparkSession, data_dir: str, width_ms: int = WINDOW_MS
) -> DataFrame:
    """Count quotes per symbol and publish-time window, including late quotes."""
    return count_windows(read_quotes(spark, data_dir), width_ms)


def late_quotes(
    spark: SparkSession, data_dir: str, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Return quotes dropped from the live counts for arriving after their window closed."""
    late = find_late_quotes(read_quotes(spark, data_dir), grace_ms=grace_ms)
    return late.select("seq", "symbol", "record_ms", "start_time", "stream_time")


def total_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals changelog, with one update per quote in arrival order."""
    return with_running_totals(read_quotes(spark, data_dir).select("seq", "symbol"))


def window_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window count changelog, with one update per on-time quote in arrival order."""
    return with_running_window_counts(read_quotes(spark, data_dir))


def window_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five-minute, hourly and daily rollups of window counts as JSON partitioned by width."""
    rollups = roll_up(count_windows(read_quotes(spark, data_dir)))
    # Partition by a copy of width_ms so that the original column stays in each JSON record.
    json_records = rollups.withColumn("width", col("width_ms"))
    path = f"{output_dir or new_workspace_path(spark, 'rollup')}/rollup"
    snapshot = Snapshot(spark, path, json_records.schema, ["width"], "json")
    return snapshot.replace(json_records).drop("width")


def totals_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the totals changelog, then compact it to the latest record per symbol."""
    output_dir = output_dir or new_workspace_path(spark, "totals-compaction")
    updates = with_running_totals(
        read_quotes(spark, data_dir).select("symbol", "seq", "record_ms")
    )
    changelog = Snapshot(spark, f"{output_dir}/changelog", updates.schema).replace(
        updates
    )
    return compact_log(changelog, ["symbol"], f"{output_dir}/compacted")


def count_tables_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from_ms: int = 1_709_683_200_000,
    load_id: int = 0,
) -> DataFrame:
    """Merge quotes into the count tables in two loads and report the resulting window counts.

    The second load starts where stream time reaches ``second_load_from_ms``. The loads use IDs
    ``load_id`` and ``load_id + 1``; an ID already merged with different quotes is rejected.
    """
    tables = CountTables(spark, output_dir or new_workspace_path(spark, "count-merge"))
    first_load, second_load = split_log(
        read_quotes(spark, data_dir), second_load_from_ms
    )
    tables.merge(first_load, load_id)
    tables.merge(second_load, load_id + 1)
    return tables.report()


def window_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_ms: int = RETENTION_MS,
    load_id: int = 0,
) -> DataFrame:
    """Write all window counts, expire those past the retention period, and return the rest.

    New quotes for a previously used output directory are rejected unless ``load_id`` is increased.
    """
    path = f"{output_dir or new_workspace_path(spark, 'retention')}/window_counts"
    table = WindowTable(spark, path, retention_ms=retention_ms)
    merge_load([table], read_quotes(spark, data_dir), load_id)
    if table.holds_expired():
        table.expire()
        table.free_space()
    return table.read()


def stream_total_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes into a totals changelog and return the latest update per symbol."""
    replay = replay_quote_log(spark, data_dir)
    totals = TotalsTable(spark, f"{replay.output_dir}/{TOTALS_TOPIC}")
    replay.play(start_totals, totals)
    return totals.published()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes into a window count changelog and return the latest update per window."""
    replay = replay_quote_log(spark, data_dir)
    windows = LiveWindowTable(spark, f"{replay.output_dir}/{WINDOWS_TOPIC}")
    replay.play(start_windows, windows)
    return windows.published()


def stream_watermark_counts(
    spark: SparkSession, data_dir: str, batches: int = 48
) -> DataFrame:
    """Stream window counts using Spark's watermark, which closes windows between micro-batches.

    The log is replayed into a running query in at least ``batches`` batches. Smaller batches
    reduce the number of late quotes accepted before the watermark advances.
    """
    replay = replay_quote_log(spark, data_dir, batches)
    windows = LiveWindowTable(spark, f"{replay.output_dir}/{WINDOWS_TOPIC}")
    batch_rows = read_table(spark, data_dir, "quote_log").count() // batches
    start_counts = partial(
        start_watermarked_windows, batch_rows=batch_rows, close_at_once=True
    )
    replay.play_live(start_counts, windows)
    return windows.published()
