"""Streaming quote counts, published as changelogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis, window
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.counts import count_totals
from quoteloom.operators.quotes import to_quotes
from quoteloom.operators.slices import choose_slice_count
from quoteloom.runtime import session_options
from quoteloom.streaming.runner import start
from quoteloom.tables.changelog import Changelog
from quoteloom.tables.counts import LiveWindowTable, TotalsTable, WindowTable
from quoteloom.tables.sessions import SessionTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 4
# A query with a single stateful operator can drop late rows using its latest watermark, so it does
# not need a no-data micro-batch for that watermark to take effect.
_EAGER_WINDOW_CLOSE_OPTIONS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _choose_state_partition_count(spark: SparkSession, batch_rows: int) -> int:
    """Scale the partition count to the batch size, since each partition writes files every batch."""
    min_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), _MIN_STATE_PARTITIONS
    )
    return max(choose_slice_count(spark, batch_rows), min_partitions)


def _publish_updates(
    aggregated: DataFrame, table: Changelog, progress_dir: str, every: str | None
) -> StreamingQuery:
    def publish(updated_rows: DataFrame, batch_id: int) -> None:
        if table.needs(batch_id):
            table.publish(updated_rows, batch_id)
        else:
            # The state store commits a batch only when its rows are consumed.
            updated_rows.write.format("noop").mode("append").save()

    return start(aggregated, publish, [table.updates], progress_dir, every, "update")


def start_totals(
    quote_log: DataFrame,
    totals: TotalsTable,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the updated total for every symbol in a batch. Totals never expire."""
    return _publish_updates(
        count_totals(to_quotes(quote_log)), totals, progress_dir, every
    )


def start_windows(
    quote_log: DataFrame,
    windows: LiveWindowTable,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish updated window counts, dropping exactly the quotes that missed the grace period.

    Batches must arrive in offset order; rows within a batch may be in any order.
    """
    quotes = to_quotes(quote_log).select("seq", "symbol", "record_ms")
    return start(quotes, windows.merge, [windows.updates], progress_dir, every)


def start_watermarked_windows(
    quote_log: DataFrame,
    windows: WindowTable,
    progress_dir: str,
    every: str | None = None,
    batch_rows: int | None = None,
    close_at_once: bool = False,
) -> StreamingQuery:
    """Publish updated window counts from Spark's state store, closing windows by watermark.

    A batch's cost depends only on the windows it updates, which suits short trigger intervals. The
    watermark advances between batches and takes effect one batch later, so a late quote is still
    counted if its window closed in the same or the previous batch. With ``close_at_once`` the
    watermark takes effect in the very next batch, which otherwise happens only after an idle
    period, and idle periods trigger no empty batches.

    ``batch_rows`` is the expected batch size and sets the partition count of a new state store.
    """
    spark = quote_log.sparkSession
    options = dict(_EAGER_WINDOW_CLOSE_OPTIONS) if close_at_once else {}
    if batch_rows is not None:
        options[_SHUFFLE_PARTITIONS_SETTING] = str(
            _choose_state_partition_count(spark, batch_rows)
        )
    grace_ms = windows.retention_ms - windows.width_ms
    counts = (
        to_quotes(quote_log)
        .select("symbol", timestamp_millis("record_ms").alias("published"))
        .withWatermark("published", f"{grace_ms} milliseconds")
        .groupBy("symbol", window("published", f"{windows.width_ms} milliseconds"))
        .count()
        .selectExpr(
            "symbol",
            "unix_millis(window.start) AS start_time",
            "unix_millis(window.end) AS end_time",
            "count AS quote_count",
        )
    )
    with session_options(spark, options):
        return _publish_updates(counts, windows, progress_dir, every)


def start_sessions(
    quote_log: DataFrame,
    sessions: SessionTable,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update each symbol's quoting sessions, with no limit on lateness."""
    quote_times = to_quotes(quote_log).select("symbol", "record_ms")
    return start(quote_times, sessions.merge, [sessions], progress_dir, every)
