"""Run the leverage and count query services in batch over request tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quoteloom import schemas
from quoteloom.jobs.ingest import PostIngestor
from quoteloom.operators.counts import count_windows
from quoteloom.operators.intervals import count_look_backs
from quoteloom.operators.leverage import with_leverage_change_asof
from quoteloom.operators.posts import LEVERAGE_FEED
from quoteloom.operators.replies import format_count_replies, with_leverage_reply
from quoteloom.runtime import run_concurrently
from quoteloom.sources.datasets import Snapshot
from quoteloom.tables.leverage import BY_PUBLISH_TIME, LeverageTable


def _write_replies(replies: DataFrame, output_dir: str) -> DataFrame:
    path = f"{output_dir}/replies"
    return Snapshot(
        replies.sparkSession, path, replies.schema, file_format="json"
    ).replace(replies)


def serve_leverage(posts: DataFrame, lookups: DataFrame, output_dir: str) -> DataFrame:
    """Ingest posted prices, update the leverage table, and serve lookups as of their request time.

    Returns the replies, which are also stored as JSON.
    """
    spark = posts.sparkSession
    ingestor = PostIngestor(spark, LEVERAGE_FEED, output_dir)
    ingestor.add(posts)

    def update_table() -> None:
        table = LeverageTable(spark, f"{output_dir}/leverage", BY_PUBLISH_TIME)
        unmerged = ingestor.log.records().filter(
            col("batch") > table.updates.last_batch()
        )
        table.merge(unmerged.drop("batch"), ingestor.log.last_batch())

    def serve_lookups() -> DataFrame:
        log = ingestor.log.read()
        enriched = with_leverage_change_asof(
            lookups.distinct(), log, "requested_ms", "request_id"
        )
        matched = enriched.filter("change IS NOT NULL").selectExpr(
            "request_id", "symbol", "change.seq AS post_id", "change.leverage"
        )
        return _write_replies(with_leverage_reply(matched), output_dir)

    return run_concurrently(spark, serve_lookups, update_table)[0]


def serve_counts(quotes: DataFrame, requests: DataFrame, output_dir: str) -> DataFrame:
    """Build the window count table and serve lookback requests as of their request time.

    Requests with null ``past_minutes`` are quarantined. Returns the replies, also stored as JSON.
    """
    spark = quotes.sparkSession
    invalid_requests = requests.filter("past_minutes IS NULL").distinct()
    invalid_requests = invalid_requests.withColumn("reason", lit("no_past_minutes"))
    quarantine = Snapshot(spark, f"{output_dir}/quarantine", invalid_requests.schema)
    table = Snapshot(spark, f"{output_dir}/window_counts", schemas.WINDOW_COUNTS)
    run_concurrently(
        spark,
        lambda: table.replace(count_windows(quotes)),
        lambda: quarantine.replace(invalid_requests),
    )
    lookback_counts = count_look_backs(table.read(), quotes, requests)
    return _write_replies(format_count_replies(lookback_counts), output_dir)
