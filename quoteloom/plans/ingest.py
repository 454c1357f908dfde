"""Plans that ingest posted JSON into the quote and leverage logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quoteloom.jobs.ingest import PostIngestor
from quoteloom.operators.posts import (
    FEEDS,
    LEVERAGE_FEED,
    QUOTE_FEED,
    Feed,
    validate_posts,
    rejected_posts,
)
from quoteloom.plans.inputs import read_posts
from quoteloom.runtime import new_workspace_path
from quoteloom.sources.datasets import Snapshot
from quoteloom.sources.inputs import read_validated_table
from quoteloom.streaming.intake import start_post_ingestion
from quoteloom.streaming.replay import Replay
from quoteloom.streaming.runner import wait_for


def _ingest(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    ingestor = PostIngestor(
        spark, feed, output_dir or new_workspace_path(spark, f"{feed.name}-ingest")
    )
    ingestor.add(read_posts(spark, data_dir, feed))
    return ingestor.log.read().withColumnRenamed("seq", "post_id")


def quote_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid quote posts to the quote log, quarantine the rest, and return the log."""
    return _ingest(spark, data_dir, QUOTE_FEED, output_dir)


def leverage_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid leverage posts to their log, quarantine the rest, and return the log."""
    return _ingest(spark, data_dir, LEVERAGE_FEED, output_dir)


def ingest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid posts from both feeds, with a rejection reason for the sender."""
    quotes, leverage = (
        rejected_posts(validate_posts(read_posts(spark, data_dir, feed), feed)).select(
            lit(feed.name).alias("feed"), "post_id", "reason", "body"
        )
        for feed in FEEDS
    )
    path = f"{output_dir or new_workspace_path(spark, 'rejects')}/quarantine"
    return Snapshot(spark, path, quotes.schema).replace(
        quotes.union(leverage).distinct()
    )


def stream_post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into their logs and return hourly counts of accepted and rejected posts."""
    posts = {feed.name: read_posts(spark, data_dir, feed) for feed in FEEDS}
    replay = Replay("received_ms", **posts)
    ingestors = {
        feed.name: PostIngestor(spark, feed, replay.output_dir) for feed in FEEDS
    }
    for _ in replay.deliveries():
        queries = [
            start_post_ingestion(
                replay.stream(name), ingestor, f"{replay.progress_dir}/{name}"
            )
            for name, ingestor in ingestors.items()
        ]
        wait_for(*queries)
    quote_stats, leverage_stats = (
        ingestor.hourly_account() for ingestor in ingestors.values()
    )
    return quote_stats.union(leverage_stats)


def quote_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full quote log, validating its files against the declared schema."""
    return read_validated_table(spark, data_dir, "quote_log")


def leverage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full leverage log, validating its schema and flagging deletes."""
    log = read_validated_table(spark, data_dir, "leverage_log")
    return log.withColumn("is_delete", col("leverage").isNull())
