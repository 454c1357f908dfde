"""Ingest posted JSON into the input logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from quoteloom import schemas
from quoteloom.defaults import DAY_MS, HOUR_MS
from quoteloom.functions.times import floor_to_window
from quoteloom.operators.posts import (
    Feed,
    to_accepted_records,
    validate_and_deduplicate_posts,
    rejected_posts,
)
from quoteloom.runtime import cached, run_concurrently
from quoteloom.tables.distinct import DeduplicatedLog


class PostIngestor:
    """Writes each post of a feed exactly once, to either its log or its quarantine."""

    def __init__(self, spark: SparkSession, feed: Feed, output_dir: str):
        self.feed = feed
        self.log = DeduplicatedLog(
            spark,
            f"{output_dir}/{feed.name}_log",
            feed.log_schema,
            "record_ms",
            ["seq"],
            DAY_MS,
        )
        self.quarantine = DeduplicatedLog(
            spark,
            f"{output_dir}/quarantine/{feed.name}_posts",
            schemas.REJECTED_POSTS,
            "received_ms",
            ["post_id"],
            DAY_MS,
        )

    def add(self, posts: DataFrame, batch_id: int | None = None) -> None:
        """Validate and append a batch, skipping already ingested posts even after a crash."""
        with cached(validate_and_deduplicate_posts(posts, self.feed)) as validated:
            accepted = to_accepted_records(validated, self.feed)
            rejected = rejected_posts(validated)
            run_concurrently(
                posts.sparkSession,
                lambda: self.log.append(accepted, batch_id, cache=False),
                lambda: self.quarantine.append(rejected, batch_id, cache=False),
            )

    def hourly_account(self) -> DataFrame:
        """Count accepted posts, rejected posts and distinct accepted symbols by hour received."""
        posts = (
            self.log.read()
            .selectExpr("record_ms AS received_ms", "symbol")
            .unionByName(
                self.quarantine.read().select("received_ms"), allowMissingColumns=True
            )
        )
        hour_start = floor_to_window("received_ms", HOUR_MS).alias("hour_start")
        return posts.groupBy(lit(self.feed.name).alias("feed"), hour_start).agg(
            count("symbol").alias("accepted_posts"),
            count_if(col("symbol").isNull()).alias("rejected_posts"),
            count_distinct("symbol").alias("symbol_count"),
        )
