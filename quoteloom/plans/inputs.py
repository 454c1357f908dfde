"""Shared helpers for reading, replaying and splitting plan inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quoteloom.operators.posts import Feed
from quoteloom.operators.quotes import to_priced_quotes, to_quotes
from quoteloom.sources.inputs import read_table
from quoteloom.streaming.replay import MIN_REPLAY_BATCHES, Replay


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quote log records with a non-null key and price."""
    return to_quotes(read_table(spark, data_dir, "quote_log"))


def read_priced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quotes with a finite, positive price."""
    return to_priced_quotes(read_table(spark, data_dir, "quote_log"))


def read_leverage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the leverage changelog, including tombstones."""
    return read_table(spark, data_dir, "leverage_log")


def read_posts(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw, unvalidated JSON posts."""
    return read_table(spark, data_dir, f"{feed.name}_posts")


def replay_quote_log(
    spark: SparkSession, data_dir: str, batches: int = MIN_REPLAY_BATCHES
) -> Replay:
    """Create a replay that streams the quote log in offset order."""
    return Replay(
        "seq", deliveries=batches, quotes=read_table(spark, data_dir, "quote_log")
    )


def find_offset_for_time(log: DataFrame, time_ms: int) -> int | None:
    """Return the first offset published at or after ``time_ms``, or None if there is none."""
    return log.filter(col("record_ms") >= time_ms).agg(F.min("seq")).first()[0]


def split_log(log: DataFrame, time_ms: int) -> tuple[DataFrame, DataFrame]:
    """Split the log just before the first offset published at or after ``time_ms``."""
    split_offset = find_offset_for_time(log, time_ms)
    is_before_split = lit(True) if split_offset is None else col("seq") < split_offset
    return log.filter(is_before_split), log.filter(~is_before_split)
