"""Kafka source and sink for encoded logs. Requires ``spark-sql-kafka`` on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    make_valid_utf8,
    unix_millis,
    when,
    xxhash64,
)

from quoteloom.defaults import LEVERAGE_TOPIC
from quoteloom.runtime import get_max_batch_rows

MAX_TOPIC_PARTITIONS = 2**16


def to_encoded_log(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the encoded log schema.

    ``seq`` interleaves the offsets of all partitions. It is unique and preserves per-key ordering,
    because records with the same key share a partition.
    """
    return kafka_df.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + col("partition")).alias("seq"),
        make_valid_utf8(col("key").cast("string")).alias("record_key"),
        unix_millis("timestamp").alias("record_ms"),
        col("value").alias("payload"),
    )


def to_messages(df: DataFrame) -> DataFrame:
    """Convert encoded records with a ``topic`` column to the Kafka sink schema."""
    return df.selectExpr(
        "topic", "CAST(record_key AS BINARY) AS key", "payload AS value"
    )


def read_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream encoded records from a topic, starting at the earliest offset on the first run."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(get_max_batch_rows(spark)),
    }
    return to_encoded_log(
        spark.readStream.format("kafka").options(**(defaults | options)).load()
    )


def send(df: DataFrame, servers: str, **options: str) -> None:
    """Publish each encoded record in a batch to its ``topic`` with at-least-once delivery.

    Leverage records are sent in log order per key, because the latest record for a key wins.
    """
    if "seq" in df.columns:
        partition_key = when(col("topic") == LEVERAGE_TOPIC, xxhash64("record_key"))
        df = df.repartition(coalesce(partition_key, "seq"))
        df = df.sortWithinPartitions("record_ms", "seq")
    writer = to_messages(df).write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).options(**options).save()
