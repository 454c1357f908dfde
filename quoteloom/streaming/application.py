"""The end-to-end streaming service: two inputs, a leverage table and five outputs.

The inputs may be typed logs, encoded topics or posted JSON. In each case a single query reads the
quotes once and writes all five outputs under the same batch ID.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quoteloom import schemas
from quoteloom.defaults import LEVERAGE_TOPIC, QUOTES_TOPIC
from quoteloom.jobs.ingest import PostIngestor
from quoteloom.operators.posts import FEEDS
from quoteloom.operators.quotes import to_quotes, find_invalid_records
from quoteloom.operators.topics import decode_leverage, encode_leverage, encode_quotes
from quoteloom.operators.wire import (
    decode_records,
    find_skipped_records,
    clear_valid_payloads,
)
from quoteloom.runtime import cached, run_concurrently
from quoteloom.settings import Settings
from quoteloom.sources import kafka
from quoteloom.sources.inputs import read_file_stream
from quoteloom.streaming.enrichment import (
    enrich_batch_asof,
    start_leverage_table,
    start_wire_leverage_table,
)
from quoteloom.streaming.runner import start, wait_for
from quoteloom.tables.leverage import BY_PUBLISH_TIME
from quoteloom.tables.outputs import Outputs

# Callback that takes one batch's messages (``topic``, ``record_key``, ``payload``) and its batch ID.
Send = Callable[[DataFrame, int], None]
_QueryStarter = Callable[[str, str | None], StreamingQuery]


def _start_leverage_then_quotes(
    start_leverage: _QueryStarter,
    start_quotes: _QueryStarter,
    progress_dir: str,
    every: str | None,
) -> list[StreamingQuery]:
    """Process the leverage backlog first, so quotes are never joined to a partially loaded table."""
    wait_for(start_leverage(f"{progress_dir}/leverage", None))
    queries = [start_quotes(f"{progress_dir}/quotes", every)]
    if every:
        queries.append(start_leverage(f"{progress_dir}/leverage", every))
    return queries


def _process_quote_batch(
    quotes: DataFrame,
    batch_id: int,
    outputs: Outputs,
    write_quarantine: Callable[[], None],
) -> None:
    run_concurrently(
        quotes.sparkSession,
        lambda: outputs.count(quotes, batch_id, by_record=outputs.settings.single_log),
        lambda: outputs.route(outputs.leverage.enrich(quotes), batch_id),
        write_quarantine,
    )


def start_from_logs(
    quote_log: DataFrame,
    leverage_log: DataFrame,
    outputs: Outputs,
    progress_dir: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the service on streams of the two typed logs."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_quarantine = partial(
            outputs.quarantine.append, find_invalid_records(batch_df), batch_id
        )
        _process_quote_batch(to_quotes(batch_df), batch_id, outputs, write_quarantine)

    return _start_leverage_then_quotes(
        partial(start_leverage_table, leverage_log, outputs.leverage),
        partial(start, quote_log, process_batch, outputs.sinks),
        progress_dir,
        every,
    )


def run_from_logs(
    spark: SparkSession,
    quotes_dir: str,
    leverage_dir: str,
    output_dir: str,
    progress_dir: str,
    every: str | None = None,
    settings: Settings = Settings(),
) -> Outputs:
    """Run the service on two log directories until all input is processed or it is stopped."""
    outputs = Outputs(spark, output_dir, settings)
    quote_log = read_file_stream(
        spark, quotes_dir, schemas.QUOTE_LOG, settings.max_batch_bytes
    )
    leverage_log = read_file_stream(
        spark, leverage_dir, schemas.LEVERAGE_LOG, settings.max_batch_bytes
    )
    wait_for(*start_from_logs(quote_log, leverage_log, outputs, progress_dir, every))
    return outputs


def start_wire_service(
    quote_records: DataFrame,
    outputs: Outputs,
    send: Send,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Compute the five outputs from encoded quotes and ``send`` them as encoded messages.

    Messages are built from the batch's stored output. A batch may be resent after a crash, but its
    content will be identical.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_quarantine = partial(
                outputs.skipped_quotes.append, find_skipped_records(batch_df), batch_id
            )
            _process_quote_batch(
                to_quotes(batch_df), batch_id, outputs, write_quarantine
            )
        send(outputs.messages(batch_id), batch_id)

    decoded = clear_valid_payloads(
        decode_records(quote_records, outputs.settings.quote_versions)
    )
    return start(decoded, process_batch, outputs.sinks, progress_dir, every)


def start_from_topics(
    quote_records: DataFrame,
    leverage_records: DataFrame,
    outputs: Outputs,
    send: Send,
    progress_dir: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the service on streams of the two encoded logs."""
    return _start_leverage_then_quotes(
        partial(start_wire_leverage_table, leverage_records, outputs),
        partial(start_wire_service, quote_records, outputs, send),
        progress_dir,
        every,
    )


def make_kafka_sender(servers: str, options: Mapping[str, str] | None = None) -> Send:
    """Return a callback that sends each batch to Kafka with at-least-once delivery."""
    return lambda messages, _: kafka.send(messages, servers, **options or {})


def run_from_kafka(
    spark: SparkSession,
    servers: str,
    output_dir: str,
    progress_dir: str,
    every: str | None = None,
    settings: Settings = Settings(single_log=False),
    options: Mapping[str, str] | None = None,
) -> Outputs:
    """Run the service from its two Kafka input topics to its five Kafka output topics.

    ``options`` are passed to Spark's Kafka source and sink, e.g. credentials, a consumer group or a
    rate limit.
    """

    def read_topic(topic: str) -> DataFrame:
        return kafka.read_topic(spark, servers, topic, **options or {})

    outputs = Outputs(spark, output_dir, settings)
    inputs = map(read_topic, (QUOTES_TOPIC, LEVERAGE_TOPIC))
    send = make_kafka_sender(servers, options)
    wait_for(*start_from_topics(*inputs, outputs, send, progress_dir, every))
    return outputs


def run_from_posts(
    spark: SparkSession,
    quotes_dir: str,
    leverage_dir: str,
    output_dir: str,
    progress_dir: str,
    every: str | None = None,
    settings: Settings = Settings(),
) -> Outputs:
    """Run the service on two directories of posted JSON, read as one stream in arrival order.

    Each batch is first ingested into the two logs. The outputs are derived from the ingested rows,
    so a post that is delivered twice is routed and counted only once.
    """
    outputs = Outputs(spark, output_dir, settings, BY_PUBLISH_TIME)
    write_outputs = partial(_process_batch_asof, outputs=outputs)
    posts = read_post_feeds(spark, quotes_dir, leverage_dir)
    wait_for(
        _start_ingestion(
            posts, outputs.path, write_outputs, outputs.sinks, progress_dir, every
        )
    )
    return outputs


def read_post_feeds(
    spark: SparkSession, quotes_dir: str, leverage_dir: str
) -> DataFrame:
    """Read the posts from both directories as one stream, tagged with their source ``feed``."""
    quote_posts, leverage_posts = (
        read_file_stream(spark, input_dir, schemas.POSTS).withColumn(
            "feed", lit(feed.name)
        )
        for input_dir, feed in zip((quotes_dir, leverage_dir), FEEDS)
    )
    return quote_posts.union(leverage_posts)


def start_publisher(
    posts: DataFrame,
    logs_dir: str,
    send: Send,
    progress_dir: str,
    every: str | None = None,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Validate posts from ``read_post_feeds`` and ``send`` the new ones to the two input topics.

    Redelivered posts are deduplicated against the logs and the quarantine under ``logs_dir``.
    The records also include ``seq`` and ``record_ms``. Negative zero is normalized to zero.
    """

    def publish(quote_log: DataFrame, changes: DataFrame, batch_id: int) -> None:
        quote_log = quote_log.withColumn("trade_value", col("trade_value") + 0.0)
        changes = changes.withColumn("leverage", col("leverage") + 0.0)
        encoded_quotes = encode_quotes(quote_log, settings.quote_schema_id)
        send(
            encoded_quotes.union(encode_leverage(changes, settings.leverage_schema_id)),
            batch_id,
        )

    return _start_ingestion(posts, logs_dir, publish, [], progress_dir, every)


def start_ordered_topic_service(
    records: DataFrame,
    outputs: Outputs,
    send: Send,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Process both encoded input topics from a single stream with a ``topic`` column.

    Each quote is enriched with the leverage as of its publish time, provided that batches arrive in
    publish-time order and ``outputs`` orders leverage the same way. ``send`` receives the result of
    ``Outputs.encoded``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quotes = batch_df.filter(batch_df.topic == QUOTES_TOPIC)
        changes = batch_df.filter(batch_df.topic == LEVERAGE_TOPIC)
        valid_changes = changes.filter("status = 'ok' AND record_key IS NOT NULL")
        valid_changes = valid_changes.select(*schemas.LEVERAGE_LOG.names)
        with cached(batch_df):
            # This write populates the cache. Writes run concurrently with it would each decode the batch.
            outputs.skipped_quotes.append(find_skipped_records(quotes), batch_id)
            run_concurrently(
                batch_df.sparkSession,
                lambda: _process_batch_asof(quotes, valid_changes, batch_id, outputs),
                lambda: outputs.skipped_leverage.append(
                    find_skipped_records(changes), batch_id
                ),
            )
        send(outputs.encoded(batch_id), batch_id)

    decoded = _decode_input_topics(records, outputs.settings)
    return start(decoded, process_batch, outputs.sinks, progress_dir, every)


def _decode_input_topics(records: DataFrame, settings: Settings) -> DataFrame:
    """Decode both input topics, giving each record a ``status`` and the fields of its ``topic``.

    On the stream, the topic filter is pushed down to the scan. On a micro-batch it would read every
    record.
    """
    quote_records, leverage_records = (
        records.filter(records.topic == topic).select(
            *schemas.ENCODED_LOG.names, "topic"
        )
        for topic in (QUOTES_TOPIC, LEVERAGE_TOPIC)
    )
    quotes = decode_records(quote_records, settings.quote_versions).drop("symbol")
    changes = decode_leverage(leverage_records, settings.leverage_schema_id)
    return clear_valid_payloads(quotes.unionByName(changes, allowMissingColumns=True))


def _start_ingestion(
    posts: DataFrame,
    logs_dir: str,
    on_ingested: Callable[[DataFrame, DataFrame, int], None],
    sinks: list,
    progress_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Append each batch of posts to the two logs and pass the appended rows to ``on_ingested``."""
    ingestors = [PostIngestor(posts.sparkSession, feed, logs_dir) for feed in FEEDS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def ingest(ingestor: PostIngestor) -> DataFrame:
            ingestor.add(batch_df.filter(col("feed") == ingestor.feed.name), batch_id)
            return ingestor.log.read_batch(batch_id)

        on_ingested(
            *run_concurrently(
                posts.sparkSession,
                *(partial(ingest, ingestor) for ingestor in ingestors),
            ),
            batch_id,
        )

    return start(
        posts,
        process_batch,
        [*(ingestor.log for ingestor in ingestors), *sinks],
        progress_dir,
        every,
    )


def _process_batch_asof(
    quote_log: DataFrame, changes: DataFrame, batch_id: int, outputs: Outputs
) -> None:
    quotes = to_quotes(quote_log)

    def write_routed() -> None:
        outputs.route(
            enrich_batch_asof(quotes, changes, outputs.leverage, batch_id), batch_id
        )

    run_concurrently(
        quotes.sparkSession,
        write_routed,
        lambda: outputs.leverage.merge(changes, batch_id),
        lambda: outputs.count(quotes, batch_id, by_record=False),
    )
