"""End-to-end pipelines that run the service as a batch backfill or a streaming job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quoteloom import records, schemas
from quoteloom.defaults import TOTALS_TOPIC, WINDOWS_TOPIC
from quoteloom.jobs.backfill import Backfill
from quoteloom.jobs.formats import write_record_schemas
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.quotes import with_window
from quoteloom.operators.topics import consume_outputs, compact_records
from quoteloom.plans.inputs import (
    find_offset_for_time,
    read_leverage_log,
    replay_quote_log,
    split_log,
)
from quoteloom.runtime import truncate_lineage, new_workspace_path, run_concurrently
from quoteloom.settings import Settings
from quoteloom.sources.datasets import BatchLog
from quoteloom.sources.folder_topics import FolderTopics
from quoteloom.sources.inputs import read_table
from quoteloom.streaming.application import (
    read_post_feeds,
    run_from_logs,
    run_from_posts,
    start_ordered_topic_service,
    start_publisher,
    start_wire_service,
)
from quoteloom.streaming.enrichment import start_wire_routing
from quoteloom.streaming.intake import start_store_ingestion
from quoteloom.streaming.replay import Replay
from quoteloom.streaming.runner import wait_for
from quoteloom.tables.leverage import BY_PUBLISH_TIME
from quoteloom.tables.outputs import Outputs
from quoteloom.tables.stores import QuoteStores

_ROUTED = ("symbol", "trade_value", "trade_time", "leverage", "topic")


def quote_backfill_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all five outputs from the logs and return a per-symbol summary."""
    backfill = Backfill(spark, output_dir or new_workspace_path(spark, "backfill"))
    backfill.run(
        read_table(spark, data_dir, "quote_log"), read_leverage_log(spark, data_dir)
    )
    return backfill.summary()


def _get_replay_paths(replay: Replay) -> tuple[str, str, str, str]:
    return (
        replay.inbox("quotes"),
        replay.inbox("leverage"),
        replay.output_dir,
        replay.progress_dir,
    )


def _read_routed_with_totals(outputs: Outputs) -> DataFrame:
    last_batch_id = outputs.committed()
    totals = outputs.totals.published(last_batch_id).withColumnRenamed(
        "quote_count", "total_count"
    )
    return lookup_join(
        outputs.routed.read_batches(through=last_batch_id), totals, ["symbol"]
    )


def quote_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold-start the service with the full leverage log and return its five final outputs."""
    replay = replay_quote_log(spark, data_dir)
    read_leverage_log(spark, data_dir).write.parquet(replay.inbox("leverage"))
    for _ in replay.deliveries():
        outputs = run_from_logs(spark, *_get_replay_paths(replay))
    return outputs.content()


def quote_stream_resume(
    spark: SparkSession, data_dir: str, restart_at_ms: int = 1_709_683_200_000
) -> DataFrame:
    """Process records published before ``restart_at_ms``, then restart and process the rest."""
    replay = Replay(
        "record_ms",
        cuts=[restart_at_ms],
        quotes=read_table(spark, data_dir, "quote_log"),
        leverage=read_leverage_log(spark, data_dir),
    )
    last_batch_ids = []
    for _ in replay.deliveries():
        outputs = run_from_logs(spark, *_get_replay_paths(replay))
        last_batch_ids.append(outputs.committed())
    run_no = when(col("batch") <= last_batch_ids[0], 1).otherwise(2)
    return _read_routed_with_totals(outputs).select(
        "seq", "symbol", run_no.alias("run_no"), "leverage", "topic", "total_count"
    )


def _replay_posts(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        "received_ms",
        quotes=read_table(spark, data_dir, "quote_posts"),
        leverage=read_table(spark, data_dir, "leverage_posts"),
    )


def live_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service on JSON posts and return routed quotes with final total and window counts."""
    replay = _replay_posts(spark, data_dir)
    for _ in replay.deliveries():
        outputs = run_from_posts(spark, *_get_replay_paths(replay))
    routed_quotes = truncate_lineage(with_window(_read_routed_with_totals(outputs)))
    windows = outputs.windows.published(outputs.committed())
    return lookup_join(routed_quotes, windows, ["symbol", "start_time"]).selectExpr(
        "seq AS post_id", *_ROUTED, "total_count", "quote_count AS window_count"
    )


def _prepare_encoded_replay(
    spark: SparkSession, data_dir: str
) -> tuple[Replay, Outputs]:
    """Return a replay of the encoded quotes, and outputs preloaded with the full leverage log."""
    replay = Replay("seq", quotes=read_table(spark, data_dir, "quote_wire"))
    outputs = Outputs(spark, replay.output_dir)
    outputs.leverage.merge(read_leverage_log(spark, data_dir), 0)
    return replay, outputs


def wire_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, enrich and route the encoded quote stream, skipping malformed records."""
    replay, outputs = _prepare_encoded_replay(spark, data_dir)
    replay.play(start_wire_routing, outputs)
    return outputs.routed.read().select("seq", *_ROUTED)


def topic_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service on encoded quotes, then consume and decode its five output topics."""
    replay, outputs = _prepare_encoded_replay(spark, data_dir)
    output_log = BatchLog(
        spark, f"{replay.output_dir}/topics", schemas.MESSAGES, ["topic"]
    )
    replay.play(start_wire_service, outputs, output_log.append)
    return consume_outputs(output_log.read_batches(), "batch")


def posts_to_topics_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    quote_schema_id: int = records.STOCK_QUOTE_ID,
    leverage_schema_id: int = records.LEVERAGE_PRICE_ID,
) -> DataFrame:
    """Stream posts to the two input topics, run the service, and read back all seven topics.

    The publisher and service share only the input topics, so one replay batch is processed while
    the next is published. ``output_dir`` must be a new directory. The Avro schemas are written to
    its ``schemas`` subdirectory, using ``namespace`` if provided.
    """
    settings = Settings(
        quote_schema_id=quote_schema_id, leverage_schema_id=leverage_schema_id
    )
    replay = _replay_posts(spark, data_dir)
    base_dir = output_dir or replay.output_dir
    checkpoint_dir = replay.progress_dir
    write_record_schemas(spark, f"{base_dir}/schemas", namespace)
    input_topics, output_topics = (
        FolderTopics(spark, f"{base_dir}/{prefix}_topics")
        for prefix in ("input", "output")
    )
    outputs = Outputs(spark, f"{base_dir}/service", settings, BY_PUBLISH_TIME)
    posts = read_post_feeds(spark, replay.inbox("quotes"), replay.inbox("leverage"))
    publisher_args = (
        posts,
        f"{base_dir}/publisher",
        input_topics.send,
        f"{checkpoint_dir}/publisher",
    )
    service_args = (outputs, output_topics.send, f"{checkpoint_dir}/service")

    def run_publisher() -> None:
        wait_for(start_publisher(*publisher_args, settings=settings))

    def run_service() -> None:
        wait_for(start_ordered_topic_service(input_topics.stream(), *service_args))

    for batch_index in replay.deliveries():
        if batch_index == 0:
            run_publisher()
        else:
            run_concurrently(spark, run_service, run_publisher)
    run_service()
    return compact_records(
        input_topics.read().union(output_topics.read()), "batch", settings
    ).selectExpr(
        *("topic", "record_key", "seq AS post_id", "record_ms", "start_time"),
        "hex(payload) AS payload_hex",
    )


def _union_served_results(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Union the stored counts, interval query results and leverage lookups, tagged by ``kind``."""
    counts = outputs.content().filter(col("topic").isin(TOTALS_TOPIC, WINDOWS_TOPIC))
    kind_expr = f"if(topic = '{TOTALS_TOPIC}', 'total', 'window') AS kind"
    intervals = outputs.count_ranges(read_table(spark, data_dir, "interval_requests"))
    lookups = outputs.look_up(read_table(spark, data_dir, "leverage_lookups"))
    return (
        counts.selectExpr(
            kind_expr, "symbol", "start_time AS item", "quote_count", "leverage"
        )
        .union(
            intervals.selectExpr(
                "'interval'", "symbol", "request_id", "quote_count", "NULL"
            )
        )
        .union(
            lookups.selectExpr("'lookup'", "symbol", "request_id", "NULL", "leverage")
        )
    )


def backfill_handover_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handover_ms: int = 1_709_812_800_000,
) -> DataFrame:
    """Backfill the outputs from the logs up to ``handover_ms``, then switch to streaming.

    Returns the results served from the stored outputs after the backfill (``stage`` 1) and after
    streaming (``stage`` 2), plus each routed quote tagged with the stage that wrote it.
    """
    quote_history, new_quotes = split_log(
        read_table(spark, data_dir, "quote_log"), handover_ms
    )
    leverage_history, new_leverage = split_log(
        read_leverage_log(spark, data_dir), handover_ms
    )
    output_dir = output_dir or new_workspace_path(spark, "handover")
    outputs = Backfill(spark, output_dir).run(quote_history, leverage_history)
    stage_dfs = [
        _union_served_results(spark, data_dir, outputs).selectExpr("1 AS stage", "*")
    ]

    replay = Replay("seq", quotes=new_quotes)
    input_dirs = replay.inbox("quotes"), replay.inbox("leverage")
    new_leverage.write.parquet(replay.inbox("leverage"))
    for _ in replay.deliveries():
        outputs = run_from_logs(spark, *input_dirs, output_dir, replay.progress_dir)
    stage_dfs.append(
        _union_served_results(spark, data_dir, outputs).selectExpr("2 AS stage", "*")
    )

    routed_quotes = outputs.routed.read_batches(through=outputs.committed())
    quotes = routed_quotes.selectExpr(
        "if(batch = 0, 1, 2)", "topic", "symbol", "seq", "NULL", "leverage"
    )
    return reduce(lambda acc, df: acc.union(df), [*stage_dfs, quotes])


def stream_maintenance_job(
    spark: SparkSession, data_dir: str, maintain_at_ms: int = 1_709_812_800_000
) -> DataFrame:
    """Stream quotes into five stores and return their row counts.

    Maintenance runs mid-stream at ``maintain_at_ms`` and again at the end.
    """
    quote_log = read_table(spark, data_dir, "quote_log")
    maintenance_offset = find_offset_for_time(quote_log, maintain_at_ms)
    replay = Replay("seq", quotes=quote_log)
    maintenance_batch = (
        None if maintenance_offset is None else replay.cut_before(maintenance_offset)
    )
    stores = QuoteStores(spark, replay.output_dir)
    for batch_index in replay.deliveries():
        wait_for(
            start_store_ingestion(replay.stream("quotes"), stores, replay.progress_dir)
        )
        if batch_index == maintenance_batch:
            stores.maintain()
    stores.maintain()
    return stores.inventory()
