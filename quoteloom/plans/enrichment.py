"""Plans that enrich quotes with leverage and route them to output topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom import schemas
from quoteloom.jobs.backfill import write_routed_history
from quoteloom.operators.leverage import (
    with_leverage_change_asof,
    with_final_leverage,
    with_leverage_asof,
)
from quoteloom.operators.routing import route, route_by_rules
from quoteloom.plans.inputs import read_leverage_log, read_quotes, replay_quote_log
from quoteloom.runtime import new_workspace_path
from quoteloom.sources.datasets import BatchLog, Snapshot
from quoteloom.sources.inputs import read_table
from quoteloom.streaming.enrichment import (
    start_asof_enrichment,
    start_leverage_table,
    start_routing,
)
from quoteloom.streaming.replay import IMMEDIATE_TRIGGER, MIN_REPLAY_BATCHES, Replay
from quoteloom.streaming.runner import running
from quoteloom.tables.leverage import BY_PUBLISH_TIME, LeverageTable
from quoteloom.tables.outputs import Outputs

_PROCESSED = ("seq", "symbol", "trade_value", "trade_time", "leverage")


def quote_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project quotes to the processed schema, with the record key as symbol and null leverage."""
    quotes = read_quotes(spark, data_dir)
    return quotes.withColumn("leverage", lit(None).cast("double")).select(*_PROCESSED)


def enrich_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with its symbol's latest leverage, matching a cold-start replay."""
    quotes = read_quotes(spark, data_dir)
    log = read_leverage_log(spark, data_dir)
    return with_final_leverage(quotes, log).select(*_PROCESSED)


def enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with the leverage change as of its publish time and that change's age."""
    enriched = with_leverage_change_asof(
        read_quotes(spark, data_dir), read_leverage_log(spark, data_dir)
    )
    return enriched.selectExpr(
        "seq",
        "symbol",
        "record_ms",
        "trade_value",
        "change.leverage",
        "change.seq AS leverage_seq",
        "record_ms - change.record_ms AS leverage_age_ms",
    )


def quote_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with leverage as of its publish time and assign its output topic."""
    quotes = read_quotes(spark, data_dir)
    log = read_leverage_log(spark, data_dir)
    return route(with_leverage_asof(quotes, log)).select(*_PROCESSED, "topic")


def routed_sinks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each quote, with leverage as of its publish time, to one of the three routed sinks."""
    quote_log = read_table(spark, data_dir, "quote_log")
    log = read_leverage_log(spark, data_dir)
    routed = write_routed_history(
        quote_log, log, output_dir or new_workspace_path(spark, "routed")
    )
    return routed.select(*_PROCESSED, "topic")


def rule_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each quote by the first matching rule and write the result partitioned by topic."""
    quotes = read_quotes(spark, data_dir).select("seq", "symbol", "trade_value")
    routed = route_by_rules(quotes, read_table(spark, data_dir, "route_rules"))
    path = f"{output_dir or new_workspace_path(spark, 'rule-routing')}/routed"
    # Spark reads empty-string partition values back as null, so restore empty topic names.
    return (
        Snapshot(spark, path, routed.schema, ["topic"])
        .replace(routed)
        .fillna("", "topic")
    )


def _replay_by_time(
    spark: SparkSession, data_dir: str, batches: int = MIN_REPLAY_BATCHES
) -> Replay:
    quote_log = read_table(spark, data_dir, "quote_log")
    log = read_leverage_log(spark, data_dir)
    return Replay("record_ms", deliveries=batches, quotes=quote_log, leverage=log)


def stream_enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs in time order and enrich each quote with leverage as of its publish time."""
    replay = _replay_by_time(spark, data_dir)
    table = LeverageTable(spark, f"{replay.output_dir}/leverage", BY_PUBLISH_TIME)
    enriched = BatchLog(spark, f"{replay.output_dir}/enriched", schemas.ENRICHED_QUOTES)
    replay.play(start_asof_enrichment, table, enriched)
    return enriched.read().select(*_PROCESSED)


def stream_enrich_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full leverage log into a table, then join the quote stream against it."""
    replay = replay_quote_log(spark, data_dir)
    outputs = Outputs(spark, replay.output_dir)
    outputs.leverage.merge(read_leverage_log(spark, data_dir), 0)
    replay.play(start_routing, outputs)
    return outputs.routed.read().select(*_PROCESSED)


def stream_enrich_live(
    spark: SparkSession, data_dir: str, batches: int = 16
) -> DataFrame:
    """Enrich quotes on arrival from a leverage table maintained by a second streaming query.

    The queries run concurrently and share only the stored table. The logs are replayed in at least
    ``batches`` time slices, each delivering its quotes before its leverage changes, so a quote may
    get a stale leverage value but never a future one. ``batch`` identifies the micro-batch that
    wrote the quote; all quotes in a batch are joined against the same table version.
    """
    replay = _replay_by_time(spark, data_dir, batches)
    outputs = Outputs(spark, replay.output_dir)
    checkpoint_dir = replay.progress_dir
    changes = replay.stream("leverage")
    quotes = replay.stream("quotes")
    with (
        running(
            start_leverage_table(
                changes,
                outputs.leverage,
                f"{checkpoint_dir}/leverage",
                IMMEDIATE_TRIGGER,
            )
        ),
        running(
            start_routing(
                quotes, outputs, f"{checkpoint_dir}/routing", IMMEDIATE_TRIGGER
            )
        ) as routing_query,
    ):
        for batch_index in replay.deliveries("quotes"):
            routing_query.processAllAvailable()
            replay.deliver("leverage", batch_index)
    return outputs.routed.read_batches().select(*schemas.ENRICHED_QUOTES.names, "batch")
