"""Plans that build, maintain and query the leverage table and its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.jobs.maintenance import compact_log
from quoteloom.jobs.services import serve_leverage
from quoteloom.operators.leverage import (
    get_current_leverage,
    look_up_leverage,
    build_validity_periods,
)
from quoteloom.operators.replies import with_leverage_reply
from quoteloom.plans.inputs import read_leverage_log
from quoteloom.runtime import truncate_lineage, new_workspace_path
from quoteloom.sources.inputs import read_table
from quoteloom.streaming.enrichment import start_leverage_table
from quoteloom.streaming.replay import Replay
from quoteloom.tables.leverage import LeverageTable
from quoteloom.tables.loads import merge_load


def leverage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current leverage per symbol, excluding deleted symbols."""
    return get_current_leverage(read_leverage_log(spark, data_dir)).drop("reply_symbol")


def leverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each leverage value, for audits and point-in-time joins."""
    return build_validity_periods(read_leverage_log(spark, data_dir))


def leverage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lookup requests to the current leverage table."""
    table = truncate_lineage(get_current_leverage(read_leverage_log(spark, data_dir)))
    return look_up_leverage(read_table(spark, data_dir, "leverage_lookups"), table)


def leverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON response for each lookup with a match in the current leverage table."""
    responses = with_leverage_reply(leverage_lookup(spark, data_dir), "reply_symbol")
    return responses.select("request_id", "reply")


def leverage_service_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest leverage posts and respond to each lookup with the value as of its request time."""
    return serve_leverage(
        read_table(spark, data_dir, "leverage_posts"),
        read_table(spark, data_dir, "leverage_lookups"),
        output_dir or new_workspace_path(spark, "leverage-service"),
    )


def leverage_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the leverage log to the latest record or tombstone per key to speed up replays."""
    path = f"{output_dir or new_workspace_path(spark, 'leverage-compaction')}/compacted"
    compacted = compact_log(read_leverage_log(spark, data_dir), ["record_key"], path)
    return compacted.select("record_key", "seq", "record_ms", "symbol", "leverage")


def leverage_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from_ms: int = 1_709_834_400_000,
    load_id: int = 0,
) -> DataFrame:
    """Merge the log into the leverage table in two loads and report the second load's changes.

    The loads use IDs ``load_id`` and ``load_id + 1``; an ID already merged with different records
    is rejected.
    """
    log = read_leverage_log(spark, data_dir)
    table = LeverageTable(
        spark, f"{output_dir or new_workspace_path(spark, 'leverage-merge')}/leverage"
    )
    merge_load([table], log.filter(col("record_ms") < second_load_from_ms), load_id)
    merge_load(
        [table], log.filter(col("record_ms") >= second_load_from_ms), load_id + 1
    )
    return table.changes(load_id + 1)


def stream_leverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changelog into the leverage table and return its final state."""
    replay = Replay("seq", leverage=read_leverage_log(spark, data_dir))
    table = LeverageTable(spark, f"{replay.output_dir}/leverage")
    replay.play(start_leverage_table, table)
    return table.live().select("symbol", "seq", "leverage")
