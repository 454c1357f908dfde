"""Enrich streaming quotes with leverage from a maintained table or a change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.streaming import StreamingQuery

from quoteloom import schemas
from quoteloom.operators.leverage import with_leverage_asof
from quoteloom.operators.quotes import to_quotes, find_invalid_records
from quoteloom.operators.topics import decode_leverage
from quoteloom.operators.wire import (
    decode_records,
    find_skipped_records,
    clear_valid_payloads,
)
from quoteloom.runtime import cached, run_concurrently
from quoteloom.sources.datasets import BatchLog
from quoteloom.streaming.runner import start
from quoteloom.tables.leverage import LeverageTable
from quoteloom.tables.outputs import Outputs

_MIN_TIMESTAMP = -(2**63)


def start_leverage_table(
    leverage_log: DataFrame,
    table: LeverageTable,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply the changelog's upserts and deletes to the table, which stays readable throughout."""
    return start(leverage_log, table.merge, [table.updates], progress_dir, every)


def start_wire_leverage_table(
    encoded: DataFrame, outputs: Outputs, progress_dir: str, every: str | None = None
) -> StreamingQuery:
    """Like ``start_leverage_table``, for encoded records.

    Corrupt records are quarantined rather than treated as deletes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_changes = batch_df.filter("status = 'ok' AND record_key IS NOT NULL")
            outputs.skipped_leverage.append(find_skipped_records(batch_df), batch_id)
            outputs.leverage.merge(
                valid_changes.select(*schemas.LEVERAGE_LOG.names), batch_id
            )

    decoded = clear_valid_payloads(
        decode_leverage(encoded, outputs.settings.leverage_schema_id)
    )
    sinks = [outputs.leverage.updates, outputs.skipped_leverage]
    return start(decoded, process_batch, sinks, progress_dir, every)


def start_routing(
    quote_log: DataFrame, outputs: Outputs, progress_dir: str, every: str | None = None
) -> StreamingQuery:
    """Enrich each quote from the current leverage table and route it to its topic.

    The table is reread for every batch. The job never waits for it and never re-enriches a quote.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: outputs.route(
                outputs.leverage.enrich(to_quotes(batch_df)), batch_id
            ),
            lambda: outputs.quarantine.append(find_invalid_records(batch_df), batch_id),
        )

    return start(
        quote_log,
        process_batch,
        [outputs.routed, outputs.quarantine],
        progress_dir,
        every,
    )


def start_wire_routing(
    encoded: DataFrame, outputs: Outputs, progress_dir: str, every: str | None = None
) -> StreamingQuery:
    """Like ``start_routing``, for encoded records.

    Records that fail to decode are quarantined with their raw payload.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: outputs.route(
                    outputs.leverage.enrich(to_quotes(batch_df)), batch_id
                ),
                lambda: outputs.skipped_quotes.append(
                    find_skipped_records(batch_df), batch_id
                ),
            )

    decoded = clear_valid_payloads(
        decode_records(encoded, outputs.settings.quote_versions)
    )
    return start(
        decoded,
        process_batch,
        [outputs.routed, outputs.skipped_quotes],
        progress_dir,
        every,
    )


def enrich_batch_asof(
    quotes: DataFrame, changes: DataFrame, leverage: LeverageTable, batch_id: int
) -> DataFrame:
    """As-of join a batch of quotes to the leverage changes from this and earlier batches.

    A late quote that predates its symbol's stored change is matched to that change, since it is the
    best value available when the quote arrives.
    """
    if leverage.updates.last_batch(batch_id - 1) >= 0:
        effective_from = explode(array(lit(_MIN_TIMESTAMP), "record_ms"))
        stored = leverage.read(
            batch_id - 1, wanted=quotes.selectExpr("symbol AS record_key")
        )
        changes = changes.unionByName(stored.withColumn("record_ms", effective_from))
    return with_leverage_asof(quotes, changes)


def start_asof_enrichment(
    quote_log: DataFrame,
    leverage_log: DataFrame,
    leverage: LeverageTable,
    enriched: BatchLog,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Read both logs as one stream and enrich each quote with the leverage as of its publish time.

    The result matches the batch as-of join as long as batches arrive in publish-time order.
    ``leverage`` must also be ordered by publish time.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quotes = to_quotes(batch_df.filter("is_quote"))
        changes = batch_df.filter("NOT is_quote").select(*schemas.LEVERAGE_LOG.names)
        run_concurrently(
            batch_df.sparkSession,
            lambda: enriched.append(
                enrich_batch_asof(quotes, changes, leverage, batch_id), batch_id
            ),
            lambda: leverage.merge(changes, batch_id),
        )

    combined_log = quote_log.withColumn("is_quote", lit(True)).unionByName(
        leverage_log.withColumn("is_quote", lit(False)), allowMissingColumns=True
    )
    return start(
        combined_log, process_batch, [enriched, leverage.updates], progress_dir, every
    )
