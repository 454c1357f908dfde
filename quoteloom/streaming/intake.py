"""Streaming ingestion into logs and stores, including posted JSON and quote deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.jobs.ingest import PostIngestor
from quoteloom.operators.quotes import first_arrivals, to_quotes
from quoteloom.streaming.runner import start
from quoteloom.tables.distinct import DeduplicatedLog
from quoteloom.tables.stores import QuoteStores


def start_post_ingestion(
    posts: DataFrame,
    ingestor: PostIngestor,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid posts to the feed's log and quarantine the rest, skipping duplicates."""
    return start(
        posts, ingestor.add, [ingestor.log, ingestor.quarantine], progress_dir, every
    )


def start_resend_filter(
    quote_log: DataFrame,
    cleaned: DeduplicatedLog,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each quote's first occurrence to ``cleaned``. Batches must arrive in offset order.

    Duplicates can arrive arbitrarily late, which rules out a watermark. Quotes are deduplicated
    against the output log instead, so no state accumulates on the executors.
    """

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        cleaned.append(first_arrivals(quotes), batch_id)

    return start(to_quotes(quote_log), process_batch, [cleaned], progress_dir, every)


def start_store_ingestion(
    quote_log: DataFrame,
    stores: QuoteStores,
    progress_dir: str,
    every: str | None = None,
    maintain_every: int | None = None,
) -> StreamingQuery:
    """Merge each batch into all five stores and run maintenance every ``maintain_every`` batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stores.merge(batch_df, batch_id)
        if maintain_every and (batch_id + 1) % maintain_every == 0:
            stores.maintain()

    return start(quote_log, process_batch, stores.sinks, progress_dir, every)
