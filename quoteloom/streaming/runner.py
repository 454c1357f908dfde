"""Start streaming queries and await their termination."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.sources.buckets import BucketedLog
from quoteloom.sources.datasets import BatchLog
from quoteloom.sources.files import Folder

_POLL_SECONDS = 1


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    sinks: Sequence[BatchLog | BucketedLog],
    progress_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its batch ID to ``handle_batch``, which appends it to ``sinks``.

    Sinks skip batch IDs they have already committed. A query without a checkpoint would restart
    from zero and lose its first batches, so it may only start on sinks that are empty or contain
    only a rebuild. The rebuild is batch 0, and the stream's batches are numbered after it.
    """
    first_batch_id = max(sink.first_streamed_batch() for sink in sinks)
    if not Folder(stream.sparkSession, progress_dir).names("offsets"):
        for sink in sinks:
            if sink.last_batch() >= first_batch_id:
                raise ValueError(
                    f"{sink.folder.path} was not written from {progress_dir}"
                )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handle_batch(batch_df, first_batch_id + batch_id)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", progress_dir)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Keep a query running inside a ``with`` block, then drain its remaining input and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
