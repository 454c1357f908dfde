"""Replay stored logs through a streaming job to reprocess history with the production code."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.slices import with_slice
from quoteloom.runtime import get_max_batch_rows, new_workspace_path, run_concurrently
from quoteloom.sources.files import Folder
from quoteloom.sources.inputs import read_file_stream
from quoteloom.streaming.runner import running, wait_for

MIN_REPLAY_BATCHES = 3
IMMEDIATE_TRIGGER = "0 seconds"
_SPLIT_POINT_ACCURACY = 100
# Small row groups let many tasks read a batch in parallel, even if it has few files.
_ROW_GROUP_BYTES = 2 * 1024**2
# Spark launches a job to list more than 32 subdirectories, and a stream lists its input on every poll.
_BATCHES_PER_FOLDER = 32


class Replay:
    """Replays logs into input directories batch by batch, with the same boundaries for all logs.

    Batches are ranges of the ``order_by`` column, split at ``cuts`` if given. Otherwise there are
    ``deliveries`` batches of roughly equal size, or more if they would exceed the session's maximum
    batch size. Each log is copied in one pass, without modifying or shuffling its rows. The input,
    output and checkpoint directories are located in a new workspace.
    """

    def __init__(
        self,
        order_by: str,
        cuts: Sequence[int] | None = None,
        deliveries: int = MIN_REPLAY_BATCHES,
        **logs: DataFrame,
    ):
        self._order_by = order_by
        self._logs = logs
        self._spark = next(iter(logs.values())).sparkSession
        self._cuts = sorted(set(self._even_cuts(deliveries) if cuts is None else cuts))
        self._folder = Folder(self._spark, new_workspace_path(self._spark, "replay"))
        self.output_dir = f"{self._folder.path}/output"
        self.progress_dir = f"{self._folder.path}/progress"
        for name in logs:
            self._folder.create(f"inbox/{name}")

    def inbox(self, name: str) -> str:
        """Return the input directory for the named log."""
        return f"{self._folder.path}/inbox/{name}"

    def stream(self, name: str) -> DataFrame:
        """Read the named log as a stream."""
        return read_file_stream(self._spark, self.inbox(name), self._logs[name].schema)

    def cut_before(self, position: int) -> int:
        """Add a split point just before ``position`` and return the index of the batch it ends."""
        self._cuts = sorted({*self._cuts, position})
        return self._cuts.index(position)

    def deliveries(self, *names: str) -> Iterator[int]:
        """Deliver each batch of the named logs (all by default), yielding its index afterwards."""
        run_concurrently(
            self._spark, *(partial(self._stage, name) for name in self._logs)
        )
        for batch_index in range(len(self._cuts) + 1):
            for name in names or self._logs:
                self.deliver(name, batch_index)
            yield batch_index

    def deliver(self, name: str, batch_index: int) -> None:
        """Deliver one batch atomically. Call this directly for logs left out of ``deliveries``."""
        staged_dir = f"staged/{name}/delivery={batch_index}"
        if self._folder.exists(staged_dir):
            group_dir = f"inbox/{name}/group-{batch_index // _BATCHES_PER_FOLDER}"
            self._folder.create(group_dir)
            self._folder.move(staged_dir, f"{group_dir}/delivery-{batch_index}")

    def play(self, start_job: Callable[..., StreamingQuery], *outputs: object) -> None:
        """Restart ``start_job(*streams, *outputs, progress_dir)`` after delivering each batch."""
        for _ in self.deliveries():
            wait_for(
                start_job(*map(self.stream, self._logs), *outputs, self.progress_dir)
            )

    def play_live(
        self, start_job: Callable[..., StreamingQuery], *outputs: object
    ) -> None:
        """Like ``play``, but one long-running query processes each delivery as a micro-batch."""
        streams = map(self.stream, self._logs)
        with running(
            start_job(*streams, *outputs, self.progress_dir, IMMEDIATE_TRIGGER)
        ) as query:
            for _ in self.deliveries():
                query.processAllAvailable()

    def _even_cuts(self, deliveries: int) -> list[int]:
        position_dfs = (log.select(self._order_by) for log in self._logs.values())
        positions = reduce(lambda acc, df: acc.union(df), position_dfs)

        def compute_count_and_splits(num_batches: int) -> tuple[int, list[int]]:
            quantiles = [i / num_batches for i in range(num_batches)]
            split_points = percentile_approx(
                self._order_by, quantiles, _SPLIT_POINT_ACCURACY * num_batches
            )
            row_count, split_points = positions.agg(count("*"), split_points).first()
            return row_count, (split_points or [])[1:]

        row_count, split_points = compute_count_and_splits(deliveries)
        min_batches = math.ceil(row_count / get_max_batch_rows(self._spark))
        return (
            compute_count_and_splits(min_batches)[1]
            if min_batches > deliveries
            else split_points
        )

    def _stage(self, name: str) -> None:
        split_points = [[point] for point in self._cuts]
        batched_log = with_slice(
            self._logs[name], array(self._order_by), split_points, "delivery"
        )
        writer = batched_log.write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).partitionBy("delivery")
        writer.parquet(f"{self._folder.path}/staged/{name}")
