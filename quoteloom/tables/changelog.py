"""The base of all keyed tables: a published changelog with periodic compaction."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quoteloom.operators.compaction import get_latest_per_key, get_latest_per_timed_key
from quoteloom.operators.joins import merge_late_changes, narrow_to
from quoteloom.runtime import cached
from quoteloom.sources.datasets import BatchLog
from quoteloom.sources.files import Folder

# Aggregates for ``Changelog.upsert``. Counts only increase, so the maximum stored count is the latest.
MERGED_COUNT_EXPR = (
    "max(if(is_change, 0, quote_count)) + sum(if(is_change, quote_count, 0))"
)
HAS_CHANGE_EXPR = "bool_or(is_change)"

_RETAINED_SNAPSHOTS = 4


def union_with_stored(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Union incoming changes with stored rows, flagging the former with ``is_change``."""
    flagged_changes = changes.selectExpr("*", "true AS is_change")
    return flagged_changes.union(stored.selectExpr(*changes.columns, "false"))


class Changelog:
    """A keyed, last-write-wins table in which each batch writes only the rows it changed.

    Batch writes are atomic and idempotent per batch ID, so a failed merge leaves the table
    unchanged and a repeated merge is a no-op. Reads start from the latest compacted snapshot, so
    they do not slow down as the changelog grows.

    ``time_key`` names a key column that holds a timestamp. Files are sorted by it, which lets
    time-range scans skip most of their data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
        time_key: str | None = None,
    ):
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self.updates = BatchLog(spark, f"{path}/updates", schema)
        self.compacted = BatchLog(spark, f"{path}/compacted", schema)
        self.compact_every = compact_every
        self.time_key = time_key

    def needs(self, batch_id: int) -> bool:
        """Return whether the batch has yet to be merged. Batch IDs must be increasing."""
        if self.updates.has(batch_id):
            return False
        if batch_id < self.updates.last_batch():
            raise ValueError(f"batch {batch_id} is older than the last one merged")
        return True

    def publish(self, updated_rows: DataFrame, batch_id: int) -> None:
        """Append the new row for every key that the batch changed."""
        self.updates.append(self._in_time_order(updated_rows), batch_id)
        if batch_id - self.compacted.last_batch() >= self.compact_every:
            self.compact()

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``changes``, one row per key, with the stored rows for those keys.

        ``combine`` receives the changes, flagged ``is_change``, together with one or more stored
        versions of each key. It returns one row per key, which is published if the flag is set.
        It must return changes for new keys unmodified.
        """
        if not self.needs(batch_id):
            return
        prev_batch_id = self.updates.last_batch(batch_id - 1)
        if prev_batch_id < 0:
            self.publish(changes, batch_id)
            return

        def merge(incoming: DataFrame, stored: DataFrame) -> DataFrame:
            return combine(union_with_stored(incoming, stored)).filter("is_change")

        if self._is_small(prev_batch_id):
            self.publish(merge(changes, self.records(prev_batch_id)), batch_id)
        else:
            with cached(changes):
                self.publish(
                    self._merge_touched(changes, self.records(prev_batch_id), merge),
                    batch_id,
                )

    def records(self, through: int | None = None) -> DataFrame:
        """Return the latest snapshot and all subsequent updates, with their ``batch`` column."""
        return self._records_from(self.compacted.last_batch(through), through)

    def read(
        self,
        through: int | None = None,
        predicate: Column | None = None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state as of batch ``through``.

        ``predicate`` is pushed down to the scan. If it matches a row, it must also match all later
        rows for that key. ``wanted`` holds key columns and lets a large table prune other keys.
        """
        through = self.updates.last_batch(through)
        snapshot_id = self.compacted.last_batch(through)
        records = self._records_from(snapshot_id, through)
        if predicate is not None:
            records = records.filter(predicate)
        if wanted is not None and not self._is_small(through):
            records = narrow_to(records, wanted.distinct())
        is_single_batch = (
            snapshot_id == through or self.updates.last_batch(through - 1) < 0
        )
        return records.drop("batch") if is_single_batch else self._last_rows(records)

    def published(self, through: int | None = None) -> DataFrame:
        """Return the latest update per key, including expired keys not purged by ``free_space``."""
        if self.folder.exists("_TRIMMED"):
            return self.read(through)
        updates = self.updates.read_batches(through=through)
        if self.time_key and not self.updates.is_small(through=through):
            return get_latest_per_timed_key(updates, self.keys, self.time_key).drop(
                "batch"
            )
        return self._last_rows(updates)

    def compact(self, predicate: Column | None = None) -> None:
        """Write a snapshot with one row per key, permanently dropping rows that fail ``predicate``.

        A long-running job deletes its own older snapshots, except the few that may still be in use.
        """
        batch_id = self.updates.last_batch()
        if batch_id < 0:
            return
        if self.time_key and not self._is_small(batch_id):
            records = self.records(batch_id).filter(
                lit(True) if predicate is None else predicate
            )
            snapshot = get_latest_per_timed_key(records, self.keys, self.time_key)
        else:
            snapshot = self.read(batch_id, predicate)
        self.compacted.rewrite(self._in_time_order(snapshot), batch_id)
        self.compacted.discard_own_writes(keep=_RETAINED_SNAPSHOTS)

    def free_space(self) -> list[str]:
        """Purge the updates and snapshots superseded by the latest snapshot.

        Directories written by this instance are deleted, and those from other runs are returned.
        The snapshot's batch is kept as an empty update so that its batch ID is not reused.
        """
        snapshot_id = self.compacted.last_batch()
        if snapshot_id < 0:
            return []
        self.folder.create("_TRIMMED")
        self.updates.rewrite(self.updates.read_batch(snapshot_id).limit(0), snapshot_id)
        return self.updates.free_before(snapshot_id) + self.compacted.free_before(
            snapshot_id
        )

    def _in_time_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.time_key) if self.time_key else df

    def _records_from(self, snapshot_id: int, through: int | None) -> DataFrame:
        updates = self.updates.read_batches(snapshot_id, through)
        return (
            updates
            if snapshot_id < 0
            else updates.union(
                self.compacted.read_batches(snapshot_id - 1, snapshot_id)
            )
        )

    def _last_rows(self, records: DataFrame) -> DataFrame:
        return get_latest_per_key(records, self.keys, ["batch"]).drop("batch")

    def _is_small(self, through: int) -> bool:
        snapshot_id = self.compacted.last_batch(through)
        return self.compacted.is_small(
            snapshot_id - 1, snapshot_id
        ) and self.updates.is_small(snapshot_id, through)

    def _merge_touched(
        self,
        changes: DataFrame,
        stored: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge after pruning most unaffected keys, so a small batch does not shuffle a large table."""
        if not self.time_key:
            return merge(changes, narrow_to(stored, changes.select(*self.keys)))
        time_range = changes.agg(F.min(self.time_key), F.max(self.time_key)).first()
        stored = stored.filter(col(self.time_key).between(*time_range))
        max_stored_time = stored.agg(F.max(self.time_key)).first()[0]
        return merge_late_changes(
            changes, stored, self.keys, self.time_key, max_stored_time, merge
        )
