"""An unbounded log, partitioned by time so that a batch reads only the buckets it affects.

Each write creates one directory under ``data``, partitioned by time bucket. ``index`` lists the
writes with rows in each bucket, and a write becomes visible once it is listed under ``commits``.
Buckets that accumulate many writes are compacted, so a batch reads a bounded number of directories
per affected bucket regardless of the log's age. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quoteloom.defaults import HOUR_MS
from quoteloom.functions.times import window_index
from quoteloom.schemas import LONG, build_schema
from quoteloom.sources.datasets import DELTA_ENCODING, Dataset

BUCKET_MS = 6 * HOUR_MS
MAX_WRITES_PER_BUCKET = 16
_MAX_PUSHED_SPANS = 32
# A write contains either one batch's changes or full bucket snapshots as of that batch. The names
# are chosen so that a batch's changes sort before its snapshots.
_CHANGES, _WHOLE = "changes", "whole"

Spans = dict[int, tuple[int, int]]


def overlaps(start_col: Column, end_col: Column, spans: Spans) -> Column:
    """Build a pushdown filter for time ranges that overlap a span. It may match extra rows."""
    ranges = sorted(spans.values())
    if len(ranges) > _MAX_PUSHED_SPANS:
        ranges[:-_MAX_PUSHED_SPANS] = [
            (ranges[0][0], ranges[-_MAX_PUSHED_SPANS - 1][1])
        ]
    predicates = ((end_col >= start) & (start_col <= end) for start, end in ranges)
    return reduce(lambda acc, predicate: acc | predicate, predicates, lit(False))


class BucketedLog(Dataset):
    """A log of batches, bucketed by the ``time`` column. Each batch ID is applied only once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        bucket_ms: int = BUCKET_MS,
    ):
        super().__init__(spark, path, schema)
        self.time = time
        self.bucket_ms = bucket_ms

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return int(max(self.folder.names("commits"), default="-1").partition("_")[0])

    def needs(self, batch_id: int) -> bool:
        """Return whether the batch has yet to be committed. New batch IDs must be increasing."""
        committed_ids = {
            int(name.partition("_")[0]) for name in self.folder.names("commits")
        }
        if batch_id not in committed_ids and batch_id < max(committed_ids, default=-1):
            raise ValueError(f"batch {batch_id} is older than the last one merged")
        return batch_id not in committed_ids

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. Callers must check ``needs`` first."""
        self._commit(
            df.withColumn("batch", lit(batch_id).cast(LONG)), batch_id, _CHANGES
        )

    def spans(self, df: DataFrame, time: str) -> Spans:
        """Return the minimum and maximum ``time`` for each bucket present in ``df``."""
        bounds_df = df.groupBy(window_index(time, self.bucket_ms)).agg(
            F.min(time), F.max(time)
        )
        return {
            bucket: (min_time, max_time)
            for bucket, min_time, max_time in bounds_df.collect()
        }

    def buckets(self) -> list[int]:
        return sorted(map(int, self.folder.names("index")))

    def records(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the stored rows of ``buckets`` (default: all), including the ``batch`` column."""
        return self._read_parts(self._live_folders(buckets))

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._current(self.records()).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch. Only reliable for the latest, as compaction may remove older batches."""
        prefix = f"{batch_id:012d}_{_CHANGES}"
        names = [
            name for name in self.folder.names("commits") if name.startswith(prefix)
        ]
        paths = [
            _bucket_path(name, bucket)
            for name in names
            for bucket in self._buckets_in(name)
        ]
        return self._read_parts(paths).drop("batch")

    def is_small(self, buckets: Iterable[int] | None = None) -> bool:
        """Return whether the files in ``buckets`` fit within the broadcast threshold."""
        return self._are_small(self._live_folders(buckets))

    def compact(self, buckets: Iterable[int] | None = None) -> None:
        """Compact ``buckets`` (default: all), keeping only their current rows."""
        buckets = self.buckets() if buckets is None else buckets
        if fragmented := [
            bucket for bucket in buckets if len(self._live_writes(bucket)) > 1
        ]:
            self._commit(
                self._compacted(fragmented), self.last_batch(), _WHOLE, fragmented
            )

    def free_space(self, buckets: Iterable[int] | None = None) -> list[str]:
        """Delete superseded directories written by this instance; return those from other runs."""
        skipped_paths = []
        for bucket in self.buckets() if buckets is None else buckets:
            for name in {*self.folder.names(f"index/{bucket}")} - {
                *self._live_writes(bucket)
            }:
                if self._remove_own(_bucket_path(name, bucket)):
                    self.folder.remove(f"index/{bucket}/{name}")
                elif self.folder.exists(_bucket_path(name, bucket)):
                    skipped_paths.append(
                        f"{self.folder.path}/{_bucket_path(name, bucket)}"
                    )
        return sorted(skipped_paths)

    def _current(self, df: DataFrame) -> DataFrame:
        """Return the current records in ``df``, which must contain complete buckets."""
        return df

    def _compacted(self, buckets: list[int]) -> DataFrame:
        """Return the rows to retain when compacting ``buckets``."""
        return self._current(self.records(buckets))

    def _records_to_merge_with(self, buckets: Iterable[int]) -> DataFrame:
        """Compact any of ``buckets`` that have reached the write limit, then read all of them.

        Superseded files are retained until the next compaction for readers still using them.
        """
        full_buckets = [
            b for b in buckets if len(self._live_writes(b)) >= MAX_WRITES_PER_BUCKET
        ]
        self.free_space(full_buckets)
        self.compact(full_buckets)
        return self.records(buckets)

    def _newest_within(self, spans: Spans) -> int | None:
        """Return the latest stored time in ``spans``, scanning older buckets only if needed."""
        time_col = col(self.time)
        live_buckets = sorted(bucket for bucket in spans if self._live_writes(bucket))
        for buckets in filter(None, (live_buckets[-1:], live_buckets[:-1])):
            df = self.records(buckets).filter(overlaps(time_col, time_col, spans))
            if (max_time := df.agg(F.max(time_col)).first()[0]) is not None:
                return max_time
        return None

    def _commit(
        self, df: DataFrame, batch_id: int, kind: str, buckets: Iterable[int] = ()
    ):
        """Write, index and commit ``df``. The given ``buckets`` are indexed even if empty."""
        name = f"{batch_id:012d}_{kind}_{uuid.uuid4().hex[:8]}"
        bucket_col = window_index(self.time, self.bucket_ms)
        bucketed_df = df.select(*self.schema.names, "batch", bucket_col.alias("bucket"))
        writer = bucketed_df.sortWithinPartitions(
            "bucket", self.time
        ).write.partitionBy("bucket")
        try:
            writer.options(**DELTA_ENCODING).parquet(f"{self.folder.path}/data/{name}")
            for bucket in {*buckets, *self._buckets_in(name)}:
                self.folder.create(_bucket_path(name, bucket))
                self.folder.create(f"index/{bucket}/{name}")
                self._own_writes.append(_bucket_path(name, bucket))
        except Exception:
            self.folder.remove(f"data/{name}")
            raise
        self.folder.create(f"commits/{name}")

    def _buckets_in(self, name: str) -> list[int]:
        entries = self.folder.names(f"data/{name}")
        return [
            int(e.removeprefix("bucket=")) for e in entries if e.startswith("bucket=")
        ]

    def _live_writes(self, bucket: int) -> list[str]:
        live_writes = []
        for name in reversed(self.folder.names(f"index/{bucket}")):
            if self.folder.exists(f"commits/{name}"):
                live_writes.append(name)
                if _WHOLE in name:
                    break
        return live_writes

    def _live_folders(self, buckets: Iterable[int] | None) -> list[str]:
        buckets = self.buckets() if buckets is None else buckets
        return [
            _bucket_path(name, bucket)
            for bucket in buckets
            for name in self._live_writes(bucket)
        ]

    def _read_parts(self, paths: list[str]) -> DataFrame:
        schema = build_schema(self.schema, batch=LONG)
        if not paths:
            return self._read([], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{p}" for p in paths)
        )


def _bucket_path(name: str, bucket: int) -> str:
    return f"data/{name}/bucket={bucket}"
