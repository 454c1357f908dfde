"""Logs that deduplicate rows across batches, no matter how late a duplicate arrives."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from quoteloom.operators.joins import merge_late_changes
from quoteloom.runtime import cached
from quoteloom.sources.buckets import BUCKET_MS, BucketedLog, overlaps


class DeduplicatedLog(BucketedLog):
    """A bucketed log that deduplicates rows on ``time`` and ``keys``.

    Duplicates share a timestamp, so deduplication reads only the buckets of the incoming rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        keys: Sequence[str],
        bucket_ms: int = BUCKET_MS,
    ):
        super().__init__(spark, path, schema, time, bucket_ms)
        self.identity = [time, *keys]

    def append(
        self, df: DataFrame, batch_id: int | None = None, cache: bool = True
    ) -> None:
        """Append the rows not yet stored as batch ``batch_id``, by default the next batch.

        ``df`` must already be distinct. Keys are compared with null-safe equality. Disable
        ``cache`` if ``df`` is cheap to recompute.
        """
        last_batch_id = self.last_batch()
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if last_batch_id < 0:
            self.publish(df, batch_id)
        elif self.needs(batch_id):
            with cached(df) if cache else nullcontext():
                self.publish(self._unseen(df), batch_id)

    def _unseen(self, df: DataFrame) -> DataFrame:
        spans = self.spans(df, self.time)
        time_col = col(self.time)
        stored = self._records_to_merge_with(spans).filter(
            overlaps(time_col, time_col, spans)
        )
        if self.is_small(spans):
            return self._without(df, stored)
        latest = self._newest_within(spans)
        return merge_late_changes(
            df, stored, self.identity, self.time, latest, self._without
        )

    def _without(self, df: DataFrame, stored: DataFrame) -> DataFrame:
        join_condition = " AND ".join(
            f"given.{name} <=> seen.{name}" for name in self.identity
        )
        return df.alias("given").join(
            stored.alias("seen"), expr(join_condition), "left_anti"
        )
