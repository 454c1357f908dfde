"""The stored table of quote sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode

from quoteloom.operators.compaction import get_latest_per_key
from quoteloom.operators.joins import narrow_to
from quoteloom.operators.sessions import SESSION_GAP_MS, merge_spans, build_quote_spans
from quoteloom.runtime import cached
from quoteloom.schemas import LONG, STRING, build_schema
from quoteloom.sources.buckets import BucketedLog, overlaps

_KEYS = ["symbol", "last_ms"]
_SESSION_SCHEMA = build_schema(
    symbol=STRING, first_ms=LONG, last_ms=LONG, quote_count=LONG
)


class SessionTable(BucketedLog):
    """Session windows per symbol, split on inactivity gaps longer than ``gap_ms``.

    Sessions are bucketed by their last quote, so even a long-running session is found in the latest
    bucket. A quote can extend a session or merge two sessions; superseded sessions are deleted by
    writing a tombstone with a null ``quote_count``.
    """

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = SESSION_GAP_MS):
        super().__init__(spark, path, _SESSION_SCHEMA, "last_ms")
        self.gap_ms = gap_ms

    def merge(self, quotes: DataFrame, batch_id: int) -> None:
        """Merge quotes into the sessions. Quotes may arrive in any order."""
        if not self.needs(batch_id):
            return
        spans = build_quote_spans(quotes, self.gap_ms)
        if self.last_batch() < 0:
            self.publish(merge_spans(spans, self.gap_ms), batch_id)
            return
        with cached(spans), cached(self._within_reach(spans)) as stored:
            old = stored.selectExpr(
                *_KEYS, "first_ms AS old_start", "quote_count AS old_count"
            )
            changed = (
                merge_spans(spans.unionByName(stored), self.gap_ms)
                .join(old, _KEYS, "full")
                .filter("NOT quote_count <=> old_count")
                .withColumn("first_ms", coalesce("first_ms", "old_start"))
            )
            self.publish(changed, batch_id)

    def _within_reach(self, quote_spans: DataFrame) -> DataFrame:
        """Return the stored sessions within ``gap_ms`` of the given spans, pruning older buckets.

        Spans from ``build_quote_spans`` never exceed the gap, so checking their endpoints suffices.
        """
        endpoints = quote_spans.select(
            explode(array("first_ms", "last_ms")).alias("record_ms")
        )
        spans = {
            bucket: (first - self.gap_ms, last + self.gap_ms)
            for bucket, (first, last) in self.spans(endpoints, "record_ms").items()
        }
        min_bucket = min(
            (first // self.bucket_ms for first, _ in spans.values()),
            default=float("inf"),
        )
        buckets = [bucket for bucket in self.buckets() if bucket >= min_bucket]
        is_within_gap = overlaps(col("first_ms"), col("last_ms"), spans)
        records = self._records_to_merge_with(buckets).filter(is_within_gap)
        if not self.is_small(buckets):
            records = narrow_to(records, quote_spans.select("symbol").distinct())
        return self._current(records).drop("batch")

    def _current(self, records: DataFrame) -> DataFrame:
        return get_latest_per_key(records, _KEYS, ["batch"]).filter(
            "quote_count IS NOT NULL"
        )
