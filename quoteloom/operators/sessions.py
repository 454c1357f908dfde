"""Sessionize quotes into spans with ``first_ms``, ``last_ms`` and ``quote_count``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from quoteloom.defaults import MINUTE_MS
from quoteloom.functions.times import floor_to_window

SESSION_GAP_MS = 5 * MINUTE_MS
_GAPS_PER_BLOCK = 10_000


def _merge_spans_by_keys(
    spans: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
    max_previous_end = F.max("last_ms").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", coalesce(col("first_ms") - gap_ms > max_previous_end, lit(True))
        )
        .withColumn("_run", count_if("_opens").over(window_spec))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("quote_count").alias("quote_count"),
        )
        .drop("_run")
    )


def merge_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge each symbol's spans that overlap or are at most ``gap_ms`` apart, summing their counts.

    Spans are merged within time blocks first to limit skew. This leaves a symbol with at most one
    span per block and per idle period longer than the gap, so hot keys send few rows to one task.
    """
    blocks = spans.withColumn(
        "_block", floor_to_window("first_ms", _GAPS_PER_BLOCK * (gap_ms + 1))
    )
    return _merge_spans_by_keys(
        _merge_spans_by_keys(blocks, ["symbol", "_block"], gap_ms), ["symbol"], gap_ms
    )


def build_quote_spans(quotes: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Pre-aggregate quotes into one span per symbol and time bucket.

    Buckets are too short to contain a session boundary.
    """
    return (
        quotes.groupBy(
            "symbol", floor_to_window("record_ms", gap_ms + 1).alias("_cell")
        )
        .agg(
            F.min("record_ms").alias("first_ms"),
            F.max("record_ms").alias("last_ms"),
            count("*").alias("quote_count"),
        )
        .drop("_cell")
    )
