"""Simulate per-partition load when the quote topic is partitioned by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from quoteloom.defaults import RETENTION_MS
from quoteloom.functions.hashes import murmur2
from quoteloom.operators.columns import aggregate
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.lateness import mark_late
from quoteloom.operators.ordered import SlicedOrder
from quoteloom.operators.quotes import with_window
from quoteloom.runtime import truncate_lineage

CANDIDATE_PARTITION_COUNTS = (1, 3, 12, 48)
_PARTITION_KEYS = ["partition_count", "partition_no"]


def compute_partition_loads(
    quotes: DataFrame, partition_counts: Sequence[int] = CANDIDATE_PARTITION_COUNTS
) -> DataFrame:
    """Compute per-partition quote, symbol, peak window and late counts for each partition count.

    Each partition has its own stream time, which is never ahead of the topic's. Only quotes that
    are late at the topic level therefore need a row-level check; the rest are pre-aggregated.
    """
    partition_count = explode(lit(sorted(set(partition_counts)))).alias(
        "partition_count"
    )
    symbol_totals = aggregate(quotes.groupBy("symbol"), quotes="count(*)")
    symbols = truncate_lineage(symbol_totals.withColumn("hash", murmur2(col("symbol"))))

    def with_partitions(df: DataFrame) -> DataFrame:
        hashed = lookup_join(df, symbols.select("symbol", "hash"), ["symbol"], "inner")
        return _assign_partitions(hashed, partition_count)

    agg_exprs = {"quotes": "sum(quotes)", "seq": "min(seq)"}
    windows = (
        with_window(quotes).withColumn("quotes", lit(1)).groupBy("symbol", "start_time")
    )
    windows = with_partitions(
        truncate_lineage(aggregate(windows, **agg_exprs))
    ).groupBy(*_PARTITION_KEYS, "start_time")
    windows = truncate_lineage(aggregate(windows, **agg_exprs))
    late_candidates = mark_late(quotes.select("seq", "symbol", "record_ms")).filter(
        "late"
    )
    timeline = windows.unionByName(
        with_partitions(truncate_lineage(late_candidates)), allowMissingColumns=True
    )
    late_quotes = (
        SlicedOrder.fit(timeline, _PARTITION_KEYS, ["seq"])
        .earlier_max(timeline, col("start_time"), "newest_window")
        .filter(f"late AND start_time <= newest_window - {RETENTION_MS}")
    )
    metrics = (
        quotes.sparkSession.range(1, numPartitions=1)
        .select(partition_count)
        .selectExpr("*", "explode(sequence(0, partition_count - 1)) AS partition_no")
        .unionByName(
            _assign_partitions(symbols, partition_count), allowMissingColumns=True
        )
        .unionByName(
            windows.selectExpr(*_PARTITION_KEYS, "quotes AS peak"),
            allowMissingColumns=True,
        )
        .unionByName(
            late_quotes.select(*_PARTITION_KEYS, "late"), allowMissingColumns=True
        )
    )
    return aggregate(
        metrics.groupBy(*_PARTITION_KEYS),
        quote_count="zeroifnull(sum(quotes))",
        symbol_count="count(symbol)",
        peak_count="zeroifnull(max(peak))",
        late_quotes="count(late)",
    )


def _assign_partitions(hashed: DataFrame, partition_count: Column) -> DataFrame:
    return hashed.select("*", partition_count).selectExpr(
        "*", "hash % partition_count AS partition_no"
    )
