"""Approximate aggregations using bounded-size sketches, built per task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    try_subtract,
    when,
    xxhash64,
)

from quoteloom.defaults import DAY_MS, HOUR_MS
from quoteloom.functions.times import floor_to_window
from quoteloom.runtime import truncate_lineage

# 2**15 HyperLogLog registers: at most 16 KiB, with a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# A KLL sketch of this size has a rank error of about 0.04%.
_KLL_SIZE = 8192
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

_LONG_MAX = 2**63 - 1


def build_hourly_symbol_sketches(routed_quotes: DataFrame) -> DataFrame:
    """Compute the exact ``quote_count`` and an HLL sketch of ``symbols`` per topic and hour."""
    # Hash the symbols first because the sketch ignores empty strings.
    return routed_quotes.groupBy(
        "topic", floor_to_window("record_ms", HOUR_MS).alias("hour_start")
    ).agg(
        count("*").alias("quote_count"),
        hll_sketch_agg(xxhash64("symbol"), _HLL_LOG_REGISTERS).alias("symbols"),
    )


def active_symbols(
    sketches: DataFrame, widths_ms: Sequence[int] = (HOUR_MS, DAY_MS)
) -> DataFrame:
    """Estimate distinct symbols per topic and window by merging hourly sketches.

    This avoids rescanning the quotes. Each window width must be a whole number of hours.
    """
    return (
        sketches.withColumn(
            "width_ms", explode(lit(list(widths_ms)).cast("array<bigint>"))
        )
        .groupBy(
            "topic",
            "width_ms",
            floor_to_window("hour_start", col("width_ms")).alias("start_time"),
        )
        .agg(
            F.sum("quote_count").alias("quote_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbol_estimate"),
        )
    )


def find_heavy_hitters(quotes: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the symbols that account for at least ``min_share`` of the quotes.

    A frequent-items pass finds at most ``2 / min_share`` candidates with no false negatives,
    regardless of row order. A second pass counts only those candidates, so the counts are exact.
    Memory usage depends only on ``min_share``.
    """
    candidates = quotes.stat.freqItems(["symbol"], min_share / 2).first()[0]
    candidate_symbol = when(col("symbol").isin(candidates), col("symbol"))
    counts = truncate_lineage(
        quotes.groupBy(candidate_symbol.alias("symbol")).agg(
            count("*").alias("count_estimate")
        )
    )
    total = counts.agg(F.sum("count_estimate")).first()[0] or 1
    return counts.filter(
        col("symbol").isNotNull() & (col("count_estimate") / total >= min_share)
    )


def estimate_delay_quantiles(routed_quotes: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 trade-to-publish delay per topic and hour.

    A bigint KLL sketch returns observed delay values, even for extreme trade times.
    Delays that overflow a long are clamped to its range.
    """
    clamped_delay = when(col("trade_time") < 0, _LONG_MAX).otherwise(-_LONG_MAX - 1)
    delay = coalesce(try_subtract("record_ms", "trade_time"), clamped_delay)
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        routed_quotes.filter("trade_time IS NOT NULL")
        .groupBy("topic", floor_to_window("record_ms", HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("delay_count"),
            kll_sketch_agg_bigint(delay, _KLL_SIZE).alias("delays"),
        )
        .withColumns(
            {
                name: kll_sketch_get_quantile_bigint("delays", lit(quantile))
                for name, quantile in quantiles.items()
            }
        )
        .drop("delays")
    )


def estimate_price_bands(quotes: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol."""
    percentiles = percentile_approx(
        "trade_value", [0.05, 0.5, 0.95], _PERCENTILE_ACCURACY
    )
    return (
        quotes.groupBy("symbol")
        .agg(count("*").alias("quote_count"), percentiles.alias("band"))
        .selectExpr(
            "symbol",
            "quote_count",
            "band[0] AS p05_value",
            "band[1] AS p50_value",
            "band[2] AS p95_value",
        )
    )
