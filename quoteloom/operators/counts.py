"""Quote counts per symbol: totals, windowed counts, changelogs and rollups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, row_number

from quoteloom.defaults import DAY_MS, GRACE_MS, HOUR_MS, MINUTE_MS, WINDOW_MS
from quoteloom.functions.times import floor_to_window
from quoteloom.operators.columns import aggregate
from quoteloom.operators.lateness import filter_on_time_quotes
from quoteloom.operators.ordered import SlicedOrder
from quoteloom.operators.quotes import with_window

ROLLUP_WIDTHS_MS = (5 * MINUTE_MS, HOUR_MS, DAY_MS)


def count_totals(quotes: DataFrame) -> DataFrame:
    """Count all quotes per symbol. Also supports streaming DataFrames."""
    return quotes.groupBy("symbol").agg(count("*").alias("quote_count"))


def count_windows(quotes: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Count quotes per symbol and publish-time window. Empty windows are omitted."""
    return (
        with_window(quotes, width_ms)
        .groupBy("symbol", "start_time")
        .agg(
            (col("start_time") + width_ms).alias("end_time"),
            count("*").alias("quote_count"),
        )
    )


def count_windows_with_first_seq(
    quotes: DataFrame, width_ms: int = WINDOW_MS
) -> DataFrame:
    """Return window counts with ``first_seq``, from which totals and stream time can be derived."""
    return aggregate(
        with_window(quotes, width_ms).groupBy("symbol", "start_time"),
        end_time=f"start_time + {width_ms}",
        quote_count="count(*)",
        first_seq="min(seq)",
    )


def with_running_totals(quotes: DataFrame) -> DataFrame:
    """Add ``quote_count``, the inclusive running count per symbol in arrival order."""
    return SlicedOrder.fit(quotes, ["symbol"], ["seq"]).running_sum(
        quotes, lit(1), "quote_count"
    )


def with_running_window_counts(
    quotes: DataFrame, width_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Return one row per on-time quote, with its window and the window's inclusive running count."""
    order = SlicedOrder.fit(
        with_window(quotes, width_ms), ["symbol", "start_time"], ["seq"]
    )
    running_counts = order.running_sum(
        filter_on_time_quotes(quotes, width_ms, grace_ms), lit(1), "quote_count"
    )
    end_time = (col("start_time") + width_ms).alias("end_time")
    return running_counts.select("seq", "symbol", "start_time", end_time, "quote_count")


def roll_up(
    windows: DataFrame, widths_ms: Sequence[int] = ROLLUP_WIDTHS_MS
) -> DataFrame:
    """Compute the total, active window count and peak per symbol, for periods of each width."""
    return (
        windows.withColumn(
            "width_ms", explode(lit(list(widths_ms)).cast("array<bigint>"))
        )
        .withColumn("start_time", floor_to_window("start_time", col("width_ms")))
        .groupBy("symbol", "width_ms", "start_time")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            count("*").alias("active_windows"),
            F.max("quote_count").alias("peak_count"),
        )
    )


def rank_top_symbols(windows: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most quoted symbols per window, with ``place`` and ``quote_share``.

    Spark applies the rank limit in each task before the shuffle, so a window with many symbols is
    never shuffled to a single task in full.
    """
    by_count = Window.partitionBy("start_time").orderBy(desc("quote_count"), "symbol")
    ranked = windows.withColumn("place", row_number().over(by_count))
    window_totals = windows.groupBy("start_time").agg(
        F.sum("quote_count").alias("_traffic")
    )
    return (
        ranked.filter(col("place") <= top_n)
        .join(window_totals, "start_time")
        .selectExpr(
            "start_time",
            "place",
            "symbol",
            "quote_count",
            "quote_count / _traffic AS quote_share",
        )
    )
