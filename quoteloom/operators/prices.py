"""OHLC bars and price jump detection. Both expect quotes with valid prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from quoteloom.defaults import DAY_MS, WINDOW_MS
from quoteloom.functions.times import utc_day
from quoteloom.operators.leverage import with_leverage_asof
from quoteloom.operators.ordered import SlicedOrder
from quoteloom.operators.quotes import with_window
from quoteloom.operators.routing import route
from quoteloom.runtime import truncate_lineage

OHLC_EXPRS = (
    "opening.trade_value AS open_value",
    "high_value",
    "low_value",
    "closing.trade_value AS close_value",
)


def build_price_bars(quotes: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Aggregate quotes into one OHLC bar per symbol and window.

    ``opening`` and ``closing`` are the first and last quote by publish time and offset. They retain
    both fields so that bars from different batches can be merged.
    """
    tick = struct("record_ms", "seq", "trade_value")
    return (
        with_window(quotes, width_ms)
        .groupBy("start_time", "symbol")
        .agg(
            F.min(tick).alias("opening"),
            F.max("trade_value").alias("high_value"),
            F.min("trade_value").alias("low_value"),
            F.max(tick).alias("closing"),
            count("*").alias("quote_count"),
        )
    )


def daily_summary(quotes: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Return the topic, quote count, OHLC prices and closing leverage per symbol and UTC day.

    Only each day's closing quote goes through the as-of join.
    """
    daily_bars = build_price_bars(quotes, DAY_MS).selectExpr(
        "symbol", "quote_count", *OHLC_EXPRS, "closing.record_ms", "closing.seq"
    )
    return route(with_leverage_asof(truncate_lineage(daily_bars), leverage_log)).select(
        "symbol",
        utc_day("record_ms").alias("utc_day"),
        "topic",
        "quote_count",
        "open_value",
        "high_value",
        "low_value",
        "close_value",
        col("leverage").alias("close_leverage"),
    )


def find_price_jumps(
    quotes: DataFrame, low_ratio: float = 0.9, high_ratio: float = 1.1
) -> DataFrame:
    """Return quotes whose ratio to the symbol's previous price (by offset) is out of bounds."""
    prices = quotes.select("seq", "symbol", "trade_value")
    arrival_order = SlicedOrder.fit(prices, ["symbol"], ["seq"])
    ratio = col("trade_value") / col("previous_value")
    return (
        arrival_order.earlier_max(prices, struct("seq", "trade_value"), "previous")
        .selectExpr(*prices.columns, "previous.trade_value AS previous_value")
        .filter((ratio < low_ratio) | (ratio > high_ratio))
    )
