"""Convert quote log records to quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from quoteloom.defaults import WINDOW_MS
from quoteloom.functions.prices import is_valid_price
from quoteloom.functions.times import floor_to_window


def to_quotes(quote_log: DataFrame) -> DataFrame:
    """Return records with a key and a price, using the key as the symbol. Duplicates are kept."""
    return quote_log.filter(
        "record_key IS NOT NULL AND trade_value IS NOT NULL"
    ).selectExpr(
        "seq", "record_key AS symbol", "record_ms", "trade_value", "trade_time"
    )


def to_priced_quotes(quote_log: DataFrame) -> DataFrame:
    """Return quotes with a finite, positive price."""
    return to_quotes(quote_log).filter(is_valid_price(col("trade_value")))


def find_invalid_records(quote_log: DataFrame) -> DataFrame:
    """Return records missing a key or price, with a ``reason`` of no_key or no_value."""
    reason = when(col("record_key").isNull(), "no_key").otherwise("no_value")
    return quote_log.filter("record_key IS NULL OR trade_value IS NULL").withColumn(
        "reason", reason
    )


def with_window(quotes: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Add the window's ``start_time`` based on publish time, since trade time is unverified."""
    return quotes.withColumn("start_time", floor_to_window("record_ms", width_ms))


def first_arrivals(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes that differ only in ``seq``, keeping the first to arrive."""
    return (
        quotes.groupBy(
            "symbol", "record_ms", col("trade_value").alias("_value"), "trade_time"
        )
        .agg(
            F.min("seq").alias("seq"), min_by("trade_value", "seq").alias("trade_value")
        )
        .select("seq", "symbol", "record_ms", "trade_value", "trade_time")
    )
