"""Serialize query results as JSON replies for the service's clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from quoteloom.functions.times import format_instant


def _to_json_object(**fields: str) -> Column:
    aliased_cols = (col(column).alias(field) for field, column in fields.items())
    return to_json(struct(*aliased_cols), {"ignoreNullFields": "false"})


def with_leverage_reply(results: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Add ``reply``: ``{"symbol": ..., "leverage": ...}``. The number round-trips exactly."""
    return results.withColumn(
        "reply", _to_json_object(symbol=symbol_col, leverage="leverage")
    )


def format_count_replies(results: DataFrame) -> DataFrame:
    """Format range counts with ISO bounds and a JSON ``reply`` of symbol, count, start and end."""
    bounds = {
        "start_iso": format_instant("start_time"),
        "end_iso": format_instant("end_time"),
    }
    reply = _to_json_object(
        symbol="symbol", count="quote_count", start="start_iso", end="end_iso"
    )
    return (
        results.withColumns(bounds)
        .drop("start_time", "end_time")
        .withColumn("reply", reply)
    )
