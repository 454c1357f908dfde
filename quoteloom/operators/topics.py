"""Encode and decode each topic's keyed records: ``topic``, ``record_key``, ``payload``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lpad, unhex

from quoteloom import records
from quoteloom.defaults import LEVERAGE_TOPIC, QUOTES_TOPIC, TOTALS_TOPIC, WINDOWS_TOPIC
from quoteloom.operators.compaction import get_latest_per_key
from quoteloom.operators.wire import decode_records, encode_payload
from quoteloom.settings import Settings


def _encode_log(
    log: DataFrame, topic: Column, schema: records.Record, schema_id: int
) -> DataFrame:
    payload = encode_payload(schema, schema_id).alias("payload")
    return log.select("seq", topic.alias("topic"), "record_key", "record_ms", payload)


def encode_quotes(
    quote_log: DataFrame, schema_id: int = records.STOCK_QUOTE_ID
) -> DataFrame:
    """Encode the quote log for the input topic, preserving offsets and publish times."""
    return _encode_log(quote_log, lit(QUOTES_TOPIC), records.STOCK_QUOTE, schema_id)


def encode_routed(
    routed_quotes: DataFrame, schema_id: int = records.PROCESSED_QUOTE_ID
) -> DataFrame:
    """Encode routed quotes as processed-quote records, preserving offsets and publish times."""
    keyed_df = routed_quotes.withColumn("record_key", col("symbol"))
    return _encode_log(keyed_df, col("topic"), records.PROCESSED_QUOTE, schema_id)


def encode_leverage(
    leverage_log: DataFrame, schema_id: int = records.LEVERAGE_PRICE_ID
) -> DataFrame:
    """Encode the leverage log. Deletes become tombstones; a null symbol defaults to the key."""
    filled_df = leverage_log.withColumn("symbol", coalesce("symbol", "record_key"))
    return _encode_log(
        filled_df, lit(LEVERAGE_TOPIC), records.LEVERAGE_PRICE, schema_id
    )


def decode_leverage(
    encoded_df: DataFrame, schema_id: int = records.LEVERAGE_PRICE_ID
) -> DataFrame:
    """Decode leverage records, adding ``status``, ``symbol`` and ``leverage``.

    A null payload is a valid tombstone. Malformed records also have a null leverage, so only
    ``status`` distinguishes them from tombstones.
    """
    decoded_df = decode_records(encoded_df, {schema_id: records.LEVERAGE_PRICE})
    return decoded_df.withColumn("status", expr("if(payload IS NULL, 'ok', status)"))


def encode_totals(totals: DataFrame) -> DataFrame:
    """Encode each total count as a raw 8-byte big-endian integer rather than Avro."""
    return totals.select(
        lit(TOTALS_TOPIC).alias("topic"),
        col("symbol").alias("record_key"),
        unhex(lpad(F.hex("quote_count"), 16, "0")).alias("payload"),
    )


def encode_windows(
    windows: DataFrame, schema_id: int = records.QUOTES_PER_WINDOW_ID
) -> DataFrame:
    """Encode window counts, keyed by symbol only, with the window bounds in the payload."""
    return windows.select(
        lit(WINDOWS_TOPIC).alias("topic"),
        col("symbol").alias("record_key"),
        encode_payload(records.QUOTES_PER_WINDOW, schema_id).alias("payload"),
    )


def union_outputs(
    routed_quotes: DataFrame, totals: DataFrame, windows: DataFrame
) -> DataFrame:
    """Union the five outputs, tagged by ``topic``, filling missing columns with nulls."""
    quote_cols = [
        c for c in routed_quotes.columns if c not in ("topic", "symbol", "record_ms")
    ]
    return (
        routed_quotes.select("topic", "symbol", *quote_cols)
        .unionByName(
            windows.withColumn("topic", lit(WINDOWS_TOPIC)), allowMissingColumns=True
        )
        .unionByName(
            totals.withColumn("topic", lit(TOTALS_TOPIC)), allowMissingColumns=True
        )
    )


def consume_outputs(
    messages: DataFrame, order: str, settings: Settings = Settings()
) -> DataFrame:
    """Decode the five output topics, keeping every quote and the latest update of each count.

    This matches what downstream consumers see. The ``order`` column determines the latest update.
    """
    topic = col("topic")
    routed_quotes = decode_records(
        messages.filter(~topic.isin(TOTALS_TOPIC, WINDOWS_TOPIC)),
        {settings.routed_schema_id: records.PROCESSED_QUOTE},
    ).select("topic", *records.PROCESSED_QUOTE.columns)
    totals = messages.filter(topic == TOTALS_TOPIC).selectExpr(
        order,
        "record_key AS symbol",
        "bigint(conv(hex(payload), 16, -10)) AS quote_count",
    )
    windows = decode_records(
        messages.filter(topic == WINDOWS_TOPIC),
        {settings.window_schema_id: records.QUOTES_PER_WINDOW},
    ).select(order, *records.QUOTES_PER_WINDOW.columns)
    return union_outputs(
        routed_quotes,
        get_latest_per_key(totals, ["symbol"], [order]).drop(order),
        get_latest_per_key(windows, ["symbol", "start_time"], [order]).drop(order),
    )


def compact_records(
    messages: DataFrame, order: str, settings: Settings = Settings()
) -> DataFrame:
    """Drop superseded total and window counts, passing other topics through. Payloads stay encoded.

    The ``order`` column determines the latest update. Adds ``start_time`` for window counts.
    """
    topic = col("topic")
    windows = decode_records(
        messages.filter(topic == WINDOWS_TOPIC),
        {settings.window_schema_id: records.QUOTES_PER_WINDOW},
    ).select(*messages.columns, "start_time")
    return (
        messages.filter(~topic.isin(TOTALS_TOPIC, WINDOWS_TOPIC))
        .union(
            get_latest_per_key(
                messages.filter(topic == TOTALS_TOPIC), ["record_key"], [order]
            )
        )
        .withColumn("start_time", lit(None).cast("long"))
        .union(get_latest_per_key(windows, ["record_key", "start_time"], [order]))
    )
