"""Schemas for all data the library reads and writes. Timestamps are epoch milliseconds, UTC.

A log row is an envelope (``seq``, the offset; ``record_key``; ``record_ms``, the publish time)
followed by the payload. Joins, routing and counts use the key, never the payload's ``symbol``.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ENVELOPE = build_schema(seq=LONG, record_key=STRING, record_ms=LONG)
QUOTE_LOG = build_schema(ENVELOPE, symbol=STRING, trade_value=DOUBLE, trade_time=LONG)
LEVERAGE_LOG = build_schema(ENVELOPE, symbol=STRING, leverage=DOUBLE)
ENCODED_LOG = build_schema(ENVELOPE, payload=BINARY)
POSTS = build_schema(post_id=LONG, received_ms=LONG, body=STRING)
LEVERAGE_LOOKUPS = build_schema(request_id=LONG, requested_ms=LONG, symbol=STRING)
COUNT_REQUESTS = build_schema(LEVERAGE_LOOKUPS, past_minutes=INT)
INTERVAL_REQUESTS = build_schema(
    request_id=LONG, symbol=STRING, start_ms=LONG, end_ms=LONG
)
ROUTE_RULES = build_schema(rule_no=LONG, symbol=STRING, topic=STRING)

INPUT_TABLES = {
    "quote_log": QUOTE_LOG,
    "leverage_log": LEVERAGE_LOG,
    "quote_wire": ENCODED_LOG,
    "leverage_wire": ENCODED_LOG,
    "quote_posts": POSTS,
    "leverage_posts": POSTS,
    "leverage_lookups": LEVERAGE_LOOKUPS,
    "count_requests": COUNT_REQUESTS,
    "interval_requests": INTERVAL_REQUESTS,
    "route_rules": ROUTE_RULES,
}

QUOTES = build_schema(
    seq=LONG, symbol=STRING, record_ms=LONG, trade_value=DOUBLE, trade_time=LONG
)
ENRICHED_QUOTES = build_schema(QUOTES, leverage=DOUBLE)
ROUTED_QUOTES = build_schema(ENRICHED_QUOTES, topic=STRING)
TOTALS = build_schema(symbol=STRING, quote_count=LONG)
WINDOW_COUNTS = build_schema(
    symbol=STRING, start_time=LONG, end_time=LONG, quote_count=LONG
)
MESSAGES = build_schema(topic=STRING, record_key=STRING, payload=BINARY)

REJECTED_POSTS = build_schema(POSTS, reason=STRING)
REJECTED_QUOTES = build_schema(QUOTE_LOG, reason=STRING)
REJECTED_RECORDS = build_schema(ENCODED_LOG, reason=STRING)
