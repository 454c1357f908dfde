"""Validate posted JSON and convert it to log records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from quoteloom import schemas
from quoteloom.functions.json_bodies import (
    is_single_object,
    is_string_field,
    parse_object,
)
from quoteloom.functions.prices import parse_price
from quoteloom.functions.times import parse_instant
from quoteloom.operators.columns import with_column_no_pushdown


@dataclass(frozen=True)
class Feed:
    """Schema and field mapping for a post type. The first non-null ``amount_fields`` is used."""

    name: str
    log_schema: StructType
    amount_column: str
    amount_fields: tuple[str, ...]
    time_field: str | None = None


# The JSON field names match those sent by producers.
QUOTE_FEED = Feed(
    "quote", schemas.QUOTE_LOG, "trade_value", ("tradeValue",), "isoDateTime"
)
LEVERAGE_FEED = Feed(
    "leverage", schemas.LEVERAGE_LOG, "leverage", ("leverage", "leveragePrice")
)
FEEDS = (QUOTE_FEED, LEVERAGE_FEED)


def validate_posts(posts: DataFrame, feed: Feed) -> DataFrame:
    """Parse each post into typed columns and add a rejection ``reason`` (null if valid).

    The reason is the first failed check: malformed, no_symbol, no_value, bad_value or bad_time.
    Only rejected posts keep their body. Supports streaming DataFrames.
    """
    fields = ["symbol", *feed.amount_fields, *filter(None, [feed.time_field])]
    body, parsed = col("body"), col("parsed")
    post = parsed["post"]
    raw_amount = coalesce(*(post[field] for field in feed.amount_fields))
    raw_time = post[feed.time_field] if feed.time_field else lit(None).cast("string")
    reason = (
        when(~is_single_object(body, parsed), "malformed")
        .when(~is_string_field(body, "symbol", post["symbol"]), "no_symbol")
        .when(raw_amount.isNull(), "no_value")
        .when(col(feed.amount_column).isNull(), "bad_value")
        .when(raw_time.isNotNull() & col("trade_time").isNull(), "bad_time")
    )
    typed_cols = {
        "symbol": post["symbol"],
        feed.amount_column: parse_price(raw_amount),
        "trade_time": parse_instant(raw_time),
    }
    parsed_posts = with_column_no_pushdown(
        posts, "parsed", parse_object(body, fields)
    ).withColumns(typed_cols)
    rejected_body = when(col("reason").isNotNull(), body).alias("body")
    return with_column_no_pushdown(parsed_posts, "reason", reason).select(
        "post_id", "received_ms", rejected_body, *typed_cols, "reason"
    )


def validate_and_deduplicate_posts(posts: DataFrame, feed: Feed) -> DataFrame:
    """Validate posts and deduplicate by ID. Accepted bodies are dropped before the shuffle."""
    return validate_posts(posts, feed).dropDuplicates(["post_id"])


def to_accepted_records(validated_posts: DataFrame, feed: Feed) -> DataFrame:
    """Convert accepted posts to log records keyed by symbol.

    The receipt time becomes the publish time, and the post ID becomes ``seq``.
    """
    envelope = {
        "seq": col("post_id"),
        "record_key": col("symbol"),
        "record_ms": col("received_ms"),
    }
    accepted = validated_posts.filter("reason IS NULL").withColumns(envelope)
    return accepted.select(*feed.log_schema.names)


def rejected_posts(validated_posts: DataFrame) -> DataFrame:
    """Return rejected posts with their body and rejection reason."""
    return validated_posts.filter("reason IS NOT NULL").select(
        *schemas.REJECTED_POSTS.names
    )
