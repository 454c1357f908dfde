"""Data quality and reconciliation reports for the feeds, enrichment and windowed counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode

from quoteloom.defaults import GRACE_MS, WINDOW_MS
from quoteloom.functions.prices import is_finite
from quoteloom.functions.symbols import normalize_symbol
from quoteloom.functions.times import floor_to_window, utc_day
from quoteloom.operators.columns import aggregate
from quoteloom.operators.counts import count_totals
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.lateness import mark_late
from quoteloom.operators.leverage import get_current_leverage, with_leverage_change_asof
from quoteloom.operators.routing import route
from quoteloom.runtime import truncate_lineage

_IS_DELETED_SQL = "change IS NOT NULL AND change.leverage IS NULL"


def audit_log_quality(log: DataFrame, feed: str, amount_column: str) -> DataFrame:
    """Count records with null or mismatched keys and null or invalid amounts per UTC day."""
    amount = col(amount_column)
    return log.groupBy(
        lit(feed).alias("feed"), utc_day("record_ms").alias("utc_day")
    ).agg(
        count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count_if(col("record_key").isNull()).alias("no_key"),
        count_if(amount.isNull()).alias("no_amount"),
        count_if(col("record_key") != col("symbol")).alias("key_mismatch"),
        count_if(~is_finite(amount)).alias("not_finite"),
        count_if(is_finite(amount) & (amount <= 0)).alias("not_positive"),
    )


def reconcile_routes(
    quotes: DataFrame, width_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS
) -> DataFrame:
    """Break down routed quotes into windowed and late counts per output topic and UTC day."""
    flagged_quotes = mark_late(
        quotes.select("seq", "symbol", "record_ms"), width_ms, grace_ms
    )
    per_symbol = aggregate(
        flagged_quotes.groupBy("symbol", utc_day("record_ms").alias("utc_day")),
        routed="count(*)",
        late="count_if(late)",
        short="count(DISTINCT if(late, start_time, NULL))",
    )
    return aggregate(
        route(per_symbol).groupBy("topic", "utc_day"),
        routed_quotes="sum(routed)",
        symbol_count="count(*)",
        windowed_quotes="sum(routed - late)",
        late_quotes="sum(late)",
        short_windows="sum(short)",
    )


def find_symbol_variants(quotes: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Find symbols that differ from another quoted symbol only in padding or ASCII case."""
    totals = truncate_lineage(
        count_totals(quotes).withColumn("plain_symbol", normalize_symbol(col("symbol")))
    )
    variant_groups = aggregate(
        totals.groupBy("plain_symbol"),
        spellings="count(*)",
        main_symbol="min_by(symbol, struct(-quote_count, symbol))",
    ).filter("spellings > 1")
    return (
        lookup_join(totals, variant_groups, ["plain_symbol"], "inner")
        .join(get_current_leverage(leverage_log), "symbol", "left")
        .selectExpr(
            "symbol",
            "plain_symbol",
            "quote_count",
            "main_symbol",
            "leverage IS NOT NULL AS has_leverage",
        )
    )


def measure_replay_drift(quotes: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Compare, per symbol, the leverage a cold replay would use with its value at publish time."""
    counts_by_leverage = (
        with_leverage_change_asof(quotes, leverage_log)
        .groupBy("symbol", col("change.leverage").alias("live"))
        .agg(count("*").alias("quotes"))
    )
    replay_leverage = get_current_leverage(leverage_log).selectExpr(
        "symbol", "leverage AS replay"
    )
    return aggregate(
        lookup_join(
            truncate_lineage(counts_by_leverage), replay_leverage, ["symbol"]
        ).groupBy("symbol"),
        same_quotes="sum(if(live <=> replay, quotes, 0))",
        changed_quotes="sum(if(live != replay, quotes, 0))",
        gained_quotes="sum(if(live IS NULL AND replay IS NOT NULL, quotes, 0))",
        lost_quotes="sum(if(live IS NOT NULL AND replay IS NULL, quotes, 0))",
    )


def _with_known_flag(summary: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Add ``known``: true if the row's symbol appears in the leverage log, otherwise null."""
    known_symbols = leverage_log.selectExpr("record_key AS symbol").distinct()
    return summary.join(known_symbols.withColumn("known", lit(True)), "symbol", "left")


def coverage(quotes: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Report leverage coverage, misses by reason, and maximum staleness per symbol and UTC day."""
    daily_coverage = aggregate(
        with_leverage_change_asof(quotes, leverage_log).groupBy(
            "symbol", utc_day("record_ms").alias("utc_day")
        ),
        covered_quotes="count(change.leverage)",
        deleted_quotes=f"count_if({_IS_DELETED_SQL})",
        unmatched="count_if(change IS NULL)",
        max_age_ms="max(record_ms - change.record_ms) FILTER (WHERE change.leverage IS NOT NULL)",
    )
    return _with_known_flag(daily_coverage, leverage_log).selectExpr(
        "symbol",
        "utc_day",
        "covered_quotes",
        "deleted_quotes",
        "if(known, unmatched, 0) AS early_quotes",
        "if(known, 0, unmatched) AS unknown_quotes",
        "max_age_ms",
    )


def summarize_lookup_misses(lookups: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Count lookup misses as of request time by reason, for each symbol with at least one miss."""
    resolved_lookups = with_leverage_change_asof(
        lookups.distinct(), leverage_log, "requested_ms", "request_id"
    )
    miss_counts = aggregate(
        resolved_lookups.groupBy("symbol"),
        request_count="count(*)",
        deleted_misses=f"count_if({_IS_DELETED_SQL})",
        unmatched="count_if(change IS NULL)",
        last_miss_ms="max(requested_ms) FILTER (WHERE change.leverage IS NULL)",
    ).filter("last_miss_ms IS NOT NULL")
    return _with_known_flag(miss_counts, leverage_log).selectExpr(
        "symbol",
        "request_count",
        "deleted_misses",
        "if(known, unmatched, 0) AS early_misses",
        "if(known, 0, unmatched) AS unknown_misses",
        "last_miss_ms",
    )


def compare_trade_time_windows(
    quotes: DataFrame, width_ms: int = WINDOW_MS
) -> DataFrame:
    """Return the windows whose counts differ between publish-time and trade-time windowing."""
    window_starts = array(
        floor_to_window("record_ms", width_ms), floor_to_window("trade_time", width_ms)
    )
    window_assignments = quotes.select(
        "symbol", posexplode(window_starts).alias("clock", "start_time")
    )
    return aggregate(
        window_assignments.filter("start_time IS NOT NULL").groupBy(
            "symbol", "start_time"
        ),
        publish_count="count_if(clock = 0)",
        trade_count="count_if(clock = 1)",
    ).filter("publish_count != trade_count")
