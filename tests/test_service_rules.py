"""Test the service's business rules on cases small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col

from quoteloom import schemas
from quoteloom.defaults import APPL_TOPIC, DAY_MS, DEFAULT_TOPIC, GOOGL_TOPIC, MINUTE_MS
from quoteloom.functions.times import format_instant
from quoteloom.operators.compaction import get_latest_per_key
from quoteloom.operators.counts import count_totals, count_windows
from quoteloom.operators.intervals import count_look_backs, count_ranges
from quoteloom.operators.lateness import find_late_quotes, mark_late
from quoteloom.operators.leverage import (
    get_current_leverage,
    with_current_leverage,
    with_leverage_asof,
)
from quoteloom.operators.quotes import to_quotes, find_invalid_records
from quoteloom.operators.routing import route, route_by_rules
from quoteloom.operators.series import find_outages, with_smoothed_count
from tests.building import make_df, make_log_record, quotes
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def morning(spark):
    return quotes(
        spark,
        ("APPL", 0),
        ("APPL", 29_999),
        ("APPL", 30_000),
        ("GOOGL", 32_000),
        ("appl", 33_000),
        ("GOOGL", 60_000),
        ("AAPL", 61_000),
    )


@pytest.fixture
def leverage_log(spark):
    changes = [
        make_log_record(1, "APPL", 1_000, 10.5),
        make_log_record(2, "APPL", 30_000, 20.5),
        make_log_record(3, "GOOGL", 31_000, 30.5),
        make_log_record(4, "GOOGL", 50_000, None),
    ]
    return make_df(spark, changes, schemas.LEVERAGE_LOG)


def _collect_in_arrival_order(df, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df.select("seq", column))]


def test_record_key_is_used_as_symbol_and_incomplete_records_are_rejected(spark):
    rows = [(1, "K", 5, "other", 2.0), (2, None, 5, "A", 2.0), (3, "K", 5)]
    log_df = make_df(spark, rows, schemas.QUOTE_LOG)
    assert_rows_equal(to_quotes(log_df), [(1, "K", 5, 2.0, None)])
    assert _collect_in_arrival_order(find_invalid_records(log_df), "reason") == [
        "no_key",
        "no_value",
    ]


def test_asof_enrichment_uses_leverage_at_quote_time(morning, leverage_log):
    enriched_df = with_leverage_asof(morning, leverage_log)
    assert _collect_in_arrival_order(enriched_df, "leverage") == [
        None,
        10.5,
        20.5,
        30.5,
        None,
        None,
        None,
    ]


def test_replay_enrichment_uses_latest_leverage(morning, leverage_log):
    enriched_df = with_current_leverage(morning, get_current_leverage(leverage_log))
    assert _collect_in_arrival_order(enriched_df, "leverage") == [20.5] * 3 + [None] * 4


def test_compaction_keeps_tombstones_and_is_idempotent(leverage_log):
    compacted_df = get_latest_per_key(leverage_log, ["record_key"])
    assert _collect_in_arrival_order(compacted_df, "leverage") == [20.5, None]
    assert_rows_equal(
        get_latest_per_key(compacted_df, ["record_key"]),
        collect_sorted_rows(compacted_df),
    )
    assert_rows_equal(
        get_current_leverage(compacted_df),
        collect_sorted_rows(get_current_leverage(leverage_log)),
    )


def test_routes_ignore_case_but_counts_do_not(morning):
    topics = [APPL_TOPIC] * 3 + [GOOGL_TOPIC, APPL_TOPIC, GOOGL_TOPIC, DEFAULT_TOPIC]
    assert _collect_in_arrival_order(route(morning), "topic") == topics
    assert_rows_equal(
        count_totals(morning), [("APPL", 3), ("GOOGL", 2), ("appl", 1), ("AAPL", 1)]
    )


def test_static_routes_and_rule_tables_case_fold_per_character(spark):
    routes = [
        ("straße", "a"),
        ("ΟΔΟΣ", "b"),
        ("ik", "c"),
        ("É.%", "d"),
        ("𐐀", "e"),
        ("IK", "f"),
    ]
    expected = {
        "STRAßE": "a",
        "STRAẞE": "a",
        "ſtraße": "a",
        "STRASSE": "rest",
        "οδος": "b",
        "οδοσ": "b",
        "İK": "c",
        "ıK": "c",
        "ik\n": "rest",
        " ik": "rest",
        "é.%": "d",
        "éx%": "rest",
        "é.%": "rest",
        "𐐨": "e",
    }
    quotes_df = quotes(spark, *((symbol, 0) for symbol in expected))
    rules_df = make_df(
        spark,
        [(priority, *rule) for priority, rule in enumerate(routes)],
        schemas.ROUTE_RULES,
    )
    for routed_df in (
        route(quotes_df, routes, "rest"),
        route_by_rules(quotes_df, rules_df, "rest"),
    ):
        assert (
            dict(collect_sorted_rows(routed_df.select("symbol", "topic"))) == expected
        )


def test_range_query_counts_full_windows_starting_in_range(spark, morning):
    ranges = [(0, 30_000), (1, 30_000), (0, 0), (1, 29_999), (30_000, 0), (None, 5)]
    requests = [
        (request_id, "APPL", *bounds) for request_id, bounds in enumerate(ranges)
    ]
    requests_df = make_df(spark, requests, schemas.INTERVAL_REQUESTS)
    result_df = count_ranges(count_windows(morning), requests_df)
    assert_rows_equal(
        result_df.select("request_id", "quote_count"), [(0, 3), (1, 1), (2, 2)]
    )


def test_lookback_excludes_future_quotes_and_expired_windows(spark, morning):
    lookbacks = [
        (29_998, 1),
        (29_999, 0),
        (30_000, 0),
        (DAY_MS - 1, 2**31 - 1),
        (DAY_MS, 2**31 - 1),
    ]
    requests = [
        (request_id, request_ms, "APPL", minutes)
        for request_id, (request_ms, minutes) in enumerate(lookbacks)
    ]
    result_df = count_look_backs(
        count_windows(morning),
        morning,
        make_df(spark, requests, schemas.COUNT_REQUESTS),
    )
    assert_rows_equal(
        result_df.select("request_id", "quote_count"), [(0, 1), (2, 1), (3, 3), (4, 1)]
    )


@pytest.mark.parametrize(
    ("width_ms", "grace_ms"), [(30_000, DAY_MS - 30_000), (1_000, 0), (7, 10)]
)
def test_window_closes_when_any_symbol_reaches_end_of_grace_period(
    spark, width_ms, grace_ms
):
    close_ms = width_ms + grace_ms
    quotes_df = quotes(
        spark,
        ("A", 0),
        ("B", close_ms - 1),
        ("A", 1),
        ("B", close_ms),
        ("A", 2),
        ("A", width_ms),
    )
    late_flags = _collect_in_arrival_order(
        mark_late(quotes_df, width_ms, grace_ms), "late"
    )
    assert late_flags == [False, False, False, False, True, False]
    late_df = find_late_quotes(quotes_df, width_ms, grace_ms)
    assert_rows_equal(
        late_df.select("seq", "start_time", "stream_time"), [(5, 0, close_ms)]
    )


def test_format_instant_uses_utc_and_omits_zero_millis(spark):
    expected = {
        1_710_037_800_000: "2024-03-10T02:30:00Z",
        1_709_631_000_250: "2024-03-05T09:30:00.250Z",
        -1: "1969-12-31T23:59:59.999Z",
        None: None,
    }
    timestamps_df = make_df(spark, [(millis,) for millis in expected], "millis long")
    assert (
        dict(
            collect_sorted_rows(
                timestamps_df.withColumn("text", format_instant("millis"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("weight", [0.001, 0.1, 0.999999])
def test_smoothing_matches_ewma_recurrence_across_long_gaps(spark, weight):
    counts = {-3: 10**15, 0: 4, 1: 1, 50_000: 2}
    counts |= {step: step % 7 + 1 for step in range(300, 9000, 13)}
    ewma, expected = 0.0, []
    for step in range(min(counts), max(counts) + 1):
        ewma = weight * counts.get(step, 0) + (1 - weight) * ewma
        if step in counts:
            expected.append(("A", step * 30_000, counts[step], ewma))
    windows_df = make_df(
        spark, expected, "symbol string, start_time long, quote_count long"
    )
    assert_rows_equal(with_smoothed_count(windows_df, weight), expected)


def test_outage_requires_sustained_volume_drop_before_last_quote(spark):
    active_minutes = [
        minute for minute in range(100) if not (60 <= minute < 64 or 80 <= minute < 86)
    ]
    quotes_df = quotes(
        spark, *[("A", minute * MINUTE_MS) for minute in active_minutes * 10 + [82]]
    )
    bounds = col("start_time") / MINUTE_MS, col("end_time") / MINUTE_MS
    outages_df = find_outages(quotes_df).select(*bounds, "quote_count")
    assert_rows_equal(outages_df, [(80, 86, 1)])


@pytest.mark.parametrize("first_silent", [50, 55, 60])
def test_outages_are_not_split_at_hour_boundaries(spark, first_silent):
    hours = 100
    quotes_df = (
        spark.range(10 * 60 * hours)
        .filter(f"pmod(id div 10 - {first_silent}, 60) >= 10")
        .selectExpr(f"id * {MINUTE_MS // 10} AS record_ms")
    )
    outage_starts = [
        (60 * hour + first_silent) * MINUTE_MS for hour in range(hours - 1)
    ]
    assert_rows_equal(
        find_outages(quotes_df),
        [(start, start + 10 * MINUTE_MS, 0) for start in outage_starts],
    )
