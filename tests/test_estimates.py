"""Tests for the approximate jobs' error bounds, checked against exact counts and sorted values."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, when

from quoteloom.operators.sketches import (
    active_symbols,
    estimate_delay_quantiles,
    find_heavy_hitters,
    build_hourly_symbol_sketches,
    estimate_price_bands,
)
from quoteloom.plans import activity, activity_sql, prices, prices_sql
from tests.comparing import assert_rows_equal, collect_sorted_rows, fetch_sql_rows


def _assert_quantiles(
    estimates, probabilities, sorted_values, tolerance: float
) -> None:
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (probability + tolerance) * len(sorted_values)
        assert upper_rank >= (probability - tolerance) * len(sorted_values)


def test_active_symbols_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(activity_sql.EXACT_ACTIVE_SYMBOLS, data_dir)
    approx_rows = collect_sorted_rows(activity.approx_active_symbols(spark, data_dir))
    for (*period, estimate), (*expected_period, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert period == expected_period
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            1, 0.05 * exact_count
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(activity_sql.SORTED_DELAYS, data_dir)
    approx_rows = collect_sorted_rows(activity.approx_delay_quantiles(spark, data_dir))
    for row, expected in zip(approx_rows, exact_rows, strict=True):
        assert row[:3] == expected[:3]
        _assert_quantiles(row[3:], (0.5, 0.95, 0.99), expected[3], 0.002)


def test_price_bands_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_rows = fetch_sql_rows(prices_sql.SORTED_PRICES, data_dir)
    approx_rows = collect_sorted_rows(prices.approx_price_bands(spark, data_dir))
    for row, expected in zip(approx_rows, exact_rows, strict=True):
        assert row[:2] == expected[:2]
        _assert_quantiles(row[2:], (0.05, 0.5, 0.95), expected[2], 0.01)


def test_heavy_hitters_match_symbols_above_share_threshold(spark, data_dir):
    exact_rows = fetch_sql_rows(activity_sql.EXACT_HEAVY_SYMBOLS, data_dir)
    assert_rows_equal(activity.approx_heavy_symbols(spark, data_dir), exact_rows)


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    num_rows = 400_000
    permuted_id = col("id") * 7919 % num_rows
    routed_df = spark.range(num_rows, numPartitions=7).select(
        lit("t").alias("topic"),
        when(col("id") < 2000, "early")
        .otherwise(col("id").cast("string"))
        .alias("symbol"),
        lit(0).cast("long").alias("record_ms"),
        (-permuted_id).alias("trade_time"),
        permuted_id.cast("double").alias("trade_value"),
    )
    assert_rows_equal(find_heavy_hitters(routed_df), [("early", 2000)])
    for row in active_symbols(build_hourly_symbol_sketches(routed_df)).collect():
        assert abs(row.symbol_estimate / (num_rows - 1999) - 1) < 0.05
    _assert_quantiles(
        estimate_delay_quantiles(routed_df).first()[3:],
        (0.5, 0.95, 0.99),
        range(num_rows),
        0.002,
    )
    single_symbol_df = routed_df.withColumn("symbol", lit("A"))
    _assert_quantiles(
        estimate_price_bands(single_symbol_df).first()[2:],
        (0.05, 0.5, 0.95),
        range(num_rows),
        0.01,
    )
