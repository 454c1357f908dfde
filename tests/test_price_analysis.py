"""Compare sigma clipping and co-movement with exact, brute-force reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations

import pytest

from quoteloom.defaults import HOUR_MS
from quoteloom.operators.clipping import sigma_clip_daily_prices
from quoteloom.operators.comovement import (
    find_comoving_groups,
    compute_hourly_closes,
    assign_blocks,
    compute_log_returns,
    find_candidate_block_pairs,
)
from quoteloom.operators.components import connected_components
from quoteloom.plans import prices
from quoteloom.plans.inputs_sql import LOG_CTES
from tests.building import make_df, quotes
from tests.comparing import assert_rows_equal, fetch_sql_rows


def _sigma_clip(values: list[float]) -> tuple:
    retained, iterations = values, 0
    while True:
        mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3.29 * stddev]
        if inliers == retained:
            return (
                len(values),
                iterations,
                len(retained),
                min(retained),
                max(retained),
                mean,
            )
        retained, iterations = inliers, iterations + 1


def test_clipping_matches_exact_arithmetic(spark, data_dir, tmp_path):
    daily_prices_sql = f"WITH {LOG_CTES} SELECT symbol, utc_day, list(trade_value) FROM priced GROUP BY ALL"
    daily_prices = fetch_sql_rows(daily_prices_sql, data_dir)
    expected = [
        (symbol, day, *_sigma_clip(values)) for symbol, day, values in daily_prices
    ]
    assert_rows_equal(
        prices.bad_tick_clipping(spark, data_dir, str(tmp_path)), expected
    )
    removed_df = spark.read.parquet(str(tmp_path / "removed_quotes"))
    assert removed_df.count() == sum(row[2] - row[4] for row in expected) > 0


@pytest.mark.parametrize("max_prices", [1000, 3])
def test_single_task_and_distributed_clipping_match_reference(spark, max_prices):
    baseline_prices = [100 + step / 8 for step in range(9)] * 5
    prices_by_symbol = {
        "layered": [*baseline_prices, 1e300, 1e4, 0.5, 0.5],
        "clean": baseline_prices,
        "huge": [1.7e308, 1.6e308, 1.5e308, 1.4e308],
        "flat": [0.1] * 30,
        "flat but one": [0.1] * 30 + [1.0],
    }
    quotes_df = quotes(
        spark,
        *(
            (symbol, 0, value)
            for symbol in prices_by_symbol
            for value in prices_by_symbol[symbol]
        ),
    )
    expected = [
        (symbol, *_sigma_clip(values)) for symbol, values in prices_by_symbol.items()
    ]
    assert_rows_equal(
        sigma_clip_daily_prices(quotes_df, max_prices=max_prices).drop("utc_day"),
        expected,
    )


@pytest.mark.parametrize("max_prices", [1000, 1])
def test_price_exactly_at_threshold_is_retained_at_any_magnitude(spark, max_prices):
    # With nine equal prices, the tenth is always exactly three standard deviations from the mean.
    pairs = [
        (3.0, 33.0),
        (0.1, 0.7),
        (1e300, 1e-300),
        (5e-324, 1e-323),
        (1.0, 1.0 + 2**-52),
    ]
    rows = [
        (str(pair), 0, price) for pair in pairs for price in [pair[0]] * 9 + [pair[1]]
    ]
    daily_stats_df = sigma_clip_daily_prices(
        quotes(spark, *rows), deviations=3.0, max_prices=max_prices
    )
    assert_rows_equal(
        daily_stats_df.select("round_count", "kept_count"), [(0, 10)] * len(pairs)
    )


def test_clipping_iterates_until_convergence(spark):
    values = [1.0] * 20 + [10.0**power for power in range(1, 250)]
    expected = _sigma_clip(values)
    assert expected[1] > 200
    daily_stats_df = sigma_clip_daily_prices(
        quotes(spark, *(("A", 0, value) for value in values))
    )
    assert_rows_equal(daily_stats_df.drop("symbol", "utc_day"), [expected])


def _find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def _find_comoving_groups(ticks: list[tuple]) -> list[tuple]:
    """Find co-moving symbol groups from (symbol, record_ms, price) ticks sorted by time."""
    closes = defaultdict(dict)
    for symbol, record_ms, price in ticks:
        closes[symbol][record_ms // HOUR_MS] = price
    returns = {
        symbol: {
            hour: math.log(close_by_hour[hour] / close_by_hour[hour - 1])
            for hour in close_by_hour
            if hour - 1 in close_by_hour
        }
        for symbol, close_by_hour in closes.items()
    }

    def is_correlated(pair: tuple[str, str]) -> bool:
        common_hours = returns[pair[0]].keys() & returns[pair[1]].keys()
        x, y = ([returns[symbol][hour] for hour in common_hours] for symbol in pair)
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        return (
            len(common_hours) >= 20
            and has_variance
            and statistics.correlation(x, y) >= 0.9
        )

    groups = _find_connected_components(
        closes, filter(is_correlated, combinations(closes, 2))
    )
    return [(symbol, min(group), len(group)) for symbol, group in groups.items()]


def test_comoving_groups_match_all_pairs_reference(spark, larger_sample_dir):
    ticks_sql = f"WITH {LOG_CTES} SELECT symbol, record_ms, trade_value FROM priced ORDER BY record_ms, seq"
    expected = _find_comoving_groups(fetch_sql_rows(ticks_sql, larger_sample_dir))
    assert max(size for *_, size in expected) > 1
    assert_rows_equal(prices.comoving_symbol_groups(spark, larger_sample_dir), expected)


@pytest.mark.parametrize("block_size", [1000, 6])
def test_comoving_groups_are_transitive_across_blocks(spark, block_size):
    rng = random.Random(5)
    factors = [(rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for _ in range(60)]
    ticks = []
    for step in [*range(14), *range(20, 28)]:
        symbol, price = f"{rng.choice('aZÖ𝒜Ａ')}{step}", 50.0
        for hour, (factor_a, factor_b) in enumerate(factors):
            price *= math.exp(
                factor_a * math.cos(step / 6) + factor_b * math.sin(step / 6)
            )
            if rng.random() < 0.9:
                ticks.append((symbol, hour * HOUR_MS, price))
    for symbol, outlier_hour in (("doubling", 0), ("doubling too", 40)):
        hours = range(30) if outlier_hour == 0 else range(5, 41)
        ticks += [
            (symbol, hour * HOUR_MS, 2.0**hour * (1 + (hour == outlier_hour)))
            for hour in hours
        ]
    expected = _find_comoving_groups(ticks)
    assert sorted({size for *_, size in expected}) == [1, 8, 14]
    assert_rows_equal(
        find_comoving_groups(quotes(spark, *ticks), block_size=block_size), expected
    )


@pytest.mark.parametrize("strays", [[], [("early0", 0, 1.0), ("early0", HOUR_MS, 2.0)]])
def test_only_blocks_with_overlapping_hours_are_compared(spark, strays):
    ticks = [
        (f"{period}{symbol_index}", (start_hour + hour) * HOUR_MS, 1.0 + hour % 3)
        for period, start_hour in (("early", 470_000), ("late", 480_000))
        for symbol_index in range(4)
        for hour in range(30)
    ]
    returns_df = compute_log_returns(
        compute_hourly_closes(quotes(spark, *ticks, *strays)), 20
    )
    block_pairs_df = find_candidate_block_pairs(
        assign_blocks(returns_df, block_size=2), 20
    )
    assert_rows_equal(block_pairs_df, [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3), (3, 3)])


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (900, 900),
    ]
    components = _find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "one long, other long")), expected
    )
