"""Tests for model training, generalization to unseen data and persistence."""

import json
import random

import numpy as np
import pytest

from quoteloom import schemas
from quoteloom.defaults import DAY_MS, HOUR_MS, WINDOW_MS
from quoteloom.models.anomalies import (
    fit_baselines,
    score_windows,
    compute_window_signals,
)
from quoteloom.models.clusters import ActivityClusters, build_activity_profiles
from quoteloom.models.forecast import (
    MAX_SHIFT,
    CountForecaster,
    DailyCountHistory,
    backtest,
    daily_counts,
    sum_squared_errors,
)
from quoteloom.plans import counts_sql, learning, learning_sql
from quoteloom.plans.inputs import read_quotes
from quoteloom.plans.inputs_sql import LOG_CTES
from tests.building import make_df, quotes
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    fetch_sql_rows,
)


def test_symbols_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    clusters_df = learning.symbol_activity_clusters(spark, data_dir, str(tmp_path))
    rows = collect_sorted_rows(clusters_df)
    quote_hours_sql = f"""
        WITH {LOG_CTES} SELECT symbol, list(hour(epoch_ms(record_ms)))
        FROM quotes GROUP BY 1 ORDER BY 1"""
    symbols, quote_hours = zip(*fetch_sql_rows(quote_hours_sql, data_dir))
    counts = np.array([np.bincount(hours, minlength=24) for hours in quote_hours])
    totals = counts.sum(axis=1)
    peak_hours = counts.argmax(axis=1)
    assert [row[:3] for row in rows] == list(zip(symbols, totals, peak_hours))

    profiles = counts / totals[:, None]
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(3)])
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).all()

    loaded_model = ActivityClusters.load(spark, str(tmp_path / "centres"))
    assigned_df = loaded_model.assign(
        build_activity_profiles(read_quotes(spark, data_dir))
    )
    assert_rows_equal(assigned_df.drop("profile"), rows)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    profiles_df = build_activity_profiles(
        quotes(spark, ("A", 0), ("B", 1), ("B", DAY_MS), ("C", HOUR_MS))
    )
    assigned_df = ActivityClusters.fit(profiles_df).assign(profiles_df)
    assert_rows_equal(
        assigned_df.select("symbol", "cluster_no"), [("A", 0), ("B", 0), ("C", 1)]
    )


def test_forecast_covers_every_hour_of_last_day(spark, data_dir):
    expected_sql = learning_sql.ACTUAL_AND_BASELINE_COUNTS
    forecast_df = learning.quote_count_forecast(spark, data_dir)
    assert_matches_sql(forecast_df.drop("predicted_count"), expected_sql, data_dir)
    assert (
        forecast_df.filter("predicted_count BETWEEN 0 AND 1e9").count()
        == forecast_df.count()
    )


@pytest.mark.parametrize(("max_shift", "error_share"), [(0.1, 0.9), (MAX_SHIFT, 0.95)])
def test_forecast_outperforms_baseline_on_held_out_day(
    spark, larger_sample_dir, tmp_path, max_shift, error_share
):
    forecast_df = learning.quote_count_forecast(
        spark, larger_sample_dir, str(tmp_path), max_shift
    )
    actual, baseline, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(forecast_df)]
    ).T
    report = json.loads(next(tmp_path.glob("test_error/*/part-*")).read_text())
    assert report["model_error"] == pytest.approx(((predicted - actual) ** 2).sum())
    assert report["baseline_error"] == pytest.approx(((baseline - actual) ** 2).sum())
    assert report["model_error"] < error_share * report["baseline_error"]
    assert len(CountForecaster.load(spark, str(tmp_path / "model")).weights) == 4


def test_forecast_error_stays_near_baseline_under_distribution_shift(spark):
    # Every training day has a one-off burst, which teaches the model to discount bursts.
    # The test day then repeats all of them.
    def make_day_rows(day: int, burst_hours: list[int]) -> list[tuple]:
        hours = [*range(24), *burst_hours * 30]
        return [("A", day * DAY_MS + hour * HOUR_MS) for hour in hours]

    quotes_df = quotes(
        spark,
        *make_day_rows(0, [3]),
        *make_day_rows(1, [9]),
        *make_day_rows(2, [15]),
        *make_day_rows(3, [3, 9, 15, 21]),
    )
    errors = sum_squared_errors(backtest(quotes_df)[1]).first()
    assert 1 < errors.model_error / errors.baseline_error <= 1.1


@pytest.mark.parametrize("training_days", [1, 3])
def test_held_out_day_does_not_leak_into_forecast(spark, training_days):
    rng = random.Random(training_days)
    history = [
        (rng.choice("AAB"), rng.randrange(training_days * DAY_MS)) for _ in range(200)
    ]
    low_volume, high_volume = (
        backtest(quotes(spark, *history, *[(symbol, 5 * DAY_MS)] * count))[1]
        for symbol, count in (("A", 1), ("NEW", 500))
    )
    low_volume, high_volume = (
        np.array([row[3:] for row in collect_sorted_rows(df)])
        for df in (low_volume, high_volume)
    )
    assert low_volume.shape == (48, 2)
    assert low_volume == pytest.approx(high_volume)
    assert low_volume[:, 0] != pytest.approx(low_volume[:, 1])


def test_targets_cover_every_day_of_long_history(spark):
    rows = [("A", day * DAY_MS) for day in range(40)] + [("B", HOUR_MS)] * 3
    history = DailyCountHistory(daily_counts(quotes(spark, *rows)))
    target_totals_df = history.held_out().selectExpr(
        "sum(weight)", "sum(weight * observed)"
    )
    assert_rows_equal(target_totals_df, [(2 * 40 * 24, 43)])
    assert history.least_daily_error() == pytest.approx((3 / 39) ** 2)


def test_single_day_weights_depend_on_quote_distribution(spark):
    rng = random.Random(6)
    datasets = (
        [("A", rng.randrange(span_ms)) for _ in range(300)]
        for span_ms in (DAY_MS, HOUR_MS)
    )
    uniform_model, peaked_model = (
        CountForecaster.fit_one_day(quotes(spark, *rows)) for rows in datasets
    )
    assert uniform_model.weights["adjacent_hours"] > 2 * abs(
        peaked_model.weights["adjacent_hours"]
    )


def test_every_window_gets_a_finite_anomaly_score(spark, data_dir):
    scores_df = learning.feed_anomaly_scores(spark, data_dir).filter(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    expected_sql = (
        f"SELECT symbol, start_time, quote_count FROM ({counts_sql.WINDOW_COUNTS})"
    )
    assert_matches_sql(
        scores_df.select("symbol", "start_time", "quote_count"), expected_sql, data_dir
    )


def test_anomalies_in_unseen_windows_score_highest_with_correct_cause(spark):
    rng = random.Random(11)
    baseline_params = {
        "busy": {"count": 20, "delay_ms": 200, "price": 50.0, "leverage": 2.0},
        "slow": {"count": 1, "delay_ms": 900_000, "price": 3.0, "leverage": None},
    }

    def make_window_rows(
        symbol: str,
        window_index: int,
        count: int,
        delay_ms: int,
        price: float,
        leverage,
    ) -> list:
        start_ms = window_index * WINDOW_MS
        stddev = price / 500
        return [
            (
                0,
                symbol,
                start_ms,
                rng.gauss(price, stddev),
                start_ms - rng.randint(1, 3) * delay_ms,
                leverage,
            )
            for _ in range(count + rng.randrange(2))
        ]

    def build_signals(window_indices: range, anomalies: dict):
        rows = [
            row
            for symbol, params in baseline_params.items()
            for window_index in window_indices
            for row in make_window_rows(
                symbol,
                window_index,
                **params | anomalies.get((symbol, window_index), {}),
            )
        ]
        return compute_window_signals(make_df(spark, rows, schemas.ENRICHED_QUOTES))

    anomalies = {
        ("slow", 250): {"count": 20},
        ("busy", 260): {"delay_ms": 900_000},
        ("busy", 270): {"price": 60.0},
        ("busy", 280): {"leverage": None},
    }
    scores_df = score_windows(
        build_signals(range(240, 360), anomalies),
        fit_baselines(build_signals(range(240), {})),
    )
    ranked = sorted(scores_df.collect(), key=lambda row: -row.anomaly_score)
    causes = {
        (row.symbol, row.start_time // WINDOW_MS): row.main_cause for row in ranked[:4]
    }
    assert causes == dict(zip(anomalies, ["rate", "delay", "movement", "coverage"]))
    assert ranked[3].anomaly_score > 3 > ranked[4].anomaly_score
