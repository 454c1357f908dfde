"""Plans that train and save models, then score historical data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quoteloom.models.anomalies import (
    fit_baselines,
    score_windows,
    get_baselines_snapshot,
    compute_window_signals,
)
from quoteloom.models.clusters import ActivityClusters, build_activity_profiles
from quoteloom.models.forecast import MAX_SHIFT, backtest, sum_squared_errors
from quoteloom.operators.leverage import with_leverage_asof
from quoteloom.plans.inputs import read_leverage_log, read_quotes
from quoteloom.runtime import truncate_lineage, new_workspace_path
from quoteloom.sources.datasets import Snapshot

logger = logging.getLogger(__name__)


def symbol_activity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 3
) -> DataFrame:
    """Cluster symbols by hourly activity and save the centroids for assigning new symbols."""
    profiles = truncate_lineage(build_activity_profiles(read_quotes(spark, data_dir)))
    model = ActivityClusters.fit(profiles, clusters)
    model.save(spark, f"{output_dir or new_workspace_path(spark, 'clusters')}/centres")
    return model.assign(profiles).drop("profile")


def quote_count_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_shift: float = MAX_SHIFT,
) -> DataFrame:
    """Forecast the last day's hourly counts from prior days; save the model and its test error."""
    output_dir = output_dir or new_workspace_path(spark, "forecast")
    model, results = backtest(read_quotes(spark, data_dir), max_shift)
    model.save(spark, f"{output_dir}/model")
    results = Snapshot(spark, f"{output_dir}/forecasts", results.schema).replace(
        results
    )
    errors = sum_squared_errors(results)
    report = Snapshot(
        spark, f"{output_dir}/test_error", errors.schema, file_format="json"
    )
    logger.info("forecast test error: %s", report.replace(errors).first().asDict())
    return results


def feed_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each window for anomalies in rate, delay, price movement and leverage coverage."""
    quotes = read_quotes(spark, data_dir)
    log = read_leverage_log(spark, data_dir)
    signals = truncate_lineage(compute_window_signals(with_leverage_asof(quotes, log)))
    baselines = get_baselines_snapshot(
        spark, f"{output_dir or new_workspace_path(spark, 'anomalies')}/norms"
    )
    return score_windows(signals, baselines.replace(fit_baselines(signals)))
