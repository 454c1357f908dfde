"""Fit per-symbol baselines and score each window for anomalies.

Each window has four signals. A baseline is a signal's median and spread over the symbol's windows;
both are quantile-based, so they are robust to historical outliers. Baselines of symbols with few
windows are shrunk towards the global baseline, and unseen symbols fall back to it entirely.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    log1p,
    median,
    nullif,
    percentile_approx,
    signum,
    sqrt,
    when,
)

from quoteloom.defaults import HOUR_MS, SECOND_MS, WINDOW_MS
from quoteloom.functions.prices import is_valid_price
from quoteloom.functions.times import floor_to_window
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.quotes import with_window
from quoteloom.schemas import DOUBLE, STRING, build_schema
from quoteloom.sources.datasets import Snapshot


@dataclass(frozen=True)
class Signal:
    """An anomaly signal. ``min_spread`` prevents false positives on near-constant signals."""

    name: str
    min_spread: float
    low_is_unusual: bool = False


SIGNALS = (
    Signal("rate", min_spread=0.35, low_is_unusual=True),
    Signal("delay", min_spread=1.0, low_is_unusual=True),
    Signal("movement", min_spread=0.01),
    Signal("coverage", min_spread=0.25),
)
_BASELINES_SCHEMA = build_schema(
    symbol=STRING,
    **{
        f"{signal.name}_{stat}": DOUBLE
        for signal in SIGNALS
        for stat in ("centre", "spread")
    },
)

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563
_PERCENTILE_ACCURACY = 200
_PRIOR_WINDOWS = 10


def compute_window_signals(enriched: DataFrame, width_ms: int = WINDOW_MS) -> DataFrame:
    """Compute the four signals per symbol and window; a signal is null if it cannot be measured.

    ``rate`` is the log of the quote count. ``delay`` is the mean trade-to-publication latency on a
    symmetric log scale (linear near zero). ``movement`` is the maximum absolute deviation of a log
    price from the symbol's median in that hour. ``coverage`` is the fraction of quotes with null
    leverage.
    """
    price = col("trade_value")
    log_price = when(is_valid_price(price), log(price))
    delay_s = (col("record_ms").cast("double") - col("trade_time")) / SECOND_MS
    hourly_median = median("typical").over(
        Window.partitionBy("symbol", floor_to_window("start_time", HOUR_MS))
    )
    return (
        with_window(enriched, width_ms)
        .groupBy("symbol", "start_time")
        .agg(
            count("*").alias("quote_count"),
            log(count("*")).alias("rate"),
            avg(signum(delay_s) * log1p(F.abs(delay_s))).alias("delay"),
            avg(col("leverage").isNull().cast("int")).alias("coverage"),
            avg(log_price).alias("typical"),
            F.min(log_price).alias("low"),
            F.max(log_price).alias("high"),
        )
        .withColumn("usual", hourly_median)
        .withColumn("movement", expr("greatest(high - usual, usual - low)"))
        .select(
            "symbol", "start_time", "quote_count", *(signal.name for signal in SIGNALS)
        )
    )


def _signal_exprs() -> list[Column]:
    agg_exprs = []
    for signal in SIGNALS:
        deciles = percentile_approx(signal.name, [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY)
        spread = greatest(
            (deciles[2] - deciles[0]) / _DECILE_RANGE, lit(signal.min_spread)
        )
        agg_exprs += [
            count(signal.name).alias(f"{signal.name}_windows"),
            coalesce(deciles[1], lit(0.0)).alias(f"{signal.name}_centre"),
            spread.alias(f"{signal.name}_spread"),
        ]
    return agg_exprs


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Return each signal's centre and spread per symbol, plus a global row with a null symbol."""
    global_stats = signals.agg(*_signal_exprs()).first()

    def shrink_to_global(name: str) -> Column:
        window_count = col(f"{name.rpartition('_')[0]}_windows")
        return (col(name) * window_count + global_stats[name] * _PRIOR_WINDOWS) / (
            window_count + _PRIOR_WINDOWS
        )

    stat_columns = _BASELINES_SCHEMA.names[1:]
    global_baseline = signals.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string"), *(lit(global_stats[name]) for name in stat_columns)
    )
    return (
        signals.groupBy("symbol")
        .agg(*_signal_exprs())
        .select(
            "symbol", *(shrink_to_global(name).alias(name) for name in stat_columns)
        )
        .union(global_baseline)
    )


def get_baselines_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Return the snapshot that stores fitted baselines for scoring later windows."""
    return Snapshot(spark, path, _BASELINES_SCHEMA)


def score_windows(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each window's robust z-scores, their L2 norm, and the highest-scoring signal."""
    global_baseline = baselines.filter("symbol IS NULL").first()
    scores = {}
    for signal in SIGNALS:
        centre, spread = (
            coalesce(name, lit(global_baseline[name]))
            for name in (f"{signal.name}_centre", f"{signal.name}_spread")
        )
        z_score = (col(signal.name) - centre) / spread
        deviation = F.abs(z_score) if signal.low_is_unusual else z_score
        scores[f"{signal.name}_score"] = greatest(deviation, lit(0.0))
    max_score = nullif(greatest(*scores), lit(0.0))
    causes = (
        when(col(f"{signal.name}_score") == max_score, signal.name)
        for signal in SIGNALS
    )
    return (
        lookup_join(signals, baselines, ["symbol"])
        .withColumns(scores)
        .select(
            "symbol",
            "start_time",
            "quote_count",
            *scores,
            sqrt(sum(col(name) ** 2 for name in scores)).alias("anomaly_score"),
            coalesce(*causes).alias("main_cause"),
        )
    )
