"""Forecast each symbol's hourly quote counts a day ahead.

The baseline is the symbol's mean count for that hour of the day. It is noisy for low-volume symbols
and sensitive to past bursts. The model learns how far to shrink it towards four lower-variance
estimates, using ridge regression on leave-one-day-out features. Spark aggregates the normal
equations, so only two 5 x 5 matrices are collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    zip_with,
)

from quoteloom.defaults import DAY_MS, HOUR_MS, MINUTE_MS
from quoteloom.functions.times import floor_to_window, window_index
from quoteloom.models.profiles import HOURS_PER_DAY, hourly_counts, hourly_array
from quoteloom.operators.joins import lookup_join
from quoteloom.runtime import truncate_lineage
from quoteloom.schemas import DOUBLE, build_schema
from quoteloom.sources.datasets import Snapshot

_ESTIMATE_EXPRS = {
    "adjacent_hours": "(earlier + later) / 2",
    "median_hour": "sort_array(array(earlier, baseline_count, later))[1]",
    "whole_market": "volume * market[hour] / market_volume",
    "damped_bursts": "coalesce(volume * try_divide(damped[hour], damped_volume), 0)",
}
_WEIGHTS_SCHEMA = build_schema(**dict.fromkeys(_ESTIMATE_EXPRS, DOUBLE))
_PRIOR_WEIGHT = 0.05
_RIDGE_PENALTY = 10.0
# A shift of this fraction of the baseline's error norm increases the squared error by at most 10%.
MAX_SHIFT = math.sqrt(1.1) - 1


def daily_counts(quotes: DataFrame) -> DataFrame:
    """Return the 24 hourly ``counts`` per symbol and ``day`` (start of day in milliseconds)."""
    return hourly_counts(
        quotes, "symbol", floor_to_window("record_ms", DAY_MS).alias("day")
    )


class DailyCountHistory:
    """Daily counts, pre-aggregated for computing leave-one-day-out features."""

    def __init__(self, daily: DataFrame):
        hourly_sums = hourly_array("sum(counts[{hour}])")
        self._daily = daily
        self._days = truncate_lineage(
            daily.groupBy("day").agg(hourly_sums.alias("counts"))
        )
        self.day_count, market_counts = self._days.agg(
            F.count("*"), hourly_sums
        ).first()
        self._market = lit([count or 0 for count in market_counts]).cast(
            "array<bigint>"
        )
        self._symbols = truncate_lineage(
            daily.groupBy("symbol").agg(
                hourly_sums.alias("sums"),
                hourly_array("sum(sqrt(counts[{hour}]))").alias("roots"),
                (self.day_count - F.count("*")).alias("silent_days"),
            )
        )

    def ahead(self) -> DataFrame:
        """Return features per symbol and hour for forecasting a day after the history."""
        return self._features(self._without_own_day(self._symbols), self.day_count)

    def held_out(self) -> DataFrame:
        """Return leave-one-day-out features for every symbol, hour and day of the history.

        A symbol's days without quotes have identical features, so they are collapsed into one row
        per hour, with the number of days as its ``weight``.
        """
        inactive_days = self._without_own_day(self._symbols).withColumn(
            "weight", col("silent_days")
        )
        market_counts = self._days.select(
            "day", *(col("counts")[hour] for hour in range(HOURS_PER_DAY))
        )
        market_counts = market_counts.toDF(
            "day", *(f"market_{hour}" for hour in range(HOURS_PER_DAY))
        )
        active_days = lookup_join(self._daily, market_counts, ["day"], "inner").join(
            self._symbols, "symbol"
        )
        active_days = active_days.withColumns(
            {"own_market": hourly_array("market_{hour}"), "weight": lit(1)}
        )
        return self._features(
            inactive_days.union(active_days.select(*inactive_days.columns)),
            self.day_count - 1,
        )

    def least_daily_error(self) -> float:
        """Return the baseline's minimum sum of squared errors (SSE) over the held-out days."""

        def build_sum_sql(term: str) -> str:
            return f"sum({' + '.join(term.format(hour=hour) for hour in range(HOURS_PER_DAY))}) AS error"

        # With n days, the hourly error is (n * count - sum) / (n - 1). Compute the SSE as if all
        # counts were zero, then correct it for the symbols that had quotes.
        scaled_count = f"{self.day_count}D * counts[{{hour}}]"
        zero_count_sse = (
            self._symbols.selectExpr(build_sum_sql("pow(sums[{hour}], 2)"))
            .first()
            .error
        )
        by_day = self._daily.join(self._symbols, "symbol").groupBy("day")
        corrections = by_day.agg(
            expr(
                build_sum_sql(f"{scaled_count} * ({scaled_count} - 2 * sums[{{hour}}])")
            )
        )
        min_sse = zero_count_sse + corrections.agg(F.min("error")).first()[0]
        return max(min_sse, 0.0) / (self.day_count - 1) ** 2

    @staticmethod
    def _without_own_day(symbols: DataFrame) -> DataFrame:
        zeros = array_repeat(lit(0).cast("long"), HOURS_PER_DAY)
        return symbols.withColumns(
            {"counts": zeros, "own_market": zeros, "weight": lit(1)}
        )

    def _features(self, symbol_days: DataFrame, num_training_days: int) -> DataFrame:
        """Return the baseline, each estimate's offset from it, and the count per row and hour."""
        return (
            symbol_days.withColumn(
                "market", zip_with(self._market, "own_market", lambda a, b: a - b)
            )
            .withColumns(
                {
                    "means": hourly_array(
                        f"(sums[{{hour}}] - counts[{{hour}}]) / {num_training_days}"
                    ),
                    "damped": hourly_array(
                        "pow(roots[{hour}] - sqrt(counts[{hour}]), 2)"
                    ),
                }
            )
            .selectExpr(
                "*",
                "aggregate(means, 0D, (total, one) -> total + one) AS volume",
                "aggregate(damped, 0D, (total, one) -> total + one) AS damped_volume",
                "aggregate(market, 0D, (total, one) -> total + one) AS market_volume",
            )
            .select("*", posexplode("means").alias("hour", "baseline_count"))
            .selectExpr(
                "*",
                f"means[pmod(hour - 1, {HOURS_PER_DAY})] AS earlier",
                f"means[pmod(hour + 1, {HOURS_PER_DAY})] AS later",
            )
            .selectExpr(
                *(
                    "symbol",
                    "hour",
                    "weight",
                    "counts[hour] AS observed",
                    "baseline_count",
                ),
                *(
                    f"{sql} - baseline_count AS {name}"
                    for name, sql in _ESTIMATE_EXPRS.items()
                ),
            )
        )


def _compute_gram_matrix(features: DataFrame) -> np.ndarray:
    """Compute the weighted Gram matrix of the features and the baseline residual."""
    terms = [*_ESTIMATE_EXPRS, "(observed - baseline_count)"]
    sums = (f"sum(weight * {left} * {right})" for left in terms for right in terms)
    return np.reshape(features.selectExpr(*sums).first(), (len(terms), -1))


@dataclass(frozen=True)
class CountForecaster:
    """A linear model whose weights shrink the baseline towards each lower-variance estimate."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls, history: DailyCountHistory, max_shift: float = MAX_SHIFT
    ) -> "CountForecaster":
        """Fit the weights on a history of at least two days.

        A few high-volume hours of one symbol can dominate the fit, so the shift from the baseline
        is capped at ``max_shift`` times the baseline's lowest daily error. This bounds the cost of
        overfitting on any day whose baseline error is at least that large.
        """
        feature_names = list(_ESTIMATE_EXPRS)
        holdout_gram = _compute_gram_matrix(history.held_out())
        forecast_gram = _compute_gram_matrix(history.ahead())
        weights = np.linalg.solve(
            holdout_gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(feature_names)),
            holdout_gram[:-1, -1] + _RIDGE_PENALTY * _PRIOR_WEIGHT,
        )
        # The full baseline averages one more day than the held-out ones, so it needs less shrinkage.
        weights *= (history.day_count - 1) / history.day_count
        squared_shift = weights @ forecast_gram[:-1, :-1] @ weights
        max_squared_shift = max_shift**2 * history.least_daily_error()
        if squared_shift > max_squared_shift:
            weights *= np.sqrt(max_squared_shift / squared_shift)
        return cls(dict(zip(feature_names, weights.tolist())))

    @classmethod
    def fit_one_day(
        cls, quotes: DataFrame, max_shift: float = MAX_SHIFT
    ) -> "CountForecaster":
        """Fit on a single day, using odd and even minutes as two folds in place of held-out days.

        ``max_shift`` is scaled down because a full day has twice the shift of one fold but only
        sqrt(2) times the noise.
        """
        fold_id = explode(array(lit(0), lit(1))).alias("day")
        parity = pmod(window_index("record_ms", MINUTE_MS), lit(2)).alias("parity")
        folds = (
            hourly_counts(quotes, "symbol", parity)
            .select("*", fold_id)
            .groupBy("symbol", "day")
        )
        folds = folds.agg(
            hourly_array("sum(if(parity = day, counts[{hour}], 0))").alias("counts")
        )
        return cls.fit(
            DailyCountHistory(truncate_lineage(folds)), max_shift / math.sqrt(2)
        )

    def predict(self, history: DailyCountHistory, day_start_ms: int) -> DataFrame:
        """Return the baseline and forecast per known symbol and hour of a day after the history."""
        shift = sum(col(name) * weight for name, weight in self.weights.items())
        predicted = greatest(col("baseline_count") + shift, lit(0.0))
        hour_start = (day_start_ms + col("hour").cast("long") * HOUR_MS).alias(
            "hour_start"
        )
        return history.ahead().select(
            "symbol", hour_start, "baseline_count", predicted.alias("predicted_count")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        values = [lit(weight).alias(name) for name, weight in self.weights.items()]
        weights_df = spark.range(1, numPartitions=1).select(*values)
        Snapshot(spark, path, _WEIGHTS_SCHEMA, file_format="json").replace(weights_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountForecaster":
        return cls(
            Snapshot(spark, path, _WEIGHTS_SCHEMA, file_format="json")
            .read()
            .first()
            .asDict()
        )


def backtest(
    quotes: DataFrame, max_shift: float = MAX_SHIFT
) -> tuple[CountForecaster, DataFrame]:
    """Train on all but the last UTC day; return the model and that day's forecasts and actuals."""
    daily = truncate_lineage(daily_counts(quotes))
    last_day = daily.agg(F.max("day")).first()[0] or 0
    history = DailyCountHistory(daily.filter(col("day") < last_day))
    if history.day_count > 1:
        model = CountForecaster.fit(history, max_shift)
    elif history.day_count == 1:
        model = CountForecaster.fit_one_day(
            quotes.filter(col("record_ms") < last_day), max_shift
        )
    else:
        model = CountForecaster(dict.fromkeys(_ESTIMATE_EXPRS, 0.0))
    actual = (
        daily.filter(col("day") == last_day)
        .select("symbol", "day", posexplode("counts").alias("hour", "actual_count"))
        .filter("actual_count > 0")
        .selectExpr("symbol", f"day + hour * {HOUR_MS} AS hour_start", "actual_count")
    )
    results = model.predict(history, last_day).join(
        actual, ["symbol", "hour_start"], "left"
    )
    return model, results.fillna(0, "actual_count").select(
        "symbol", "hour_start", "actual_count", "baseline_count", "predicted_count"
    )


def sum_squared_errors(results: DataFrame) -> DataFrame:
    """Return one row with the sum of squared test errors for the model and the baseline."""
    return results.selectExpr(
        "count(*) AS forecasts",
        "sum(pow(predicted_count - actual_count, 2)) AS model_error",
        "sum(pow(baseline_count - actual_count, 2)) AS baseline_error",
    )
