"""Remove erroneous prices per symbol and day using iterative sigma clipping.

Each pass removes the prices that are too many standard deviations from the mean of the remaining
prices, and passes repeat until one removes nothing. The remaining prices are a contiguous range.

A day's distinct prices are hash-partitioned into parts of bounded size, and each part computes the
moments of a range from prefix sums. The sums are exact fractions, so the result depends on neither
the number of parts nor the summation order. A single-part day needs no shuffle between passes.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, StructType

from quoteloom.functions.times import utc_day
from quoteloom.operators.joins import lookup_join
from quoteloom.runtime import truncate_lineage, register_module_by_value
from quoteloom.schemas import DATE, DOUBLE, INT, LONG, STRING, build_schema

register_module_by_value(__name__)

MAX_PRICES_PER_PART = 250_000
_DAY_KEYS = ["symbol", "utc_day"]
_CLIPPED_SCHEMA = build_schema(
    symbol=STRING,
    utc_day=DATE,
    quote_count=LONG,
    round_count=INT,
    kept_count=LONG,
    low_value=DOUBLE,
    high_value=DOUBLE,
    mean_value=DOUBLE,
)
_PASS_RESULT_SCHEMA = build_schema(_CLIPPED_SCHEMA, settled=BooleanType())
_MOMENTS_SCHEMA = build_schema(_CLIPPED_SCHEMA, moments=ArrayType(STRING))
# State before the first pass, which only computes moments and removes no prices.
_INITIAL_CLIP_STATE = {"round_count": -1, "low_value": 0.0, "high_value": float("inf")}


def sigma_clip_daily_prices(
    quotes: DataFrame, deviations: float = 3.29, max_prices: int = MAX_PRICES_PER_PART
) -> DataFrame:
    """Return sigma-clipped price statistics per symbol and UTC day. Input prices must be valid.

    ``round_count`` is the number of passes that removed at least one price. ``max_prices`` controls
    the part size and does not affect the result.
    """
    if deviations <= 1:
        raise ValueError(
            "deviations must be above 1, or a pass could remove every price"
        )
    limit = Fraction(str(deviations))
    price_counts = truncate_lineage(
        _with_utc_day(quotes)
        .groupBy(*_DAY_KEYS, "trade_value")
        .agg(count("*").alias("weight"))
    )
    part_counts = price_counts.groupBy(*_DAY_KEYS).agg(
        ceil(count("*") / max_prices).alias("parts")
    )
    multipart_days = truncate_lineage(part_counts.where("parts > 1"))
    parts = (
        lookup_join(price_counts, multipart_days, _DAY_KEYS)
        .groupBy(*_DAY_KEYS, pmod(xxhash64("trade_value"), "parts").alias("part"))
        .agg(sort_array(collect_list(struct("trade_value", "weight"))).alias("ticks"))
        .selectExpr(
            *_DAY_KEYS, "part", "ticks.trade_value AS prices", "ticks.weight AS weights"
        )
    )
    daily_stats = _map_rows(
        parts.where("part IS NULL"),
        partial(_clip_single_part, limit=limit),
        _PASS_RESULT_SCHEMA,
    )
    if not multipart_days.isEmpty():
        parts = truncate_lineage(parts.where("part IS NOT NULL"))
        initial_state = {
            name: lit(_INITIAL_CLIP_STATE.get(name))
            for name in _CLIPPED_SCHEMA.names[len(_DAY_KEYS) :]
        }
        pending = multipart_days.withColumns(initial_state).to(_CLIPPED_SCHEMA)
        while not pending.isEmpty():
            updated = truncate_lineage(_run_multipart_pass(parts, pending, limit))
            daily_stats = daily_stats.union(updated.where("settled"))
            pending = updated.where("NOT settled")
    return daily_stats.drop("settled")


def find_outlier_quotes(quotes: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Return the quotes priced outside the clipped range for their symbol and day."""
    bounds = daily_stats.where("kept_count < quote_count").select(
        *_DAY_KEYS, "low_value", "high_value"
    )
    return lookup_join(_with_utc_day(quotes), bounds, _DAY_KEYS, "inner").where(
        "trade_value NOT BETWEEN low_value AND high_value"
    )


def _with_utc_day(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("utc_day", utc_day("record_ms"))


def _map_rows(
    df: DataFrame, func: Callable[[dict], dict], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each row, where a row represents a whole day or part."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mapped_rows = [func(row.as_py()) for row in batch.to_struct_array()]
            yield pa.RecordBatch.from_pylist(mapped_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _run_multipart_pass(
    parts: DataFrame, states: DataFrame, limit: Fraction
) -> DataFrame:
    """Run one clipping pass over multipart days, serializing moments as strings to stay exact."""

    def compute_moments(part: dict) -> dict:
        moments = _PrefixSums(part.pop("prices"), part.pop("weights")).kept_by(part)
        return part | {
            "moments": moments and [str(Fraction(value)) for value in moments]
        }

    def merge_moments(state: dict) -> dict:
        *sums, lows, highs = zip(
            *(map(Fraction, moments) for moments in state["moments"])
        )
        return _advance_clip_state(
            state, _Moments(*map(sum, sums), float(min(lows)), float(max(highs))), limit
        )

    part_moments = _map_rows(
        parts.join(states, _DAY_KEYS), compute_moments, _MOMENTS_SCHEMA
    )
    daily_moments = part_moments.groupBy(*_CLIPPED_SCHEMA.names).agg(
        collect_list("moments").alias("moments")
    )
    return _map_rows(daily_moments, merge_moments, _PASS_RESULT_SCHEMA)


def _clip_single_part(part: dict, limit: Fraction) -> dict:
    prefix_sums = _PrefixSums(part.pop("prices"), part.pop("weights"))
    state = part | _INITIAL_CLIP_STATE
    while not state.get("settled"):
        state = _advance_clip_state(state, prefix_sums.kept_by(state), limit)
    return state


class _Moments(NamedTuple):
    size: Fraction
    total: Fraction
    squares: Fraction
    low: float
    high: float

    def range_within(self, limit: Fraction) -> tuple[float, float]:
        """Narrow [low, high] to the doubles within ``limit`` standard deviations of the mean."""
        mean = self.total / self.size
        max_squared_deviation = limit**2 * (self.squares / self.size - mean**2)

        def is_within_limit(bits: int) -> bool:
            return (
                Fraction(np.int64(bits).view(np.float64)) - mean
            ) ** 2 <= max_squared_deviation

        def find_bound(endpoint: float, step: int) -> float:
            # Positive doubles sort in the same order as their bit patterns.
            bound_bits, mean_bits = (
                np.array([endpoint, float(mean)]).view(np.int64).tolist()
            )
            if not is_within_limit(bound_bits):
                bound_bits += step * bisect_left(
                    range(bound_bits, mean_bits, step), True, key=is_within_limit
                )
            return float(np.int64(bound_bits).view(np.float64))

        return find_bound(self.low, 1), find_bound(self.high, -1)


class _PrefixSums:
    """Cumulative moments of ascending prices, stored as integers over a common denominator."""

    def __init__(self, prices: list[float], weights: list[int]):
        ratios = [price.as_integer_ratio() for price in prices]
        self.prices = prices
        self.unit = max(denom for _, denom in ratios)
        scaled = np.array(
            [numer * (self.unit // denom) for numer, denom in ratios], object
        )
        counts = np.array(weights, object)
        self.sums = [[0, *accumulate(counts * scaled**power)] for power in range(3)]

    def kept_by(self, state: dict) -> _Moments | None:
        start = bisect_left(self.prices, state["low_value"])
        end = bisect_right(self.prices, state["high_value"])
        moments = (
            Fraction(prefix[end] - prefix[start], self.unit**n)
            for n, prefix in enumerate(self.sums)
        )
        return (
            _Moments(*moments, self.prices[start], self.prices[end - 1])
            if start < end
            else None
        )


def _advance_clip_state(state: dict, moments: _Moments, limit: Fraction) -> dict:
    """Return a day's next state and clip bounds, given the ``moments`` of its remaining prices."""
    low, high = moments.range_within(limit)
    return state | {
        "quote_count": state.get("quote_count") or int(moments.size),
        "round_count": state["round_count"] + 1,
        "kept_count": int(moments.size),
        "low_value": low,
        "high_value": high,
        "mean_value": float(moments.total / moments.size),
        "settled": (low, high) == (moments.low, moments.high),
    }
