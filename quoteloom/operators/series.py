"""Time series analysis of window counts: trailing sums, bursts, smoothing and outages."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from quoteloom.defaults import DAY_MS, MINUTE_MS, WINDOW_MS
from quoteloom.functions.times import floor_to_window
from quoteloom.operators.columns import aggregate
from quoteloom.runtime import truncate_lineage

_LOOKBACKS_PER_BLOCK = 5

# Counts are below 2**63 and a double has 53 bits of precision.
_NEGLIGIBLE_WEIGHT = 2.0 ** -(63 + 53)


def _split_into_overlapping_blocks(
    series: DataFrame, lookback_ms: int, block_ms: int
) -> DataFrame:
    """Split a series into time blocks, replicating rows from the preceding ``lookback_ms``.

    Each block then contains the full lookback for its rows, and its size is independent of quote
    volume and history length. ``_own`` is false for replicated rows.
    """
    start = col("start_time")
    blocks = sequence(
        floor_to_window(start, block_ms),
        floor_to_window(start + lookback_ms, block_ms),
        lit(block_ms),
    )
    return series.withColumn("_block", explode(blocks)).withColumn(
        "_own", start >= col("_block")
    )


def with_trailing_count(window_counts: DataFrame, lookback_ms: int) -> DataFrame:
    """Add ``trailing_count``: the symbol's rolling quote count over ``lookback_ms``, inclusive."""
    window_spec = Window.partitionBy("symbol", "_block").orderBy("start_time")

    def cumulative_sum(offset_ms: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, offset_ms)
        return coalesce(F.sum("quote_count").over(frame), lit(0))

    # Spark recomputes a sliding frame for every row; two cumulative frames need only one pass.
    trailing_count = cumulative_sum(0) - cumulative_sum(-lookback_ms - 1)
    return (
        _split_into_overlapping_blocks(
            window_counts, lookback_ms, max(DAY_MS, _LOOKBACKS_PER_BLOCK * lookback_ms)
        )
        .withColumn("trailing_count", trailing_count)
        .filter("_own")
        .select(*window_counts.columns, "trailing_count")
    )


def find_bursts(
    window_counts: DataFrame,
    min_count: int = 10,
    factor: float = 10,
    history_windows: int = 120,
    width_ms: int = WINDOW_MS,
) -> DataFrame:
    """Return windows with at least ``min_count`` quotes and over ``factor`` times the baseline.

    The baseline is the mean count over the preceding ``history_windows`` windows.
    """
    count = col("quote_count")
    return (
        with_trailing_count(window_counts, history_windows * width_ms)
        .selectExpr(
            "symbol",
            "start_time",
            "quote_count",
            "trailing_count - quote_count AS previous_count",
        )
        .filter(
            (count >= min_count)
            & (count * history_windows > col("previous_count") * factor)
        )
    )


def with_smoothed_count(
    window_counts: DataFrame, weight: float = 0.1, width_ms: int = WINDOW_MS
) -> DataFrame:
    """Add ``smoothed_count``, an exponential moving average that treats empty windows as zero.

    The recurrence unrolls into a running sum of counts scaled by powers of the decay. Each block
    looks back far enough that even the largest possible count decays below double precision,
    and is short enough that those powers do not overflow or underflow.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    lookback_ms = width_ms * math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))
    decay_factor = F.pow(decay, (col("start_time") - col("_block")) / width_ms)
    window_spec = (
        Window.partitionBy("symbol", "_block")
        .orderBy("start_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    smoothed_count = (
        weight
        * decay_factor
        * F.sum(col("quote_count") / decay_factor).over(window_spec)
    )
    return (
        _split_into_overlapping_blocks(
            window_counts, lookback_ms, _LOOKBACKS_PER_BLOCK * lookback_ms
        )
        .withColumn("smoothed_count", smoothed_count)
        .filter("_own")
        .select(*window_counts.columns, "smoothed_count")
    )


def find_outages(
    quotes: DataFrame,
    history_minutes: int = 60,
    min_history_quotes: int = 60,
    drop_factor: int = 5,
    min_minutes: int = 5,
) -> DataFrame:
    """Return runs of minutes when total volume fell below its trailing mean by ``drop_factor``.

    Only minutes shortly after an active minute can qualify, so the full time range is never
    gap-filled and an outlier timestamp years away is cheap to handle.
    """
    if drop_factor <= 1:
        raise ValueError("drop_factor must be above 1")
    history_ms = history_minutes * MINUTE_MS
    minute_counts = truncate_lineage(
        aggregate(
            quotes.groupBy(floor_to_window("record_ms", MINUTE_MS).alias("busy")),
            quotes="count(*)",
        )
    )
    last_minute, peak_count = minute_counts.selectExpr(
        "max(busy)", "coalesce(max(quotes), 1)"
    ).first()
    candidate_minutes = minute_counts.selectExpr(
        "*", f"explode(sequence(busy, busy + {history_ms}, {MINUTE_MS})) AS start_time"
    )
    low_volume_minutes = (
        aggregate(
            candidate_minutes.filter(col("start_time") <= lit(last_minute)).groupBy(
                "start_time"
            ),
            quotes="sum(if(start_time = busy, quotes, 0))",
            history="sum(if(start_time > busy, quotes, 0))",
        )
        .filter(col("history") >= min_history_quotes)
        .filter(col("history") > col("quotes") * history_minutes * drop_factor)
    )
    # Run length is bounded because counts must keep falling by drop_factor every history period.
    max_run_ms = history_ms * (math.ceil(math.log(peak_count, drop_factor)) + 2)
    return _merge_consecutive_minutes(low_volume_minutes, max_run_ms).filter(
        f"end_time - start_time >= {min_minutes * MINUTE_MS}"
    )


def _merge_consecutive_minutes(minute_counts: DataFrame, max_run_ms: int) -> DataFrame:
    """Merge consecutive minutes into runs. Each run is emitted by the block containing its end."""
    block_ms = _LOOKBACKS_PER_BLOCK * max_run_ms
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy("start_time"))
    run_id = col("start_time") - row_number.cast("long") * MINUTE_MS
    labeled_minutes = _split_into_overlapping_blocks(
        minute_counts, max_run_ms, block_ms
    ).withColumn("_run", run_id)
    runs = aggregate(
        labeled_minutes.groupBy("_block", "_run"),
        start_time="min(start_time)",
        end_time=f"max(start_time) + {MINUTE_MS}",
        quote_count="sum(quotes)",
    )
    return runs.filter(floor_to_window("end_time", block_ms) == col("_block")).drop(
        "_block", "_run"
    )
