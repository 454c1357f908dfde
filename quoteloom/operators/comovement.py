"""Find groups of symbols whose hourly returns are strongly correlated.

Each pair is correlated over its overlapping hours, so pruning pairs by a per-symbol signature would
lose edges. Instead, symbols with enough returns are sorted by trading time and split into blocks of
bounded size. Each pair of blocks with enough overlapping hours is compared in one task using matrix
multiplication. The task emits only a spanning forest of the edges it finds, so its output is linear
in the number of symbols even if they are all correlated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lit,
    log,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from quoteloom.defaults import DAY_MS, HOUR_MS
from quoteloom.functions.times import window_index
from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.ordered import SlicedOrder
from quoteloom.runtime import truncate_lineage, register_module_by_value

register_module_by_value(__name__)

SYMBOLS_PER_BLOCK = 1024
# A block is a symbols-by-hours matrix, so a longer history means fewer symbols per block.
_CELLS_PER_BLOCK = 2**22
_HOURS_PER_DAY = DAY_MS // HOUR_MS

# Catastrophic cancellation occurs when the variance is tiny relative to the sum of squares. Such
# pairs, and those within the margin of the threshold, are recomputed centered on their own means.
_MIN_VARIANCE_SHARE = 1e-6
_MARGIN = 1e-6


def compute_hourly_closes(quotes: DataFrame) -> DataFrame:
    """Return each symbol's last price for every ``hour`` (since the Unix epoch) with quotes."""
    return quotes.groupBy(
        window_index("record_ms", HOUR_MS).alias("hour"), "symbol"
    ).agg(max_by("trade_value", struct("record_ms", "seq")).alias("close"))


def compute_log_returns(closes: DataFrame, min_hours: int) -> DataFrame:
    """Compute log ``returns`` between consecutive hours, dropping short or constant series."""
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    close = col("close")
    prev_close = lag("close").over(by_hour)
    ratio = close / prev_close
    log_return = when(ratio.between(1e-300, 1e300), log(ratio)).otherwise(
        log(close) - log(prev_close)
    )
    is_consecutive = lag("hour").over(by_hour) == col("hour") - 1
    return (
        closes.select(
            "symbol", "hour", when(is_consecutive, log_return).alias("change")
        )
        .filter("change IS NOT NULL")
        .groupBy("symbol")
        .agg(
            collect_list(struct("hour", "change")).alias("returns"),
            (F.min("change") < F.max("change")).alias("varies"),
        )
        .filter(col("varies") & (size("returns") >= min_hours))
        .drop("varies")
    )


def assign_blocks(series: DataFrame, block_size: int) -> DataFrame:
    """Add ``block``, grouping symbols by the week and time of day of their median return hour."""
    hour_count = series.select(explode("returns.hour")).distinct().count()
    capped_size = max(min(block_size, _CELLS_PER_BLOCK // max(hour_count, 1)), 1)
    median_hour = expr("sort_array(returns.hour)[size(returns) div 2]")
    sort_keys = {
        "week": window_index(median_hour, 7 * _HOURS_PER_DAY),
        "time_of_day": pmod(median_hour, lit(_HOURS_PER_DAY)),
        "tie": xxhash64("symbol"),
    }
    keyed = series.withColumns(sort_keys)
    ranked = SlicedOrder.fit(keyed, [], list(sort_keys)).running_sum(
        keyed, lit(1), "rank"
    )
    return truncate_lineage(
        ranked.selectExpr("symbol", "returns", f"(rank - 1) div {capped_size} AS block")
    )


def find_candidate_block_pairs(blocks: DataFrame, min_hours: int) -> DataFrame:
    """Return the block pairs (``low``, ``high``) with at least ``min_hours`` overlapping hours."""
    hours = blocks.select("block", explode("returns.hour").alias("hour")).distinct()
    overlap = (
        hours.toDF("low", "hour")
        .join(hours.toDF("high", "hour"), "hour")
        .filter("low <= high")
    )
    return (
        overlap.groupBy("low", "high")
        .count()
        .filter(col("count") >= min_hours)
        .drop("count")
    )


def build_spanning_edges(
    series: DataFrame, min_hours: int, min_correlation: float, block_size: int
) -> DataFrame:
    """Build edges with the same connected components as the graph of all correlated pairs."""

    def build_edges(block_pair: pa.Table) -> pa.Table:
        return _build_block_pair_edges(block_pair, min_hours, min_correlation)

    blocks = assign_blocks(series, block_size)
    block_ids = explode(array_distinct(array("low", "high"))).alias("block")
    return (
        blocks.join(
            find_candidate_block_pairs(blocks, min_hours).select(
                "low", "high", block_ids
            ),
            "block",
        )
        .groupBy("low", "high")
        .applyInArrow(build_edges, "symbol string, linked string")
    )


def find_comoving_groups(
    quotes: DataFrame,
    min_hours: int = 20,
    min_correlation: float = 0.9,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Label each symbol with the smallest symbol and size of its correlation graph component."""
    closes = truncate_lineage(compute_hourly_closes(quotes))
    series = truncate_lineage(compute_log_returns(closes, min_hours))
    members = connected_components(
        build_spanning_edges(series, min_hours, min_correlation, block_size)
    )
    members = members.toDF("symbol", "group_symbol")
    non_root_counts = members.groupBy("group_symbol").agg(count("*").alias("followers"))
    symbols = (
        closes.select("symbol")
        .distinct()
        .join(members, "symbol", "left")
        .selectExpr("symbol", "coalesce(group_symbol, symbol) AS group_symbol")
    )
    return lookup_join(symbols, non_root_counts, ["group_symbol"]).selectExpr(
        "symbol", "group_symbol", "coalesce(followers, 0) + 1 AS group_size"
    )


def _build_block_pair_edges(
    block_pair: pa.Table, min_hours: int, min_correlation: float
) -> pa.Table:
    block_pair = block_pair.sort_by("symbol")
    series = block_pair["returns"].combine_chunks()
    hours, log_returns = (column.to_numpy() for column in series.flatten().flatten())
    unique_hours, hour_idx = np.unique(hours, return_inverse=True)
    returns = np.full((len(block_pair), len(unique_hours)), np.nan)
    returns[series.value_parent_indices().to_numpy(), hour_idx] = log_returns

    block_ids = block_pair["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == block_pair[side][0].as_py())
        for side in ("low", "high")
    )
    left_idx, right_idx = _correlation_mask(
        returns[left], returns[right], min_hours, min_correlation
    ).nonzero()
    roots = _find_component_roots(len(block_pair), left[left_idx], right[right_idx])
    non_roots = np.flatnonzero(roots != np.arange(len(block_pair)))
    symbols = block_pair["symbol"]
    return pa.table(
        {"symbol": symbols.take(non_roots), "linked": symbols.take(roots[non_roots])}
    )


def _correlation_mask(
    left: np.ndarray, right: np.ndarray, min_hours: int, min_correlation: float
) -> np.ndarray:
    """Return a mask of the row pairs meeting both thresholds on columns where neither is NaN."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x = _subtract_median(left)
    y = _subtract_median(right).T
    hours = has_x @ has_y
    sum_x, sum_y = x @ has_y, has_x @ y
    squares_x = hours * (x**2 @ has_y)
    squares_y = hours * (has_x @ y**2)
    variance_x = squares_x - sum_x**2
    variance_y = squares_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (hours * (x @ y) - sum_x * sum_y) / np.sqrt(
            variance_x * variance_y
        )

    is_eligible = (hours >= min_hours) & (squares_x > 0) & (squares_y > 0)
    needs_recompute = (
        (variance_x < _MIN_VARIANCE_SHARE * squares_x)
        | (variance_y < _MIN_VARIANCE_SHARE * squares_y)
        | (np.abs(correlation - min_correlation) < _MARGIN)
    )
    mask = is_eligible & (correlation >= min_correlation)
    pairs = np.argwhere(is_eligible & needs_recompute)
    for chunk in np.array_split(
        pairs, len(pairs) * left.shape[1] // _CELLS_PER_BLOCK + 1
    ):
        left_idx, right_idx = chunk.T
        mask[left_idx, right_idx] = (
            _rowwise_correlations(left[left_idx], right[right_idx]) >= min_correlation
        )
    return mask


def _rowwise_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlate paired rows on columns where neither is NaN; NaN if either is constant there."""
    stacked = np.where(np.isnan(x + y), np.nan, [x, y])
    has_variance = (np.nanmin(stacked, axis=2) < np.nanmax(stacked, axis=2)).all(axis=0)
    x, y = np.nan_to_num(stacked - np.nanmean(stacked, axis=2, keepdims=True))
    denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return (x * y).sum(axis=1) / np.where(has_variance, denominator, np.nan)


def _subtract_median(returns: np.ndarray) -> np.ndarray:
    """Center each row on its median to remove a constant trend, and fill missing hours with 0."""
    return np.nan_to_num(returns - np.nanmedian(returns, axis=1, keepdims=True))


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from ``src`` to ``dst``."""
    roots = np.arange(node_count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
