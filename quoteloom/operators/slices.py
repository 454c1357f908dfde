"""Range-partition a table into similarly sized slices to avoid skew from hot keys or timestamps.

A row's *position* is its sort key, an array of longs: the key hash followed by the values that
order rows within the key. Split points are quantiles of the positions, so a key with a third of
the rows spans a third of the slices, while a rare key stays in one. Split points only affect load
balancing: the operators that use them return the same result for any choice of points.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

MIN_SLICE_ROWS_SETTING = "spark.quoteloom.minSliceRows"
MAX_SLICES = 32_768
_MIN_SLICE_ROWS = 100_000
_TARGET_SLICE_ROWS = 2_000_000
_SAMPLES_PER_SLICE = 16
_MIN_SAMPLES = 4096

Position = list[int]


def key_hash(key_cols: Sequence[str]) -> Column:
    """Hash the key columns to form the first element of a position, or use 0 if there are none."""
    return xxhash64(*key_cols) if key_cols else lit(0).cast("long")


def choose_slice_count(spark: SparkSession, row_count: int) -> int:
    """Choose one slice per shuffle partition, adjusted to avoid undersized or oversized slices."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    num_slices = max(
        min(num_partitions, row_count // min_rows), row_count // _TARGET_SLICE_ROWS
    )
    return min(max(num_slices, 1), MAX_SLICES)


def compute_split_points(
    df: DataFrame, position: Column, row_count: int | None = None, min_slices: int = 1
) -> list[Position]:
    """Return fewer than ``MAX_SLICES`` ascending split points that partition ``df`` evenly.

    The points are estimated from a bounded-size sample. Pass ``row_count`` to skip a count action.
    """
    if row_count is None:
        row_count = df.count()
    num_slices = max(
        choose_slice_count(df.sparkSession, row_count), min(min_slices, MAX_SLICES)
    )
    if num_slices == 1 or row_count == 0:
        return []
    fraction = min(max(num_slices * _SAMPLES_PER_SLICE, _MIN_SAMPLES) / row_count, 1.0)
    sample = sorted(
        row[0] for row in df.sample(fraction, seed=0).select(position).collect()
    )
    num_slices = min(num_slices, len(sample))
    return [sample[len(sample) * index // num_slices] for index in range(1, num_slices)]


def with_slice(
    df: DataFrame, position: Column, split_points: Sequence[Position], slice_col: str
) -> DataFrame:
    """Add the slice index as ``slice_col``: the number of split points at or below the position.

    Uses a binary search with one projection per level, so it stays within Spark's generated code.
    """
    df = df.withColumns({"_position": position, slice_col: lit(0)})
    for level in reversed(range(len(split_points).bit_length())):
        pivots_json = json.dumps(split_points[2**level - 1 :: 2 ** (level + 1)])
        pivot = f"get(from_json('{pivots_json}', 'array<array<bigint>>'), {slice_col})"
        df = df.withColumn(
            slice_col, expr(f"2 * {slice_col} + if({pivot} <= _position, 1, 0)")
        )
    return df.drop("_position")
