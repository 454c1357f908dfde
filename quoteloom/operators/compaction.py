"""Compact a changelog to the latest record per key."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, max_by, struct

from quoteloom.operators.joins import split_by_bloom_filter


def get_latest_per_key(
    changelog: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest record per key, including deletes. ``order`` must be unique within a key.

    Unlike a ranking window, an aggregation reduces a hot key to one row per task before the
    shuffle. Aggregating each column separately lets Spark prune unused columns at the scan.
    """
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    latest_values = [
        max_by(name, sort_key).alias(name)
        for name in changelog.columns
        if name not in keys
    ]
    return changelog.groupBy(*keys).agg(*latest_values).select(*changelog.columns)


def get_latest_per_timed_key(
    records: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the latest record per key by ``batch``, for batches that are mostly in time order.

    ``time_col`` must be one of the ``keys``. Only a late record, one at or before the high-water
    mark of earlier batches, can replace another, so only keys that may have one are shuffled.
    """
    batch_max_times = (
        records.groupBy("batch").agg(F.max(time_col).alias("end")).dropna()
    )
    batch_ids, max_times = batch_max_times.toArrow().sort_by("batch").columns
    watermarks = pa.table(
        {"batch": batch_ids[1:], "_reached": pc.cumulative_max(max_times)[:-1]}
    )
    watermarks_df = broadcast(records.sparkSession.createDataFrame(watermarks))
    # Unlike the joined watermarks, these filters are pushed down to the scan and skip most files.
    later_batches = records.filter(~col("batch").isin(batch_ids[:1].to_pylist()))
    candidates = later_batches.filter(
        (col(time_col) <= pc.max(watermarks["_reached"]).as_py()) | isnull(time_col)
    )
    with_watermark = candidates.join(watermarks_df, "batch", "left")
    late_records = with_watermark.filter(
        (col(time_col) <= col("_reached")) | isnull(time_col)
    )
    possible_duplicates, unique_records = split_by_bloom_filter(
        records, late_records.select(*keys)
    )
    return unique_records.union(
        get_latest_per_key(possible_duplicates, keys, ["batch"])
    )
