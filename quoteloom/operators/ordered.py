"""Skew-resistant running aggregates and as-of joins.

A plain window puts all rows of a key in one task. Here the window is partitioned by key and slice,
and each slice is combined with a carry-over: the aggregate of its key's earlier slices. Only keys
that contain a split point span multiple slices, so there is at most one carry-over per split point
regardless of table size. The rows themselves are shuffled once.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.operators.columns import with_column_no_pushdown
from quoteloom.operators.slices import (
    Position,
    key_hash,
    compute_split_points,
    with_slice,
)

# Keys already distribute a small table across tasks. Without keys, only slices add parallelism.
_MIN_SLICES_WITHOUT_KEYS = 4
_ARRAY_INDEX_BITS = 31
_MIN_TIMESTAMP = -(2**63)


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return array(key_hash(keys), *order)


def _with_asof_index(df: DataFrame, time_expr: str, max_length: int) -> DataFrame:
    """Add ``_at``: the last index in sorted ``_times`` at or before ``time_expr``, or 0 if none.

    The binary search is unrolled into one projection per bit so that it runs in generated code.
    """
    df = df.selectExpr("*", f"{time_expr} AS _until", "0 AS _at")
    for bit in reversed(range(min(max_length.bit_length(), _ARRAY_INDEX_BITS))):
        next_index = f"_at | {2**bit}"
        df = df.withColumn(
            "_at", expr(f"if(get(_times, {next_index}) <= _until, {next_index}, _at)")
        )
    return df.drop("_until")


@dataclass(frozen=True)
class SlicedOrder:
    """A per-key sort order, range-partitioned into slices.

    Keys and the integer order columns must be non-null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    points: Sequence[Position]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        min_slices: int = 1,
    ) -> "SlicedOrder":
        """Compute split points that balance ``df``, or any table with a similar distribution.

        Even a small table gets ``min_slices`` slices, provided it has enough rows.
        """
        if not keys:
            min_slices = max(min_slices, _MIN_SLICES_WITHOUT_KEYS)
        return cls(
            keys,
            order,
            compute_split_points(df, _position(keys, order), row_count, min_slices),
        )

    def running_sum(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running sum of ``value`` per key, including the current row."""

        def add(slice_sum: Column, carry_over: Column) -> Column:
            return zeroifnull(slice_sum) + zeroifnull(carry_over)

        return self._scan(df, value, output_col, F.sum, add, Window.currentRow)

    def earlier_max(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum ``value`` over the key's preceding rows, or null if there are none.

        This acts like ``lag`` when ``value`` is a struct that starts with the order columns.
        """
        return self._scan(df, value, output_col, F.max, greatest, -1)

    def last_change(
        self, df: DataFrame, changes: DataFrame, change_count: int, change_col: str
    ) -> DataFrame:
        """Add the maximum ``change_col`` struct in the key's ``changes`` as of each row's time.

        Time is the first order column and the struct's first field. ``df`` is not sorted: each row
        binary-searches a sorted array of the changes for its key and slice.
        """
        group_cols = [*self.keys, "_slice"]
        position = _position(self.keys, self.order)
        left = with_slice(df, position, self.points, "_slice")
        right = sliced_changes = with_slice(changes, position, self.points, "_slice")
        if self.points:
            num_partitions = len(self.points) + 1
            left, right = (
                side.repartitionById(num_partitions, "_slice")
                for side in (left, sliced_changes)
            )
        time_expr = f"coalesce(`{self.order[0]}`, {_MIN_TIMESTAMP}L)"
        change_arrays = right.groupBy(*group_cols).agg(
            sort_array(collect_list(expr(time_expr))).alias("_times"),
            sort_array(collect_list(change_col)).alias("_changes"),
        )
        join_conditions = [
            expr(f"asked.`{key}` <=> lists.`{key}`") for key in self.keys
        ]
        join_conditions.append(expr("asked._slice = lists._slice"))
        joined = left.alias("asked").join(
            change_arrays.hint("shuffle_hash").alias("lists"), join_conditions, "left"
        )
        indexed = _with_asof_index(
            joined.select("asked.*", "_times", "_changes"), time_expr, change_count
        )
        slice_match = expr(
            f"if(get(_times, _at) <= {time_expr}, get(_changes, _at), NULL)"
        )
        if not self.points:
            return with_column_no_pushdown(indexed, change_col, slice_match).select(
                *df.columns, change_col
            )
        return (
            indexed.select(*left.columns, slice_match.alias(change_col))
            .join(
                broadcast(self._carried(sliced_changes, col(change_col), F.max)),
                group_cols,
                "left",
            )
            .select(*df.columns, coalesce(change_col, "_carried").alias(change_col))
        )

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        agg_func: Callable[[Column], Column],
        merge_func: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> DataFrame:
        def aggregate_over(*partition_cols: str) -> Column:
            window_spec = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return agg_func(value).over(
                window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        if not self.points:
            return df.withColumn(
                output_col, merge_func(aggregate_over(*self.keys), lit(None))
            )
        group_cols = [*self.keys, "_slice"]
        sliced = with_slice(df, _position(self.keys, self.order), self.points, "_slice")
        return (
            sliced.repartitionById(len(self.points) + 1, "_slice")
            .withColumn("_local", aggregate_over(*group_cols))
            .join(broadcast(self._carried(sliced, value, agg_func)), group_cols, "left")
            .select(
                *df.columns,
                merge_func(col("_local"), col("_carried")).alias(output_col),
            )
        )

    def _carried(
        self, sliced: DataFrame, value: Column, agg_func: Callable[[Column], Column]
    ) -> DataFrame:
        """Compute the carry-over per key and slice. Returns fewer than ``MAX_SLICES`` rows.

        Each slice's running aggregate is forward-filled to the key's later slices, up to and
        including the next one that has non-null values.
        """
        last_slice_by_hash = {
            point[0]: index + 1 for index, point in enumerate(self.points)
        }
        last_slice_expr = f"from_json('{json.dumps(last_slice_by_hash)}', 'map<string, int>')[string(_hash)]"
        split_hashes = (
            ", ".join(f"{hash_value}L" for hash_value in last_slice_by_hash) or "NULL"
        )
        window_spec = Window.partitionBy("_hash", *self.keys).orderBy("_slice")
        return (
            sliced.withColumns({"_hash": key_hash(self.keys), "_value": value})
            .filter(f"_value IS NOT NULL AND _hash IN ({split_hashes})")
            .groupBy(*self.keys, "_slice")
            .agg(F.max("_hash").alias("_hash"), agg_func(col("_value")).alias("_own"))
            .withColumns(
                {
                    "_last": coalesce(
                        lead("_slice").over(window_spec), expr(last_slice_expr)
                    ),
                    "_carried": agg_func(col("_own")).over(window_spec),
                }
            )
            .filter("_slice < _last")
            .selectExpr(
                *self.keys, "explode(sequence(_slice + 1, _last)) AS _slice", "_carried"
            )
        )


def asof_join(
    df: DataFrame,
    changes: DataFrame,
    join_key: str,
    row_order: tuple[str, str],
    change_order: tuple[str, str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add an ``output_col`` struct with the key's latest change at or before each row's time.

    Each order is a time column and a tiebreaker that is unique within a timestamp. The struct holds
    every column of ``changes`` except the join key, and is null if no change matches. Pass
    ``row_count``, if known, to avoid counting ``df``.
    """
    payload_cols = [
        column for column in changes.columns if column not in (join_key, *change_order)
    ]
    time_col, tiebreaker_col = row_order
    right = changes.select(
        join_key,
        *(
            col(right_col).alias(left_col)
            for right_col, left_col in zip(change_order, row_order)
        ),
        lit(0).alias("_side"),
        struct(*change_order, *payload_cols).alias(output_col),
    )
    left = df.withColumn("_side", lit(1))
    timeline = left.unionByName(right, allowMissingColumns=True)
    if row_count is None:
        total_count, change_count = timeline.selectExpr(
            "count(*)", "count_if(_side = 0)"
        ).first()
    else:
        change_count = right.count()
        total_count = row_count + change_count
    order = SlicedOrder.fit(
        timeline, [join_key], [time_col, "_side", tiebreaker_col], total_count
    )
    return order.last_change(left, right, change_count, output_col).select(
        *df.columns, output_col
    )


def with_cumulative_totals(
    requests: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight: Column,
    cutoffs: dict[str, Column],
) -> DataFrame:
    """Add a column per named cutoff time with the cumulative event weight for each request's key.

    Subtracting two totals gives the sum over a range of any length, so the cost scales with events
    plus requests rather than their product. Requests must be distinct.
    """
    probes = requests.select(
        "*",
        posexplode(array(*cutoffs.values())).alias("_instant", "_time"),
        lit(1).alias("_side"),
        xxhash64(*requests.columns).alias("_tie"),
    )
    weighted_events = events.select(
        *keys,
        col(time_col).alias("_time"),
        lit(0).alias("_side"),
        xxhash64(*events.columns).alias("_tie"),
        weight.alias("_weight"),
    )
    timeline = probes.unionByName(weighted_events, allowMissingColumns=True)
    order = SlicedOrder.fit(timeline, keys, ["_time", "_side", "_tie"])
    total_exprs = [
        F.max(when(col("_instant") == index, col("_total"))).alias(name)
        for index, name in enumerate(cutoffs)
    ]
    return (
        order.running_sum(timeline, col("_weight"), "_total")
        .filter("_side = 1")
        .groupBy(*requests.columns)
        .agg(*total_exprs)
    )
