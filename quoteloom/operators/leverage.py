"""Snapshots, history and joins derived from the leverage changelog.

A symbol's leverage is resolved in one of two ways. The *current* value is the record with the
highest offset, which is what a consumer holds after reading the whole log. The value *as of* a
timestamp is the last record published by then. In both cases, a null leverage is a tombstone that
supersedes all earlier values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.operators.compaction import get_latest_per_key
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.ordered import SlicedOrder, asof_join
from quoteloom.runtime import truncate_lineage


def drop_leverage_tombstones(compacted_log: DataFrame) -> DataFrame:
    """Build the leverage table from a log with one record per key, dropping tombstones."""
    return compacted_log.filter("leverage IS NOT NULL").selectExpr(
        "record_key AS symbol", "seq", "record_ms", "leverage", "symbol AS reply_symbol"
    )


def get_current_leverage(leverage_log: DataFrame) -> DataFrame:
    """Return the latest row per non-deleted symbol. ``reply_symbol`` is the payload's symbol."""
    return drop_leverage_tombstones(get_latest_per_key(leverage_log, ["record_key"]))


def with_current_leverage(quotes: DataFrame, leverage_table: DataFrame) -> DataFrame:
    """Add each quote's ``leverage`` from a table with one row per symbol; null if unmatched."""
    joined = lookup_join(
        quotes, leverage_table.select("symbol", "leverage"), ["symbol"]
    )
    return joined.select(*quotes.columns, "leverage")


def with_final_leverage(quotes: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Add the ``leverage`` of each quote's symbol at the end of the log; null if unmatched."""
    leverage_table = truncate_lineage(
        get_current_leverage(leverage_log).select("symbol", "leverage")
    )
    return with_current_leverage(quotes, leverage_table)


def look_up_leverage(requests: DataFrame, leverage_table: DataFrame) -> DataFrame:
    """Run point lookups for deduplicated requests. Unknown symbols produce no row."""
    return lookup_join(
        requests.select("request_id", "symbol").distinct(),
        leverage_table.select("symbol", "reply_symbol", "leverage"),
        ["symbol"],
        "inner",
    ).select("request_id", "symbol", "reply_symbol", "leverage")


def _changes(leverage_log: DataFrame) -> DataFrame:
    return leverage_log.selectExpr(
        "record_key AS symbol", "record_ms", "seq", "leverage"
    )


def with_leverage_change_asof(
    df: DataFrame,
    leverage_log: DataFrame,
    time_col: str = "record_ms",
    id_col: str = "seq",
    row_count: int | None = None,
) -> DataFrame:
    """Add a ``change`` struct (``record_ms``, ``seq``, ``leverage``) as of ``time_col``.

    Changes in the row's own millisecond apply. The struct is null before a symbol's first change.
    """
    changes = _changes(leverage_log)
    change_order = ("record_ms", "seq")
    return asof_join(
        df, changes, "symbol", (time_col, id_col), change_order, "change", row_count
    )


def with_leverage_asof(
    quotes: DataFrame, leverage_log: DataFrame, quote_count: int | None = None
) -> DataFrame:
    """Add the ``leverage`` as of each quote's publish time, or null if there was none.

    Pass ``quote_count``, if known, to avoid counting the quotes.
    """
    joined = with_leverage_change_asof(quotes, leverage_log, row_count=quote_count)
    return joined.select(*quotes.columns, "change.leverage")


def build_validity_periods(leverage_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each value valid in ``[valid_from, valid_to)``."""
    # The bitwise complement reverses the sort order, so preceding rows are the later changes.
    changes = _changes(leverage_log).selectExpr(
        "*", "~record_ms AS _back_ms", "~seq AS _back_seq"
    )
    descending_order = SlicedOrder.fit(changes, ["symbol"], ["_back_ms", "_back_seq"])
    return (
        descending_order.earlier_max(changes, col("_back_ms"), "_next")
        .selectExpr(
            "symbol", "record_ms AS valid_from", "~_next AS valid_to", "seq", "leverage"
        )
        .filter("leverage IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)")
    )
