"""Tests that a backfill scans the quotes a fixed number of times, regardless of history length."""

import pytest

from quoteloom import schemas
from quoteloom.defaults import DAY_MS, HOUR_MS
from quoteloom.jobs.backfill import Backfill
from quoteloom.operators.lateness import mark_late
from tests.building import make_df, make_log_record, quotes
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.measuring import RowReadCounter

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_long_history_with_dirty_rows_is_scanned_four_times(
    spark, tmp_path, set_option
):
    set_option(BROADCAST_THRESHOLD_KEY, 1000)
    rows = [make_log_record(hour, "A", hour * HOUR_MS) for hour in range(50)]
    late_duplicates = [make_log_record(50, "A", 1)] * 2
    rows += [*late_duplicates, make_log_record(51, "B", HOUR_MS)]
    rows += [
        make_log_record(52, None, 9 * DAY_MS),
        make_log_record(53, "A", 9 * DAY_MS, None),
    ]
    rows += [make_log_record(54, "A", 49 * HOUR_MS)]
    leverage_df = make_df(
        spark, [make_log_record(1, "A", 48 * HOUR_MS, 2.0)], schemas.LEVERAGE_LOG
    )
    read_counter = RowReadCounter(spark)
    backfill = Backfill(spark, str(tmp_path))

    outputs = backfill.run(
        read_counter.watch(make_df(spark, rows, schemas.QUOTE_LOG)), leverage_df
    )

    assert_rows_equal(
        backfill.summary().drop("topic"),
        [("A", 53, 3, 53, 51, 50), ("B", 1, 0, 1, 0, 0)],
    )
    assert_rows_equal(outputs.quarantine.read().select("seq"), [(52,), (53,)])
    # One scan each for stream time, counts, routed quotes and quarantine.
    assert read_counter.rows == 4 * len(rows)


def test_empty_history_produces_empty_outputs(spark, tmp_path, set_option):
    set_option(BROADCAST_THRESHOLD_KEY, -1)
    logs = (
        make_df(spark, [], schema)
        for schema in (schemas.QUOTE_LOG, schemas.LEVERAGE_LOG)
    )
    outputs = Backfill(spark, str(tmp_path)).run(*logs)
    assert outputs.committed() == 0
    assert outputs.routed.read().isEmpty()


@pytest.mark.parametrize("limit", [200, 1000])
def test_late_flags_are_unchanged_when_broadcast_threshold_is_exceeded(
    spark, set_option, limit
):
    times = [*range(0, 400, 4), *range(400, 200, -7)]
    quotes_df = quotes(spark, *(("A", time) for time in times))
    expected = collect_sorted_rows(mark_late(quotes_df, width_ms=10, grace_ms=25))
    set_option(BROADCAST_THRESHOLD_KEY, limit)
    assert_rows_equal(mark_late(quotes_df, width_ms=10, grace_ms=25), expected)
