"""Jobs avoid redundant reads and return correct results for edge-case rows."""

import pytest

from quoteloom import schemas
from quoteloom.defaults import DAY_MS, HOUR_MS
from quoteloom.operators.compaction import get_latest_per_key, get_latest_per_timed_key
from quoteloom.operators.joins import narrow_to, split_by_bloom_filter
from quoteloom.sources.buckets import BUCKET_MS
from quoteloom.tables.prices import BarTable
from quoteloom.tables.sessions import SessionTable
from quoteloom.tables.stores import QuoteStores, cleaned_quote_log
from tests.building import make_df, make_log_record, quotes
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.measuring import RowReadCounter

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def meter(spark) -> RowReadCounter:
    return RowReadCounter(spark)


def _filter_facts(facts, wanted):
    return split_by_bloom_filter(facts, wanted)[0]


@pytest.mark.parametrize("keep", [narrow_to, _filter_facts])
def test_key_filter_reads_keys_once(spark, meter, keep):
    facts_df = make_df(spark, [("A",), ("B",), (None,)], "key string")
    filtered_df = keep(
        facts_df, meter.watch(make_df(spark, [("A",), ("A",), (None,)], "key string"))
    )
    for _ in range(2):
        assert_rows_equal(filtered_df, [("A",), (None,)])
    assert meter.rows == 3
    assert keep(facts_df, facts_df.limit(0)).isEmpty()


@pytest.mark.parametrize("keep", [narrow_to, _filter_facts])
@pytest.mark.parametrize("limit", [-1, 0, 100])
def test_key_filter_is_skipped_when_keys_exceed_broadcast_threshold(
    spark, set_option, keep, limit
):
    set_option(BROADCAST_THRESHOLD_KEY, limit)
    assert keep(spark.range(1000), spark.range(200)).count() == 1000


def test_session_merge_reads_batch_once(spark, tmp_path, set_option, meter):
    set_option(BROADCAST_THRESHOLD_KEY, 500)
    table = SessionTable(spark, str(tmp_path), gap_ms=10)
    boundary_ms = BUCKET_MS
    table.merge(
        quotes(
            spark, ("A", boundary_ms - 14), ("A", boundary_ms + 16), ("B", boundary_ms)
        ),
        0,
    )
    gap_quotes_df = quotes(
        spark, *(("A", boundary_ms + offset_ms) for offset_ms in (-4, -1, 0, 6))
    )
    table.merge(meter.watch(gap_quotes_df), 1)
    assert_rows_equal(
        table.read(),
        [
            ("A", boundary_ms - 14, boundary_ms + 16, 6),
            ("B", boundary_ms, boundary_ms, 1),
        ],
    )
    assert meter.rows == 4


@pytest.mark.parametrize("table_at", [BarTable, cleaned_quote_log])
def test_late_data_reads_old_buckets_once(
    spark, tmp_path, set_option, meter, monkeypatch, table_at
):
    set_option(BROADCAST_THRESHOLD_KEY, 500)
    table = table_at(spark, str(tmp_path))
    write_batch = table.append if table_at is cleaned_quote_log else table.merge
    history = [("A", day * DAY_MS) for day in range(10)]
    write_batch(quotes(spark, *history), 0)
    read_parts = table._read_parts
    monkeypatch.setattr(
        table, "_read_parts", lambda parts: meter.watch(read_parts(parts))
    )
    write_batch(quotes(spark, *history, ("A", 10 * DAY_MS)), 1)
    assert meter.rows == len(history) + 1

    # This batch overlaps stored timestamps in an older bucket, but not in the latest one it touches.
    write_batch(quotes(spark, history[0], ("A", 10 * DAY_MS + HOUR_MS)), 2)
    assert table.read().count() == 12
    if table_at is BarTable:
        assert_rows_equal(
            table.read().filter("start_time = 0").select("quote_count"), [(3,)]
        )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("A", 5, 3), ("A", None, 3)],
        [("A", None, 0), ("A", None, 1), ("A", 5, 1)],
        [
            ("A", 5, 0),
            (None, 5, 0),
            ("A", None, 0),
            ("A", 9, 1),
            (None, 5, 1),
            ("A", None, 1),
        ],
        [("A", 5, 0), ("A", 9, 1), ("A", 1, 2), ("A", 9, 3), ("A", 12, 3)],
    ],
)
def test_compaction_by_time_keeps_latest_record_for_edge_case_keys(spark, rows):
    df = make_df(spark, rows, "symbol string, time long, batch long")
    keys = ["symbol", "time"]
    expected = collect_sorted_rows(get_latest_per_key(df, keys, ["batch"]))
    assert_rows_equal(get_latest_per_timed_key(df, keys, "time"), expected)


def test_large_stores_handle_duplicates_invalid_rows_and_empty_batches(
    spark, tmp_path, set_option
):
    set_option(BROADCAST_THRESHOLD_KEY, 500)
    stores = QuoteStores(spark, str(tmp_path))
    duplicate_rows = [make_log_record(3, "A", 1)] * 2
    invalid_rows = [make_log_record(4, None, 2), make_log_record(5, "A", 3, None)]
    batches = [
        [make_log_record(1, "A", 0), make_log_record(2, "", 0)],
        [
            *duplicate_rows,
            *invalid_rows,
            make_log_record(6, "A", 0),
            make_log_record(7, "", 4, float("nan")),
        ],
        [],
    ]
    for batch_id, rows in enumerate(batches):
        stores.merge(make_df(spark, rows, schemas.QUOTE_LOG), batch_id)
    stores.maintain()
    expected = [("bars", "A", 1, 4), ("bars", "", 1, 1)]
    expected += [("first_arrivals", symbol, 2, 2) for symbol in ("A", "")]
    for store in ("totals", "windows", "sessions"):
        expected += [(store, "A", 1, 4), (store, "", 1, 2)]
    assert_rows_equal(stores.inventory(), expected)
