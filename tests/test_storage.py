"""Stored datasets and tables stay consistent across failed writes, reruns and late data."""

import pytest
from pyspark.sql.functions import assert_true, col, rand

from quoteloom import schemas
from quoteloom.defaults import DAY_MS, HOUR_MS
from quoteloom.jobs.maintenance import CountTables
from quoteloom.operators.counts import count_totals, count_windows
from quoteloom.operators.sessions import merge_spans, build_quote_spans
from quoteloom.sources.datasets import BatchLog, PartitionedTable, Snapshot
from quoteloom.sources.inputs import read_validated_table, table_path
from quoteloom.tables.changelog import Changelog
from quoteloom.tables.counts import LiveWindowTable, WindowTable
from quoteloom.tables.distinct import DeduplicatedLog
from quoteloom.tables.leverage import LeverageTable
from quoteloom.tables.loads import merge_load
from quoteloom.tables.prices import BarTable
from quoteloom.tables.sessions import SessionTable
from quoteloom.tables.stores import cleaned_quote_log
from tests.building import make_df, make_log_record, quotes, write_parquet_file
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.measuring import get_shuffle_write_bytes


@pytest.fixture
def totals(spark):
    return lambda **counts: make_df(spark, counts.items(), schemas.TOTALS)


def _inject_write_failure(df):
    """Return a DataFrame that raises an error after its write has started."""
    return df.repartition(2).filter(assert_true(rand() < 0, "disk full").isNull())


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path, totals):
    snapshot = Snapshot(spark, tmp_path, schemas.TOTALS)
    assert_rows_equal(snapshot.read(), [])
    first_version_df = snapshot.replace(totals(A=1))
    with pytest.raises(Exception, match="disk full"):
        snapshot.replace(_inject_write_failure(totals(A=2)))
    assert_rows_equal(snapshot.read(), [("A", 1)])
    assert_rows_equal(snapshot.replace(totals(B=3)), [("B", 3)])
    assert_rows_equal(first_version_df, [("A", 1)])


def test_batch_without_success_marker_is_ignored_and_rewritten(spark, tmp_path, totals):
    log = BatchLog(spark, tmp_path, schemas.TOTALS, ["symbol"])
    log.append(totals(A=1), 0)
    log.append(totals(A=2), 1)
    next(tmp_path.glob("batch=1/*/_SUCCESS")).unlink()
    assert_rows_equal(log.read(), [("A", 1)])
    log.append(totals(A=2), 1)
    log.append(totals(A=99), 1)
    log.append(totals())
    assert log.last_batch() == 2
    assert_rows_equal(log.read_batches(), [("A", 1, 0), ("A", 2, 1)])


def test_reopened_log_deduplicates_against_existing_rows(spark, tmp_path, totals):
    batches = [totals(A=-5, B=1), totals(), totals(A=900), totals(A=-5, C=-5)]
    for batch_df in batches:
        log = DeduplicatedLog(
            spark, tmp_path, schemas.TOTALS, "quote_count", ["symbol"]
        )
        log.append(batch_df)
    assert_rows_equal(
        log.records(), [("A", -5, 0), ("B", 1, 0), ("A", 900, 2), ("C", -5, 3)]
    )


def test_write_overwrites_only_affected_partitions(spark, tmp_path, totals):
    table = PartitionedTable(spark, tmp_path, schemas.TOTALS, ["symbol"])
    table.replace_partitions(totals(A=1, B=2))
    table.replace_partitions(totals(B=3, C=4))
    assert_rows_equal(table.read(), [("A", 1), ("B", 3), ("C", 4)])


def test_compaction_reduces_rows_read_and_preserves_versions(spark, tmp_path, totals):
    table = Changelog(spark, tmp_path, schemas.TOTALS, ["symbol"], compact_every=2)
    for batch_id, updates_df in enumerate([totals(A=1, B=1), totals(A=2), totals(A=3)]):
        table.publish(updates_df, batch_id)
    assert table.records().count() == 3
    for batch_id in range(3):
        assert_rows_equal(table.read(batch_id), [("A", batch_id + 1), ("B", 1)])


def test_full_read_shuffles_only_updated_windows(spark, tmp_path, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", 10_000)
    table = WindowTable(spark, tmp_path)
    initial_bytes = get_shuffle_write_bytes(spark)
    for batch_id, step in enumerate([1, 1000, 2000]):
        ids_df = spark.range(0, 40_000, step)
        table.merge(
            ids_df.selectExpr("string(id) AS symbol", "id * 1000 AS record_ms"),
            batch_id,
        )
    bytes_after_merge = get_shuffle_write_bytes(spark)
    assert_rows_equal(
        table.published().groupBy("quote_count").count(),
        [(1, 39_960), (2, 20), (3, 20)],
    )
    assert (
        get_shuffle_write_bytes(spark) - bytes_after_merge
        < (bytes_after_merge - initial_bytes) / 10
    )


def test_compaction_during_read_does_not_duplicate_keys(
    spark, tmp_path, totals, monkeypatch
):
    writer, reader = (
        Changelog(spark, tmp_path, schemas.TOTALS, ["symbol"]) for _ in range(2)
    )
    for batch_id in range(2):
        writer.publish(totals(A=batch_id), batch_id)
    read_batches = reader.updates.read_batches

    def compact_then_read(*bounds):
        writer.compact()
        return read_batches(*bounds)

    monkeypatch.setattr(reader.updates, "read_batches", compact_then_read)
    assert_rows_equal(reader.read(), [("A", 1)])


def test_compaction_deletes_old_snapshots_only_from_current_run(
    spark, tmp_path, totals
):
    for batch_ids in ([0], range(1, 7)):
        table = Changelog(spark, tmp_path, schemas.TOTALS, ["symbol"], compact_every=1)
        for batch_id in batch_ids:
            table.publish(totals(A=batch_id), batch_id)
    snapshot_batches = sorted(
        path.parent.name for path in tmp_path.glob("compacted/*/version=*")
    )
    assert snapshot_batches == [f"batch={batch_id}" for batch_id in (0, 3, 4, 5, 6)]
    assert_rows_equal(table.read(2), [("A", 2)])


def test_stale_update_does_not_restore_deleted_key(spark, tmp_path):
    table = LeverageTable(spark, tmp_path)
    batches = [
        [
            make_log_record(5, "A", 0, None),
            make_log_record(6, "B", 0, 1.0),
            make_log_record(7, "C", 0, 1.0),
        ],
        [
            make_log_record(1, "A", 9, 2.0),
            make_log_record(2, "B", 9, None),
            make_log_record(8, "C", 0, 1.0),
        ],
    ]
    for batch_id in (0, 1, 1):
        table.merge(make_df(spark, batches[batch_id], schemas.LEVERAGE_LOG), batch_id)
        table.compact()
    assert_rows_equal(
        table.changes(1), [("B", 1.0, 1.0, "kept"), ("C", 1.0, 1.0, "updated")]
    )


def test_small_batches_merge_into_tables_above_broadcast_threshold(
    spark, tmp_path, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", 100)
    history_rows = [(f"S{i}", i * 30_000) for i in range(50)]
    new_rows = [("S7", 210_001), ("S9", 210_000), ("S9", 270_000)]
    tables = CountTables(spark, tmp_path / "counts")
    cleaned_log = cleaned_quote_log(spark, tmp_path / "cleaned")
    sessions = SessionTable(spark, tmp_path / "sessions")
    for batch_id, rows in enumerate([history_rows, new_rows, []]):
        sessions.merge(quotes(spark, *rows), batch_id)
        tables.merge(quotes(spark, *rows), batch_id)
        cleaned_log.append(quotes(spark, *rows), batch_id)
    assert not tables.totals.updates.is_small() and not cleaned_log.is_small()

    all_quotes_df = quotes(spark, *history_rows, *new_rows)
    assert_rows_equal(
        tables.totals.read(), collect_sorted_rows(count_totals(all_quotes_df))
    )
    assert_rows_equal(
        tables.windows.read(), collect_sorted_rows(count_windows(all_quotes_df))
    )
    assert_rows_equal(tables.totals.updates.read_batch(1), [("S7", 2), ("S9", 3)])
    assert_rows_equal(
        cleaned_log.read().select("symbol", "record_ms"), {*history_rows, *new_rows}
    )
    assert_rows_equal(
        sessions.read(),
        collect_sorted_rows(merge_spans(build_quote_spans(all_quotes_df))),
    )
    assert_rows_equal(
        tables.totals.read(wanted=make_df(spark, [("S7",)], "symbol string")),
        [("S7", 2)],
    )


def test_redelivered_record_publishes_no_update(spark, tmp_path):
    table = LeverageTable(spark, tmp_path)
    for batch_id in (0, 1):
        table.merge(
            make_df(spark, [make_log_record(1, "A", 0)], schemas.LEVERAGE_LOG), batch_id
        )
    assert_rows_equal(table.updates.read_batches().select("seq", "batch"), [(1, 0)])


def test_count_tables_stay_consistent_after_partial_merge(spark, tmp_path):
    tables = CountTables(spark, tmp_path)
    second_batch_df = quotes(spark, ("A", 1), ("A", 30_000))
    tables.merge(quotes(spark, ("A", 0)), 0)
    merge_load([tables.totals], second_batch_df, 2)
    assert_rows_equal(tables.report(), [("A", 0, 0, 1, 1)])
    tables.merge(second_batch_df, 2)
    tables.merge(second_batch_df, 2)
    assert_rows_equal(tables.report(), [("A", 0, 1, 2, 3), ("A", 30_000, 0, 1, 3)])
    with pytest.raises(ValueError, match="older"):
        tables.merge(second_batch_df, 1)


def test_expiry_removes_whole_windows_and_is_idempotent(spark, tmp_path):
    table = WindowTable(spark, tmp_path)
    table.merge(quotes(spark, ("A", 29_999), ("A", 30_000), ("B", DAY_MS + 5)), 0)
    for _ in range(2):
        table.expire()
        assert_rows_equal(
            table.records().select("symbol", "start_time"),
            [("A", 30_000), ("B", DAY_MS)],
        )


def test_evicted_live_windows_remain_published(spark, tmp_path):
    table = LiveWindowTable(spark, tmp_path, HOUR_MS, 2 * HOUR_MS)
    batches = [[0, HOUR_MS], [1, 2 * HOUR_MS, 2], [], [3, HOUR_MS + 1, 9 * HOUR_MS]]
    for batch_id, timestamps in enumerate(batches):
        table.merge(quotes(spark, *(("A", ts) for ts in timestamps)), batch_id)
    counts = dict(
        collect_sorted_rows(
            table.published().select(col("start_time") / HOUR_MS, "quote_count")
        )
    )
    assert counts == {0: 2, 1: 2, 2: 1, 9: 1}
    assert_rows_equal(table.records().select("start_time"), [(9 * HOUR_MS,)])


def test_late_quotes_merge_sessions_and_extend_session_start(spark, tmp_path):
    table = SessionTable(spark, tmp_path, gap_ms=10)
    table.merge(quotes(spark, ("A", 100), ("A", 120), ("A", 131), ("B", 100)), 0)
    assert table.read().count() == 4
    table.merge(quotes(spark, ("A", 110)), 1)
    table.compact()
    table.merge(quotes(spark, ("A", 90)), 2)
    assert_rows_equal(
        table.read(), [("A", 90, 120, 4), ("A", 131, 131, 1), ("B", 100, 100, 1)]
    )


def test_quote_arriving_one_year_late_updates_its_bar(spark, tmp_path):
    table = BarTable(spark, tmp_path)
    table.merge(
        quotes(spark, ("A", 10, 5.0), ("A", 20, 6.0), ("A", 365 * DAY_MS, 1.0)), 0
    )
    table.merge(quotes(spark, ("A", 5, 9.0), ("A", 15, 2.0)), 1)
    assert_rows_equal(
        table.bars().filter("start_time = 0"), [("A", 0, 9.0, 9.0, 2.0, 6.0, 4)]
    )


def test_schema_validation_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    drifted_schema = schemas.build_schema(schemas.ENVELOPE, leverage=schemas.STRING)
    write_parquet_file(table_path(tmp_path, "leverage_log"), [], drifted_schema)
    with pytest.raises(
        ValueError, match="symbol is missing.*leverage is string, not double"
    ):
        read_validated_table(spark, tmp_path, "leverage_log")
