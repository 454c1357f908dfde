"""Batch cost does not grow with table history, and maintenance deletes only eligible files."""

from pathlib import Path

import pytest

from quoteloom import cli, schemas
from quoteloom.defaults import DAY_MS
from quoteloom.operators.joins import split_by_bloom_filter
from quoteloom.plans import counts
from quoteloom.sources import buckets
from quoteloom.tables.counts import WindowTable
from quoteloom.tables.prices import BarTable
from quoteloom.tables.sessions import SessionTable
from quoteloom.tables.stores import QuoteStores, cleaned_quote_log
from tests.building import add_stream_file, make_df, make_log_record, quotes
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.measuring import get_shuffle_write_bytes


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Track the data directories that bucketed logs read during the test."""
    opened_paths = []
    read_parts = buckets.BucketedLog._read_parts

    def track_read(log: buckets.BucketedLog, paths: list[str]):
        opened_paths.extend(paths)
        return read_parts(log, paths)

    monkeypatch.setattr(buckets.BucketedLog, "_read_parts", track_read)
    return opened_paths


@pytest.fixture
def stores(spark, tmp_path) -> QuoteStores:
    stores = QuoteStores(spark, str(tmp_path))
    for batch_id, timestamps in enumerate([[0, 2 * DAY_MS], [0, 2 * DAY_MS + 1]]):
        rows = [
            make_log_record(10 * batch_id + seq, "A", ts)
            for seq, ts in enumerate(timestamps)
        ]
        stores.merge(make_df(spark, rows, schemas.QUOTE_LOG), batch_id)
    return stores


@pytest.mark.parametrize("table_at", [BarTable, SessionTable, cleaned_quote_log])
def test_late_quote_after_200_batches_reads_few_directories(
    spark, tmp_path, opened, table_at
):
    # Writing 200 batches would take minutes, so create empty directories for one batch per day.
    for batch_id in range(200):
        write_name = f"{batch_id:012d}_changes_0"
        bucket = batch_id * DAY_MS // buckets.BUCKET_MS
        for subdir in (
            f"data/{write_name}/bucket={bucket}",
            f"index/{bucket}/{write_name}",
            f"commits/{write_name}",
        ):
            (tmp_path / subdir).mkdir(parents=True)
    table = table_at(spark, str(tmp_path))
    write_batch = table.append if table_at is cleaned_quote_log else table.merge
    write_batch(quotes(spark, ("A", 197 * DAY_MS + 10**6), ("A", 200 * DAY_MS)), 200)
    assert 1 <= len(opened) <= 3
    assert table.read_batch(200).count() == 2


@pytest.mark.parametrize("table_at", [BarTable, WindowTable, cleaned_quote_log])
def test_small_late_batch_does_not_shuffle_full_history(
    spark, tmp_path, set_option, table_at
):
    def make_batch(ids_df):
        columns = (
            "string(id) symbol",
            "id record_ms",
            "id + 1D trade_value",
            "id trade_time",
        )
        return ids_df.selectExpr("id seq", *columns)

    set_option("spark.sql.autoBroadcastJoinThreshold", 10_000)
    table = table_at(spark, str(tmp_path))
    write_batch = table.append if table_at is cleaned_quote_log else table.merge
    write_batch(make_batch(spark.range(60_000)), 0)
    initial_bytes = get_shuffle_write_bytes(spark)
    table.records().repartition("symbol").write.save(format="noop", mode="append")
    bytes_after_shuffle = get_shuffle_write_bytes(spark)
    write_batch(
        make_batch(spark.range(60_000, 62_000).union(spark.range(59_999, 0, -60))), 1
    )
    table.compact()
    assert (
        get_shuffle_write_bytes(spark) - bytes_after_shuffle
        < (bytes_after_shuffle - initial_bytes) / 3
    )
    assert table.read().count() == 62_000
    if table_at is not cleaned_quote_log:
        assert_rows_equal(
            table.read().groupBy("quote_count").count(), [(1, 61_000), (2, 1000)]
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", 10_000)
    facts_df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    key_predicate = "key IS NULL OR key % 25 = 0"
    candidates_df, unmatched_df = split_by_bloom_filter(
        facts_df, facts_df.filter(key_predicate)
    )
    assert candidates_df.filter(key_predicate).count() == 2000
    assert candidates_df.count() == 50_000 - unmatched_df.count() < 3000


def test_hot_bucket_is_compacted_during_ingestion(spark, tmp_path, opened, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_WRITES_PER_BUCKET", 2)
    table = BarTable(spark, str(tmp_path))
    for batch_id in range(4):
        opened.clear()
        table.merge(quotes(spark, ("A", batch_id, batch_id + 1.0)), batch_id)
        assert len(opened) <= 3
    assert_rows_equal(table.bars(), [("A", 0, 1.0, 4.0, 1.0, 4.0, 4)])
    assert len(list(tmp_path.glob("data/*/bucket=*"))) == 4


def test_failed_maintenance_preserves_data_and_retry_completes_cleanup(
    stores, tmp_path, monkeypatch
):
    def raise_storage_error(*_) -> None:
        raise OSError("storage is down")

    (tmp_path / "bars" / "_notes.txt").write_text("not the table's")
    expected_sessions = collect_sorted_rows(stores.sessions.read())
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(stores.sessions, "_buckets_in", raise_storage_error)
        stores.maintain()
    assert_rows_equal(stores.sessions.read(), expected_sessions)

    assert stores.maintain() == []
    expected = {"totals": (1, 4), "windows": (1, 2), "bars": (2, 4), "sessions": (2, 4)}
    expected["first_arrivals"] = (3, 3)
    assert_rows_equal(
        stores.inventory(), [(store, "A", *sizes) for store, sizes in expected.items()]
    )
    assert (tmp_path / "bars" / "_notes.txt").exists()


def test_maintain_command_lists_but_keeps_superseded_data_from_other_runs(
    spark, stores, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    data_files = set(tmp_path.rglob("part-*"))
    assert cli.main(["maintain", f"--output-dir={tmp_path}"]) == 0
    assert data_files <= set(tmp_path.rglob("part-*"))
    active_dirs = set(tmp_path.glob("first_arrivals/data/*/bucket=0"))
    superseded_dirs = {file.parent for file in data_files} - active_dirs
    assert set(map(Path, capsys.readouterr().out.split())) == superseded_dirs


def test_stream_runs_periodic_store_maintenance(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    for seq in (1, 2):
        add_stream_file(
            f"{tmp_path}/quotes", [make_log_record(seq, "A", seq)], schemas.QUOTE_LOG
        )
    dir_args = [
        f"--{name}-dir={tmp_path}/{name}" for name in ("quotes", "progress", "output")
    ]
    assert (
        cli.main(["stores", *dir_args, "--maintain-every=2", "--set=max_batch_bytes=1"])
        == 0
    )
    inventory_df = QuoteStores(spark, f"{tmp_path}/output").inventory()
    assert_rows_equal(
        inventory_df.select("stored_rows", "quote_count"), [(1, 2)] * 4 + [(2, 2)]
    )
    assert [path.name for path in tmp_path.glob("output/totals/updates/*")] == [
        "batch=1"
    ]


def test_expired_windows_are_deleted_from_storage(spark, sample_dir, tmp_path):
    retained_rows = collect_sorted_rows(
        counts.window_retention(spark, sample_dir, str(tmp_path))
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), retained_rows
    )
