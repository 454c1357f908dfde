"""Tests for streaming job restarts, crash recovery and continuous operation."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from quoteloom import schemas
from quoteloom.defaults import (
    APPL_TOPIC,
    DAY_MS,
    DEFAULT_TOPIC,
    GOOGL_TOPIC,
    TOTALS_TOPIC,
    WINDOWS_TOPIC,
)
from quoteloom.jobs.backfill import Backfill
from quoteloom.plans import counts, counts_sql, enrichment
from quoteloom.plans.inputs_sql import LOG_CTES
from quoteloom.settings import Settings
from quoteloom.sources.inputs import read_file_stream, table_path
from quoteloom.streaming.application import (
    run_from_logs,
    run_from_posts,
    start_from_logs,
    start_from_topics,
)
from quoteloom.streaming.counts import start_watermarked_windows
from quoteloom.streaming.enrichment import (
    enrich_batch_asof,
    start_leverage_table,
    start_routing,
    start_wire_routing,
)
from quoteloom.streaming.replay import IMMEDIATE_TRIGGER, Replay
from quoteloom.streaming.runner import running, wait_for
from quoteloom.tables.counts import LiveWindowTable
from quoteloom.tables.leverage import BY_PUBLISH_TIME, LeverageTable
from quoteloom.tables.outputs import Outputs
from tests.avro_by_hand import (
    double_bytes,
    encode_header,
    long_bytes,
    optional,
    encode_quote,
    encode_string,
)
from tests.building import (
    add_stream_file,
    make_df,
    make_log_record,
    quotes,
    write_parquet_file,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows, fetch_sql_rows


@pytest.fixture
def folders(tmp_path) -> list[str]:
    """Return the quote input, leverage input, output and checkpoint directories."""
    return [
        str(tmp_path / name) for name in ("quotes", "leverage", "output", "progress")
    ]


def _write_input_files(
    folders: list[str], quote_rows: list[tuple], leverage_rows: list[tuple]
) -> None:
    add_stream_file(folders[0], quote_rows, schemas.QUOTE_LOG)
    add_stream_file(folders[1], leverage_rows, schemas.LEVERAGE_LOG)


def _delete_last_commits(checkpoint_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between write and commit."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


@contextmanager
def _expect_write_failure(dataset: str) -> Iterator[None]:
    """Make writes to the given dataset fail and assert that the block raises that error."""

    def patch_write(write):
        def write_or_fail(writer: DataFrameWriter, path: str) -> None:
            if f"/{dataset}/" in path:
                raise OSError("storage is down")
            write(writer, path)

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="storage is down"
    ):
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, patch_write(getattr(DataFrameWriter, name))
            )
        yield


def test_restart_resumes_from_checkpoint_and_replay_is_idempotent(spark, folders):
    first_batch = [
        make_log_record(1, "APPL", 0),
        make_log_record(2, None, 0),
        make_log_record(3, "X", DAY_MS),
    ]
    _write_input_files(folders, first_batch, [make_log_record(1, "APPL", 0, 2.0)])
    run_from_logs(spark, *folders)
    _write_input_files(
        folders, [make_log_record(4, "APPL", 1)], [make_log_record(2, "APPL", 0, 3.0)]
    )
    rows_before_replay = collect_sorted_rows(run_from_logs(spark, *folders).content())

    _delete_last_commits(folders[3])
    assert_rows_equal(run_from_logs(spark, *folders).content(), rows_before_replay)
    assert_rows_equal(run_from_logs(spark, *folders).content(), rows_before_replay)

    _write_input_files(
        folders,
        [make_log_record(5, "APPL", DAY_MS)],
        [make_log_record(3, "APPL", 0, None)],
    )
    outputs = run_from_logs(spark, *folders)
    assert_rows_equal(
        outputs.routed.read().select("seq", "leverage", "topic"),
        [
            (1, 2.0, APPL_TOPIC),
            (3, None, DEFAULT_TOPIC),
            (4, 3.0, APPL_TOPIC),
            (5, None, APPL_TOPIC),
        ],
    )
    assert_rows_equal(
        outputs.totals.updates.read(), [("APPL", 1), ("APPL", 2), ("APPL", 3), ("X", 1)]
    )
    assert_rows_equal(
        outputs.windows.published().drop("end_time"),
        [("APPL", 0, 1), ("X", DAY_MS, 1), ("APPL", DAY_MS, 1)],
    )
    assert_rows_equal(
        outputs.quarantine.read().select("seq", "reason"), [(2, "no_key")]
    )


@pytest.mark.parametrize(
    "dataset", ["quote_log", "routed", "count-total-by-symbol-topic/updates"]
)
def test_crash_between_output_writes_causes_no_data_loss_or_duplicates(
    spark, folders, dataset
):
    def make_post(post_id: int, **fields) -> tuple:
        return post_id, post_id, json.dumps({"symbol": "googl", **fields})

    add_stream_file(
        folders[0], [make_post(2, tradeValue=5), make_post(3)], schemas.POSTS
    )
    add_stream_file(folders[1], [make_post(1, leverage=7)], schemas.POSTS)
    with _expect_write_failure(dataset):
        run_from_posts(spark, *folders)

    add_stream_file(
        folders[0],
        [make_post(2, tradeValue=5), make_post(4, tradeValue=6)],
        schemas.POSTS,
    )
    outputs = run_from_posts(spark, *folders)
    routed_df = outputs.routed.read().select("seq", "trade_value", "leverage", "topic")
    assert_rows_equal(
        routed_df, [(2, 5.0, 7.0, GOOGL_TOPIC), (4, 6.0, 7.0, GOOGL_TOPIC)]
    )
    assert_rows_equal(outputs.totals.published(), [("googl", 2)])
    assert_rows_equal(outputs.windows.published(), [("googl", 0, 30_000, 2)])


@pytest.mark.parametrize("dataset", ["routed", TOTALS_TOPIC, WINDOWS_TOPIC])
def test_readers_never_see_partial_backfill_or_batch(spark, folders, dataset):
    def read_visible_counts() -> tuple:
        outputs = Outputs(spark, folders[2])
        count = json.loads(outputs.count_reply("A", 1, 0).first().reply)["count"]
        return count, sorted(
            row.quote_count or 0 for row in outputs.content().collect()
        )

    history_df = make_df(spark, [make_log_record(1, "A", 0)], schemas.QUOTE_LOG)
    leverage_df = make_df(
        spark, [make_log_record(1, "A", 0, 2.0)], schemas.LEVERAGE_LOG
    )
    backfill = Backfill(spark, folders[2])
    backfill.run(history_df, leverage_df)
    with _expect_write_failure(dataset):
        backfill.run(history_df.union(history_df), leverage_df)
    _write_input_files(folders, [make_log_record(2, "A", 0)], [])
    with _expect_write_failure(dataset):
        run_from_logs(spark, *folders)
    assert read_visible_counts() == (1, [0, 1, 1])

    outputs = run_from_logs(spark, *folders)
    assert read_visible_counts() == (2, [0, 0, 2, 2])
    assert json.loads(outputs.leverage_reply("A").first().reply)["leverage"] == 2.0


def test_tables_are_queryable_while_service_is_running(spark, folders):
    now_ms = time.time_ns() // 1_000_000
    _write_input_files(folders, [], [])
    quote_stream = read_file_stream(spark, folders[0], schemas.QUOTE_LOG)
    leverage_stream = read_file_stream(spark, folders[1], schemas.LEVERAGE_LOG)
    queries = start_from_logs(
        quote_stream,
        leverage_stream,
        Outputs(spark, folders[2]),
        folders[3],
        "200 milliseconds",
    )
    reader = Outputs(spark.newSession(), folders[2])
    try:
        for seq in (1, 2):
            record = make_log_record(seq, "A", now_ms, float(seq))
            _write_input_files(folders, [record], [record])
            for query in queries:
                query.processAllAvailable()
            assert (
                json.loads(reader.leverage_reply("A").first().reply)["leverage"] == seq
            )
            assert (
                json.loads(reader.count_reply("A", 300).first().reply)["count"] == seq
            )
    finally:
        for query in queries:
            query.stop()


def test_skipped_records_retain_payload_and_reason(spark):
    # The corrupt payloads are synthetic test data.
    valid_payload = encode_quote(2, "other", 1.5, None)
    rows = [
        (1, "A", 0, valid_payload),
        (2, None, 0, valid_payload),
        (3, "A", 0, valid_payload[:-1]),
        (4, "A", 0, None),
    ]
    replay = Replay("seq", cuts=[3], quotes=make_df(spark, rows, schemas.ENCODED_LOG))
    outputs = Outputs(spark, replay.output_dir)
    replay.play(start_wire_routing, outputs)
    assert_rows_equal(outputs.routed.read().select("seq", "symbol"), [(1, "A")])
    assert_rows_equal(
        outputs.skipped_quotes.read_batches().select("payload", "reason", "batch"),
        [
            (valid_payload, "no_key", 0),
            (valid_payload[:-1], "bad_record", 1),
            (None, "no_payload", 1),
        ],
    )


def test_processes_encoded_topics_and_retries_failed_send_on_restart(spark, folders):
    # The corrupt payloads are synthetic test data.
    def encode_leverage(value: float) -> bytes:
        return encode_header(4) + encode_string("A") + double_bytes(value)

    outputs = Outputs(spark, folders[2])
    sent_messages = []

    def run_service(send) -> None:
        streams = (
            read_file_stream(spark, folder, schemas.ENCODED_LOG)
            for folder in folders[:2]
        )
        wait_for(*start_from_topics(*streams, outputs, send, folders[3]))

    def raise_broker_error(messages_df, batch_id: int) -> None:
        raise OSError("the broker is down")

    quote_payload = encode_quote(1, "other", 1.5, None)
    quote_rows = [
        (1, "APPL", 5, quote_payload),
        (2, "B", 30_000, quote_payload),
        (3, "B", 0, quote_payload[:-1]),
    ]
    changes = [
        ("APPL", encode_leverage(2.0)),
        ("APPL", encode_leverage(3.0)[:-1]),
        ("B", encode_leverage(4.0)),
        ("B", None),
    ]
    leverage_rows = [
        (seq, key, 0, payload) for seq, (key, payload) in enumerate(changes)
    ]
    add_stream_file(folders[0], quote_rows, schemas.ENCODED_LOG)
    add_stream_file(
        folders[1],
        [*leverage_rows, (4, None, 0, encode_leverage(5.0))],
        schemas.ENCODED_LOG,
    )
    with pytest.raises(Exception, match="the broker is down"):
        run_service(raise_broker_error)
    add_stream_file(
        folders[1], [(5, "APPL", 0, encode_leverage(9.0))], schemas.ENCODED_LOG
    )
    run_service(
        lambda messages_df, _: sent_messages.extend(collect_sorted_rows(messages_df))
    )

    expected_messages = []
    expected_quotes = [("APPL", APPL_TOPIC, 2.0, 0), ("B", DEFAULT_TOPIC, None, 30_000)]
    for symbol, topic, leverage, start_ms in expected_quotes:
        window_bytes = encode_string(symbol) + b"".join(
            map(long_bytes, (start_ms, start_ms + 30_000, 1))
        )
        expected_messages += [
            (
                topic,
                symbol,
                encode_quote(3, symbol, 1.5, None) + optional(double_bytes, leverage),
            ),
            (TOTALS_TOPIC, symbol, bytes(7) + b"\1"),
            (WINDOWS_TOPIC, symbol, encode_header(5) + window_bytes),
        ]
    assert sent_messages == sorted(expected_messages)
    skipped_df = outputs.skipped_leverage.read().union(outputs.skipped_quotes.read())
    expected_reasons = [(1, "bad_record"), (3, "bad_record"), (4, "no_key")]
    assert_rows_equal(skipped_df.select("seq", "reason"), expected_reasons)


@pytest.mark.parametrize(("single_log", "counted"), [(True, []), (False, [("A", 1)])])
def test_offsets_determine_lateness_only_in_single_log_mode(
    spark, folders, single_log, counted
):
    for rows in (
        [make_log_record(1, "B", DAY_MS), make_log_record(2, "A", 0)],
        [make_log_record(3, "A", 0)],
    ):
        _write_input_files(folders, rows, [])
        outputs = run_from_logs(
            spark, *folders, settings=Settings(single_log=single_log)
        )
    assert_rows_equal(
        outputs.windows.published().select("symbol", "quote_count"),
        [*counted, ("B", 1)],
    )


def test_late_quote_uses_leverage_known_on_arrival(spark, tmp_path):
    table = LeverageTable(spark, tmp_path, BY_PUBLISH_TIME)
    table.merge(
        make_df(spark, [make_log_record(1, "A", 100, 2.0)], schemas.LEVERAGE_LOG), 0
    )
    changes_df = make_df(
        spark, [make_log_record(2, "A", 200, 3.0)], schemas.LEVERAGE_LOG
    )
    enriched_df = enrich_batch_asof(
        quotes(spark, ("A", 50), ("A", 199), ("A", 200)), changes_df, table, 1
    )
    assert_rows_equal(
        enriched_df.select("record_ms", "leverage"), [(50, 2.0), (199, 2.0), (200, 3.0)]
    )


def test_live_enrichment_never_uses_future_leverage(spark, data_dir):
    enriched_rows = enrichment.stream_enrich_live(spark, data_dir, batches=5).collect()
    valid_quotes_sql = f"WITH {LOG_CTES} SELECT seq FROM quotes ORDER BY seq"
    assert sorted((row.seq,) for row in enriched_rows) == fetch_sql_rows(
        valid_quotes_sql, data_dir
    )
    changes_sql = (
        "SELECT record_ms, record_key, leverage FROM leverage_log ORDER BY seq"
    )
    changes = fetch_sql_rows(changes_sql, data_dir)
    batch_ids = {row.batch for row in enriched_rows}
    assert len(batch_ids) > 1
    for batch_id in batch_ids:
        batch_rows = [row for row in enriched_rows if row.batch == batch_id]
        earliest_ms = min(row.record_ms for row in batch_rows)
        # The table must contain all changes up to some cutoff before the batch's first quote.
        cutoffs = {earliest_ms} | {ts for ts, *_ in changes if ts < earliest_ms}
        snapshots = [
            {key: value for ts, key, value in changes if ts < cutoff}
            for cutoff in cutoffs
        ]
        actual = [repr(row.leverage) for row in batch_rows]
        assert actual in [
            [repr(snapshot.get(row.symbol)) for row in batch_rows]
            for snapshot in snapshots
        ]


def test_quote_routing_continues_while_leverage_query_is_stopped(spark, folders):
    _write_input_files(folders, [], [make_log_record(1, "A", 0, 1.0)])
    outputs = Outputs(spark, folders[2])
    quote_stream = read_file_stream(spark, folders[0], schemas.QUOTE_LOG)
    leverage_stream = read_file_stream(spark, folders[1], schemas.LEVERAGE_LOG)
    with running(
        start_routing(quote_stream, outputs, f"{folders[3]}/quotes", IMMEDIATE_TRIGGER)
    ) as routing_query:
        for seq in (2, 3):
            wait_for(
                start_leverage_table(
                    leverage_stream, outputs.leverage, f"{folders[3]}/leverage"
                )
            )
            _write_input_files(
                folders,
                [make_log_record(seq, "A", 0)],
                [make_log_record(seq, "A", 0, float(seq))],
            )
            routing_query.processAllAvailable()
    assert_rows_equal(
        outputs.routed.read().select("seq", "leverage"), [(2, 1.0), (3, 2.0)]
    )


def test_file_backlog_is_processed_in_bounded_batches(spark, folders):
    for seq in (1, 2):
        _write_input_files(folders, [make_log_record(seq, "A", 0)], [])
    outputs = run_from_logs(spark, *folders, settings=Settings(max_batch_bytes=1))
    assert_rows_equal(outputs.totals.updates.read_batches(), [("A", 1, 0), ("A", 2, 1)])


def test_watermark_drops_only_late_quotes(spark, rough_dir):
    def index_by_window(rows: list[tuple]) -> dict:
        return {row[:3]: row[3] for row in rows}

    actual_counts = index_by_window(
        collect_sorted_rows(counts.stream_watermark_counts(spark, rough_dir, batches=8))
    )
    on_time_counts = index_by_window(
        fetch_sql_rows(counts_sql.STREAM_WINDOW_COUNTS, rough_dir)
    )
    all_counts = index_by_window(fetch_sql_rows(counts_sql.WINDOW_COUNTS, rough_dir))
    assert actual_counts.keys() <= all_counts.keys()
    assert all(
        on_time_counts.get(key, 0) <= actual_counts.get(key, 0) <= all_counts[key]
        for key in all_counts
    )
    assert sum(actual_counts.values()) < sum(all_counts.values())


@pytest.mark.parametrize(("idle_batches", "counted"), [(False, 4), (True, 3)])
def test_watermark_lags_by_one_batch(spark, set_option, idle_batches, counted):
    # On an idle stream, a no-data micro-batch covers the lag, so no late quote is counted.
    set_option("spark.sql.streaming.noDataMicroBatches.enabled", idle_batches)
    events = [("A", 0), ("B", DAY_MS - 1), ("A", 1), ("A", 2), ("B", DAY_MS), ("A", 3)]
    events += [("A", 4), ("A", 30_000)]
    log_df = make_df(
        spark,
        [make_log_record(seq, *event) for seq, event in enumerate(events)],
        schemas.QUOTE_LOG,
    )
    replay = Replay("seq", cuts=range(1, 7), quotes=log_df)
    windows = LiveWindowTable(spark, replay.output_dir)
    replay.play_live(start_watermarked_windows, windows)
    expected = [
        ("A", 0, counted),
        ("A", 30_000, 1),
        ("B", DAY_MS - 30_000, 1),
        ("B", DAY_MS, 1),
    ]
    assert_rows_equal(windows.published().drop("end_time"), expected)


def test_each_small_input_runs_one_batch_with_few_partitions(
    spark, tmp_path, set_option, monkeypatch
):
    set_option("spark.sql.shuffle.partitions", 16)
    events = [("A", 0), ("B", DAY_MS), ("A", 1), ("B", 2 * DAY_MS)]
    path = table_path(tmp_path, "quote_log")
    write_parquet_file(
        path,
        [make_log_record(seq, *event) for seq, event in enumerate(events)],
        schemas.QUOTE_LOG,
    )
    replay = Replay("seq", cuts=[1, 2, 3], quotes=spark.read.parquet(path))
    monkeypatch.setattr(counts, "replay_quote_log", lambda *_: replay)
    actual_df = counts.stream_watermark_counts(spark, str(tmp_path))
    assert_rows_equal(
        actual_df.drop("end_time"),
        [("A", 0, 1), ("B", DAY_MS, 1), ("B", 2 * DAY_MS, 1)],
    )
    checkpoint_dir = Path(replay.progress_dir)
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 4
    assert len(list(checkpoint_dir.glob("state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "true"


def test_start_fails_when_existing_output_has_no_checkpoint(spark, folders):
    _write_input_files(folders, [], [make_log_record(1, "A", 0)])
    Outputs(spark, folders[2]).leverage.merge(
        make_df(spark, [], schemas.LEVERAGE_LOG), 0
    )
    with pytest.raises(ValueError, match="was not written from"):
        run_from_logs(spark, *folders)
