"""Tests for batch job outputs and idempotent reruns."""

import json
import math

import pytest

from quoteloom.cli import get_available_jobs
from quoteloom.plans import counts, enrichment, intervals, leverage, leverage_sql
from quoteloom.plans.inputs_sql import LOG_CTES, POST_CTES
from quoteloom.tables.leverage import LeverageTable
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.mark.parametrize(
    "name",
    [
        "quote_ingest",
        "quote_backfill_job",
        "leverage_service_job",
        "leverage_table_merge",
        "count_tables_merge",
        "window_retention",
        "daily_symbol_summary",
    ],
)
def test_rerun_with_same_output_dir_is_idempotent(spark, sample_dir, tmp_path, name):
    job = get_available_jobs()[name]
    first_run_rows = collect_sorted_rows(job(spark, sample_dir, str(tmp_path)))
    assert first_run_rows
    assert_rows_equal(job(spark, sample_dir, str(tmp_path)), first_run_rows)


@pytest.mark.parametrize(
    "name", ["leverage_table_merge", "count_tables_merge", "window_retention"]
)
def test_rejects_new_input_with_reused_load_id(
    spark, sample_dir, rough_dir, tmp_path, name
):
    job = get_available_jobs()[name]
    job(spark, sample_dir, str(tmp_path))
    with pytest.raises(
        ValueError, match="had other rows; new ones need a load_id above"
    ):
        job(spark, rough_dir, str(tmp_path))
    symbols = {
        row.symbol for row in job(spark, rough_dir, str(tmp_path), load_id=2).collect()
    }
    assert symbols & {"𝒜", "true", "L" * 300}


def test_lookback_ending_mid_window_counts_entire_window(spark, larger_sample_dir):
    now_ms = 1_709_670_720_000
    expected_sql = f"""
        WITH {LOG_CTES} SELECT symbol, count(*) AS quote_count FROM quotes
        WHERE start_time BETWEEN {now_ms} - 18000000 AND {now_ms} GROUP BY 1"""
    actual_df = intervals.trailing_count(spark, larger_sample_dir, now_ms=now_ms)
    assert_matches_sql(
        actual_df.select("symbol", "quote_count"), expected_sql, larger_sample_dir
    )


def test_each_record_is_routed_or_quarantined_exactly_once(spark, sample_dir, tmp_path):
    enrichment.routed_sinks(spark, sample_dir, str(tmp_path))
    output_dirs = [*tmp_path.glob("routed/*/topic=*"), tmp_path / "quarantine"]
    assert len(output_dirs) == 4
    written_seqs = [
        seq
        for path in output_dirs
        for seq in collect_sorted_rows(spark.read.parquet(str(path)).select("seq"))
    ]
    assert sorted(written_seqs) == fetch_sql_rows(
        "SELECT seq FROM quote_log ORDER BY seq", sample_dir
    )


def test_rollup_writes_complete_json_records_partitioned_by_width(
    spark, sample_dir, tmp_path
):
    rollup_df = counts.window_rollup(spark, sample_dir, str(tmp_path))
    files = tmp_path.glob("rollup/*/width=86400000/part-*")
    documents = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    rows = [[document[name] for name in rollup_df.columns] for document in documents]
    assert_rows_equal(rollup_df.filter("width_ms = 86400000"), rows)


def test_leverage_service_returns_price_as_of_request_time(spark, data_dir, tmp_path):
    replies_df = leverage.leverage_service_job(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        replies_df.drop("reply"), leverage_sql.LEVERAGE_AT_REQUEST_TIME, data_dir
    )
    for symbol, price, reply in collect_sorted_rows(
        replies_df.select("symbol", "leverage", "reply")
    ):
        assert json.loads(reply) == {"symbol": symbol, "leverage": price}
    latest_leverage_sql = f"""
        WITH {POST_CTES} SELECT symbol, arg_max(leverage, record_ms) FROM posted_changes GROUP BY 1"""
    leverage_df = LeverageTable(spark, tmp_path / "leverage").live()
    assert_rows_equal(
        leverage_df.select("symbol", "leverage"),
        fetch_sql_rows(latest_leverage_sql, data_dir),
    )


def test_lookup_replies_use_payload_symbol(spark, data_dir):
    replies = dict(collect_sorted_rows(leverage.leverage_report(spark, data_dir)))
    expected_rows = fetch_sql_rows(leverage_sql.LEVERAGE_LOOKUP, data_dir)
    assert len(replies) == len(expected_rows)
    for request_id, _, symbol, price in expected_rows:
        json_price = price if math.isfinite(price) else json.dumps(price)
        assert json.loads(replies[request_id]) == {
            "symbol": symbol,
            "leverage": json_price,
        }


def test_count_requests_without_lookback_are_quarantined(spark, rough_dir, tmp_path):
    intervals.count_service_job(spark, rough_dir, str(tmp_path))
    expected_sql = (
        "SELECT DISTINCT request_id FROM count_requests WHERE past_minutes IS NULL"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "request_id"
    )
    assert_matches_sql(quarantined_df, expected_sql, rough_dir)
