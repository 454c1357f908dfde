"""Every job with a reference SQL query matches it on both typical and edge-case datasets."""

import importlib
import importlib.util

import pytest

from quoteloom.cli import get_available_jobs
from quoteloom.plans.inputs import replay_quote_log
from quoteloom.runtime import MAX_BATCH_ROWS_SETTING
from tests.comparing import assert_matches_sql, fetch_sql_rows


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS = {
    name: job for name, job in get_available_jobs().items() if _get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, data_dir):
    job = JOBS[name]
    assert_matches_sql(job(spark, data_dir), _get_reference_sql(job), data_dir)


@pytest.mark.parametrize("name", ["quote_stream_job", "stream_quote_sessions"])
def test_batch_size_limit_defers_rows_without_changing_results(
    spark, sample_dir, set_option, name
):
    set_option(MAX_BATCH_ROWS_SETTING, 1000)
    assert len(list(replay_quote_log(spark, sample_dir).deliveries())) == 5
    assert_matches_sql(
        JOBS[name](spark, sample_dir), _get_reference_sql(JOBS[name]), sample_dir
    )


@pytest.mark.parametrize("name", ["count_bursts", "feed_outages"])
def test_rare_events_match_reference_sql_on_high_volume_data(
    spark, name, larger_sample_dir
):
    job = JOBS[name]
    assert fetch_sql_rows(_get_reference_sql(job), larger_sample_dir)
    assert_matches_sql(
        job(spark, larger_sample_dir), _get_reference_sql(job), larger_sample_dir
    )


@pytest.mark.parametrize(
    "name", ["route_reconciliation", "window_count_changelog", "grace_period_sweep"]
)
def test_late_quotes_are_detected_when_window_lookup_exceeds_broadcast_threshold(
    spark, rough_dir, sliced, set_option, capsys, name
):
    set_option("spark.sql.autoBroadcastJoinThreshold", 3000)
    result_df = JOBS[name](spark, rough_dir)
    result_df.explain()
    assert "_first_closing" in capsys.readouterr().out
    assert_matches_sql(result_df, _get_reference_sql(JOBS[name]), rough_dir)
