"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from quoteloom.cli import get_available_jobs
from quoteloom.operators.posts import QUOTE_FEED, validate_and_deduplicate_posts
from quoteloom.plans.inputs import read_posts
from quoteloom.runtime import truncate_lineage, new_workspace_path
from quoteloom.tables.outputs import Outputs
from tests.building import quotes


@pytest.fixture
def explain(capsys, set_option):
    set_option("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir, explain):
    return lambda name: explain(get_available_jobs()[name](spark, sample_dir))


def test_window_counts_prune_columns_and_preaggregate_before_single_shuffle(plan_of):
    plan = plan_of("window_counts")
    assert (
        "ReadSchema: struct<record_key:string,record_ms:bigint,trade_value:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(record_key), IsNotNull(trade_value)]" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_small_leverage_table_is_broadcast_without_shuffling_quotes(plan_of):
    assert re.findall(r"\w*Exchange", plan_of("enrich_latest")) == ["BroadcastExchange"]


@pytest.mark.parametrize(
    "name", ["enrich_latest", "leverage_lookup", "window_range_fetch"]
)
def test_large_table_uses_salted_join_instead_of_broadcast(plan_of, as_if_large, name):
    plan = plan_of(name)
    assert "Broadcast" not in plan and "CartesianProduct" not in plan
    assert re.search(r"SortMergeJoin \[[^\]]*_salt", plan)


@pytest.mark.parametrize(
    "name",
    [
        "enrich_asof",
        "late_quotes",
        "total_count_changelog",
        "window_count_changelog",
        "leverage_history",
        "interval_count",
        "interval_edge_error",
    ],
)
def test_ordered_windows_are_partitioned_by_slice_and_run_in_jvm(
    plan_of, as_if_large, name
):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|NestedLoop|CartesianProduct|Python", plan)


@pytest.mark.parametrize(
    "name", ["feed_outages", "trailing_count_series", "smoothed_quote_rate"]
)
def test_time_series_windows_are_partitioned_by_time_block(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("SinglePartition|NestedLoop|CartesianProduct|Python", plan)


def test_late_quote_detection_does_not_shuffle_on_time_quotes(plan_of):
    assert "quote_log" not in plan_of("late_quotes")


def test_posts_are_parsed_before_shuffle(spark, sample_dir, explain):
    validated_df = validate_and_deduplicate_posts(
        read_posts(spark, sample_dir, QUOTE_FEED), QUOTE_FEED
    )
    after_shuffle, before_shuffle = explain(validated_df).split("Exchange")
    assert "from_json" in before_shuffle and "from_json" not in after_shuffle
    assert validated_df.filter("reason IS NULL AND body IS NOT NULL").isEmpty()


def test_count_query_filters_are_pushed_down_to_table_scan(spark, tmp_path, explain):
    outputs = Outputs(spark, tmp_path)
    batch_df = quotes(spark, ("A", 0))
    for batch_id in range(2):
        outputs.route(outputs.leverage.enrich(batch_df), batch_id)
        outputs.totals.merge(batch_df, batch_id)
        outputs.windows.merge(batch_df, batch_id)
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", explain(outputs.count_reply("A", 1, 60_000))
    )[1]
    assert (
        "EqualTo(symbol,A)" in pushed_filters
        and "LessThanOrEqual(start_time,60000)" in pushed_filters
    )


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert truncate_lineage(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_workspace_path(spark, "job").startswith(checkpoint_dir)
