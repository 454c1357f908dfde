"""Running aggregates and joins stay correct and balanced under key or timestamp skew."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, repeat, spark_partition_id, when

from quoteloom.operators.joins import (
    fits_broadcast,
    lookup_join,
    narrow_to,
    salted_join,
)
from quoteloom.operators.ordered import SlicedOrder, asof_join
from quoteloom.operators.slices import (
    MAX_SLICES,
    MIN_SLICE_ROWS_SETTING,
    key_hash,
    choose_slice_count,
    compute_split_points,
    with_slice,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("sliced")


def _generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (
            rng.choice(["hot", "hot", "warm", f"rare{rng.randrange(40)}"]),
            seq,
            rng.choice(values),
        )
        for seq in range(count)
        for values in [[None] * 30 + [rng.randrange(-99, 99)]]
    ]


@pytest.mark.parametrize("count", [0, 1, 3, 2000])
def test_running_aggregates_match_sequential_reference(spark, count):
    rows = _generate_skewed_rows(count)
    sum_by_key = Counter()
    max_by_key = {}
    expected = []
    for key, seq, value in rows:
        sum_by_key[key] += value or 0
        expected.append((key, seq, value, sum_by_key[key], max_by_key.get(key)))
        if value is not None:
            max_by_key[key] = max(value, max_by_key.get(key, value))
    df = make_df(spark, rows, "key string, seq long, value long")
    order = SlicedOrder.fit(df, ["key"], ["seq"])
    summed_df = order.running_sum(df, col("value"), "total")
    assert_rows_equal(order.earlier_max(summed_df, col("value"), "peak"), expected)


def test_running_sum_is_independent_of_slice_boundaries(spark):
    df = make_df(spark, _generate_skewed_rows(500), "key string, seq long, value long")
    results = [
        collect_sorted_rows(
            SlicedOrder.fit(sample_df, ["key"], ["seq"]).running_sum(
                df, lit(1), "number"
            )
        )
        for sample_df in (df, df.filter("seq < 20"), df.limit(0))
    ]
    assert results[0] == results[1] == results[2]


def test_slices_are_balanced_under_timestamp_skew(spark):
    is_hot = col("id") % 3 == 0
    df = spark.range(60_000).select(
        when(is_hot, -1).otherwise(col("id") % 500).alias("key"),
        when(is_hot, 0).otherwise(col("id")).alias("time"),
        "id",
    )
    sort_key = array(key_hash(["key"]), "time", "id")
    split_points = compute_split_points(df, sort_key)
    sizes = dict(
        collect_sorted_rows(
            with_slice(df, sort_key, split_points, "slice").groupBy("slice").count()
        )
    )
    assert sorted(sizes) == list(range(len(split_points) + 1))
    assert max(sizes.values()) < 60_000 / 8


def test_asof_join_selects_latest_change_at_or_before_row_time(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaab?"), rng.randrange(12), seq) for seq in range(600)]
    changes = [
        (rng.choice("aabc"), rng.randrange(2, 12), seq, rng.choice([None, seq]))
        for seq in range(25)
    ]

    def get_change_asof(key: str, time: int) -> tuple:
        candidates = [
            change[1:] for change in changes if change[0] == key and change[1] <= time
        ]
        return max(candidates, default=(None,) * 3)

    joined_df = asof_join(
        make_df(spark, rows, "key string, time long, seq long"),
        make_df(spark, changes, "key string, time long, seq long, value long"),
        "key",
        ("time", "seq"),
        ("time", "seq"),
        "change",
    )
    expected = [(seq, *get_change_asof(key, time)) for key, time, seq in rows]
    assert_rows_equal(joined_df.select(col("seq").alias("row"), "change.*"), expected)


def test_asof_join_shuffles_rows_once_without_sorting(spark, capsys):
    df = spark.range(200_000).selectExpr("'hot' AS key", "id AS time", "id AS seq")
    changes_df = spark.range(0, 200_000, 3).selectExpr(
        "'hot' AS key", "id AS time", "id AS seq"
    )
    joined_df = asof_join(
        df, changes_df, "key", ("time", "seq"), ("time", "seq"), "change"
    )
    joined_df.explain()
    plan_without_broadcast = capsys.readouterr().out.partition("BroadcastExchange")[0]
    assert (
        "Sort " not in plan_without_broadcast and "Window" not in plan_without_broadcast
    )
    assert plan_without_broadcast.count("Exchange") == 2
    assert joined_df.filter("change.time = time - time % 3").count() == 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = make_df(
        spark,
        [*_generate_skewed_rows(800), (None, -1, 0)],
        "key string, seq long, value long",
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("rare3", 3), (None, 4)], "key string, tag long"
    )
    assert_rows_equal(
        salted_join(facts_df, lookup_df, ["key"], how),
        collect_sorted_rows(facts_df.join(lookup_df, "key", how)),
    )


def test_salted_join_balances_partitions(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(48_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    joined_df = salted_join(facts_df, spark.range(5000).toDF("key"), ["key"], "inner")
    sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 48_000
    assert max(sizes) < 1.5 * 48_000 / 16


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("frequent_share", "salted"), [(9, False), (3, True)])
def test_large_lookup_is_partially_broadcast_when_hot_keys_dominate(
    spark, set_option, capsys, how, frequent_share, salted
):
    set_option("spark.sql.autoBroadcastJoinThreshold", 8000)
    key_expr = f"if(id % 10 < {frequent_share}, nullif(id % 7, 0), id) AS key"
    facts_df = spark.range(5000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 5000, 3).selectExpr("id AS key", "-id AS tag")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert ("_salt" in plan, "Broadcast" in plan) == (salted, not salted)
    assert_rows_equal(
        joined_df, collect_sorted_rows(facts_df.join(lookup_df, "key", how))
    )


def test_only_tables_within_threshold_are_broadcast(spark):
    facts_df = spark.range(100)
    small_df = spark.range(10).withColumn("text", lit("x"))
    large_df = spark.range(2000).withColumn("text", repeat(lit("x"), 10_000))
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert lookup_join(facts_df, large_df, ["id"], "inner").count() == 100
    assert narrow_to(facts_df, small_df.select("id")).count() == 10
    assert narrow_to(facts_df, spark.range(50, 5_000_000)) is facts_df


def test_slice_count_scales_with_row_count(spark, set_option):
    set_option(MIN_SLICE_ROWS_SETTING, 1000)
    expected = {0: 1, 1999: 1, 5000: 5, 10**6: 16, 10**9: 500, 10**14: MAX_SLICES}
    assert {
        row_count: choose_slice_count(spark, row_count) for row_count in expected
    } == expected


def test_hot_key_slices_are_sorted_in_separate_partitions(spark):
    df = spark.range(48_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    numbered_df = SlicedOrder.fit(df, ["key"], ["id"]).running_sum(df, lit(1), "number")
    partition_sizes = collect_sorted_rows(
        numbered_df.filter("number > 0").groupBy(spark_partition_id()).count()
    )
    assert len(partition_sizes) == 16
    assert max(size for _, size in partition_sizes) < 1.3 * 48_000 / 16
