"""Tests that the distributed operators match their simple, single-task Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderstar.operators.dedup import first_per_key
from orderstar.operators.joins import (
    SkewProfile,
    fits_broadcast,
    lookup_join,
    with_size_estimate,
)
from orderstar.operators.numbering import (
    with_row_numbers,
    with_running_totals,
    ntile_from_position,
)
from orderstar.operators.rollup import rollup_totals
from tests.support import (
    LARGE_DATA_CONF,
    get_physical_plan,
    settings,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def test_first_per_key_preserves_nulls_in_selected_row(spark):
    df = spark.sql(
        "VALUES (1, 5, 'late'), (1, 2, NULL), (NULL, 3, 'x'), (NULL, 4, 'y')"
    )
    deduplicated_df = first_per_key(
        df.toDF("key", "rank", "value"), ["key"], "rank", ["value", "key"]
    )
    assert collect_sorted_rows(deduplicated_df) == [(None, 1), ("x", None)]


@pytest.mark.parametrize("row_count", [0, 1, 3, 6, 1001])
def test_row_numbers_and_quartiles_match_global_window(spark, row_count):
    df = spark.range(row_count).selectExpr("id", "nullif(least(id % 7, 3), 0) AS units")
    order_by = [F.desc("units"), "id"]
    ranked_df, count = with_row_numbers(df, order_by)
    global_window = Window.orderBy(*order_by)
    expected_df = df.select(
        "id", F.row_number().over(global_window), F.ntile(4).over(global_window)
    )
    assert count == row_count
    assert collect_sorted_rows(
        ranked_df.select(
            "id", "position", ntile_from_position(F.col("position"), count)
        )
    ) == (collect_sorted_rows(expected_df))


def test_running_totals_are_exact_and_distributed_across_partitions(spark):
    df = spark.range(2000).selectExpr(
        "id", "CAST(9999999999.99 - id AS DECIMAL(12,2)) AS amount"
    )
    cumulative_df, totals = with_running_totals(df, ["id"], so_far=F.col("amount"))
    expected = collect_sorted_rows(
        df.select("id", F.sum("amount").over(Window.orderBy("id")))
    )
    assert collect_sorted_rows(cumulative_df, "id", "so_far") == expected
    assert totals == {"so_far": expected[-1][1]}
    assert largest_task_share(cumulative_df.filter("so_far > 0")) < 0.2


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the keys are 7 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(6000, numPartitions=8).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_salted_lookup_join_distributes_identical_rows(spark, skewed):
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, lookup_df, ["key"])) < 0.27


def test_size_estimate_enables_broadcast_of_small_aggregate(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        large_df = spark.range(200_000)
        small_df = large_df.selectExpr("id % 5 AS key").distinct()
        assert not fits_broadcast(small_df)
        assert fits_broadcast(with_size_estimate(small_df))
        assert not fits_broadcast(with_size_estimate(large_df))


@pytest.mark.parametrize(
    "threshold, table_rows, is_broadcast",
    [("1k", 100, True), ("1k", 200, False), ("-1", 1, False)],
)
def test_lookup_join_respects_broadcast_threshold(
    spark, threshold, table_rows, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(spark.range(1_000_000), spark.range(table_rows), ["id"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_skew_profile_detects_trailing_hot_key_and_ignores_unique_keys(spark):
    df = spark.range(200_000, numPartitions=2).selectExpr(
        "id", "least(id, 190000) AS late"
    )
    profile = SkewProfile(df, ["id"], ["late"], ["id", "late"])
    assert profile.hot_hashes(["late"]) == [
        spark.sql("SELECT xxhash64(190000L)").first()[0]
    ]
    assert profile.hot_hashes(["id"]) == profile.hot_hashes(["id", "late"]) == []


@pytest.mark.parametrize(
    "builtin, hierarchies", [("rollup", ["abc"]), ("cube", ["abc", "bca", "cab"])]
)
def test_rollup_totals_match_builtin_rollup_and_cube(spark, builtin, hierarchies):
    df = spark.range(3000).selectExpr(
        "pmod(hash(id, 1), 3) AS a",
        "string(pmod(hash(id, 2), 4)) AS b",
        "pmod(hash(id, 3), 5) AS c",
        "if(id % 3 = 0, 7, pmod(hash(id, 4), 900)) AS buyer",
        "pmod(hash(id, 5), 50) AS seller",
        "nullif(id % 4, 0) AS amount",
    )
    totals_df = rollup_totals(
        df,
        [list(hierarchy) for hierarchy in hierarchies],
        sums={"total": F.col("amount")},
        distinct={"buyers": "buyer", "sellers": "seller"},
    )
    expected_df = getattr(df, builtin)("a", "b", "c").agg(
        F.sum("amount"), F.count_distinct("buyer"), F.count_distinct("seller")
    )
    assert collect_sorted_rows(totals_df.drop("depth")) == collect_sorted_rows(
        expected_df
    )
