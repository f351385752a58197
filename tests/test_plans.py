"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from shopsignals.operators.browsing import longest_browsing, with_browsing_time
from shopsignals.operators.joins import enrich_stream, grid_join, with_group_size
from shopsignals.operators.ranking import with_global_row_number, with_rank
from shopsignals.operators.sequences import asof_join, with_follow_up
from shopsignals.plans import products, signals
from shopsignals.sinks.tables import consume
from shopsignals.workspace import materialize
from tests.builders import make_df
from tests.checking import (
    assert_rows_equal,
    max_task_shuffle_rows,
    get_executed_plan,
    task_metrics,
)

NUM_ROWS = 60_000


def test_detail_signals_avoid_shuffle_and_parse_each_line_once(spark, awkward_shop):
    plan = get_executed_plan(signals.detail_viewed_products(spark, awkward_shop))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert len(re.findall(r"from_json\(.*_json#", plan)) == 1
    assert plan.rindex("from_json") < plan.index(
        "= INFO"
    ), "failed requests are not decoded"


def test_cart_signals_use_one_scan_and_one_shuffle(spark, awkward_shop):
    plan = get_executed_plan(signals.cart_interest_products(spark, awkward_shop))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
    ) and "partial_count" in plan


@pytest.mark.parametrize(
    "job", [signals.search_top_browsing, products.trending_products]
)
def test_top_k_limit_is_applied_before_shuffle(spark, awkward_shop, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, awkward_shop))
    )


# Skew a third of the rows: one user over many hours, duplicate lines, or null user and timestamp.
SKEW_CASES = {
    "user": ("'hot'", "id * 7000"),
    "copies": ("'hot'", "0"),
    "junk": ("null", "null"),
}
OPERATORS = {
    "lag": with_browsing_time,
    "top gaps": longest_browsing,
    "as-of": lambda df: asof_join(df, df, ["user_id"], F.col("line_id")),
    "follow-up": lambda df: with_follow_up(df, df, ["user_id"], "followed"),
    "rank": lambda df: with_rank(df, ["user_id"], "gap", "rank"),
    "group size": lambda df: with_group_size(df, ["user_id"], "size"),
}


@pytest.mark.parametrize("hot", SKEW_CASES)
@pytest.mark.parametrize("operator", OPERATORS)
def test_hot_key_does_not_cause_task_skew(spark, small_partitions, operator, hot):
    user_expr, millis_expr = SKEW_CASES[hot]
    df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id * 100 AS line_id",
        f"if(id % 3 = 0, {user_expr}, string(id % 5000)) AS user_id",
        f"timestamp_millis(if(id % 3 = 0, {millis_expr}, id * 7000)) AS access_ts",
        "unix_seconds(access_ts) AS access_time",
        "second(access_ts) AS gap",
    )
    assert max_task_shuffle_rows(spark, lambda: OPERATORS[operator](df)) < NUM_ROWS / 5


def test_follow_up_limits_event_replication_across_both_shuffles(
    spark, small_partitions
):
    df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "string(id) AS user_id", "timestamp_seconds(id * 7) AS access_ts"
    )
    tasks = task_metrics(
        spark, lambda: consume(with_follow_up(df, df, ["user_id"], "hit"))
    )
    shuffled_events = (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) - NUM_ROWS
    )
    assert shuffled_events < 2 * NUM_ROWS * 1.25


def test_items_of_searches_outside_top_k_are_not_shuffled(spark, small_partitions):
    searches = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS line_id",
        "string(id % 100) AS user_id",
        "timestamp_seconds(id * id DIV 100) AS access_ts",
        "unix_seconds(access_ts) AS access_time",
        "transform(sequence(1, 20), n -> unhex(sha2(string(id * 20 + n), 512))) AS items",
    )
    searches = materialize(searches)
    tasks = task_metrics(spark, lambda: consume(longest_browsing(searches)))
    assert (
        sum(task.shuffleWriteMetrics().bytesWritten() for task in tasks)
        < NUM_ROWS * 20 * 64 / 3
    )


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    # A literal key would be constant-folded out of the join.
    left, right = (
        spark.range(300).selectExpr("id DIV 300 key", f"id {name}") for name in "ab"
    )
    joined = grid_join(left, right, "key", tile=50)
    partition_counts = joined.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 300**2 / 2
    assert joined.count() == joined.distinct().count() == 300**2


def test_global_row_number_avoids_single_partition_sort(spark, small_partitions):
    ranked = with_global_row_number(
        spark.range(NUM_ROWS, numPartitions=8), [F.desc("id")], "place"
    )
    assert max_task_shuffle_rows(spark, lambda: ranked) < NUM_ROWS / 5
    assert ranked.filter(F.col("id") + F.col("place") == NUM_ROWS).count() == NUM_ROWS


@pytest.mark.parametrize(
    "limit, join", [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_enrich_stream_broadcasts_lookup_only_within_threshold(spark, limit, join):
    events = make_df(
        spark, "product string, line int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    lookup = make_df(spark, "product string, type int", [("a", 7), ("a", 8), ("c", 9)])
    enriched = enrich_stream(events, lookup, "product", "line", broadcast_bytes=limit)
    assert join in get_executed_plan(enriched)
    matched = [("a", line, type_id) for line in (1, 2) for type_id in (7, 8)]
    assert_rows_equal(enriched, [*matched, ("b", 3, None), (None, 4, None)])
