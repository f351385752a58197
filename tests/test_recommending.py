"""Test neighbour recommendations for edge-case correctness and bounded task size."""

import pytest

from shopsignals.operators.cooccurrence import find_frequent_pairs
from shopsignals.operators.recommending import recommend_neighbours
from shopsignals.sinks.tables import consume
from tests.builders import make_df
from tests.checking import assert_rows_equal, max_task_shuffle_rows, task_metrics

OWNED_SCHEMA = "user_id string, product_id string"
NEIGHBOUR_SCHEMA = "product_id string, neighbour_id string, shared_users bigint"
MAX_ROWS_PER_TASK = 750_000


def make_disjoint_lists(spark, num_products):
    """Build 20 neighbours per product, with no neighbour shared between products."""
    return spark.range(num_products * 20).selectExpr(
        "string(id DIV 20) AS product_id",
        "concat('n', id) AS neighbour_id",
        "id AS shared_users",
    )


def crawler(spark, num_products):
    return spark.range(num_products).selectExpr(
        "'crawler' AS user_id", "string(id) AS product_id"
    )


def test_high_fan_out_pair_generation_is_distributed_across_tasks(spark):
    basket_items = spark.range(80_000).selectExpr("id DIV 80 AS basket", "id AS item")
    tasks = task_metrics(spark, lambda: consume(find_frequent_pairs(basket_items)))
    assert (
        max(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < MAX_ROWS_PER_TASK
    )


def test_candidates_are_shuffled_once_and_aggregated_in_bounded_tasks(spark):
    history = spark.range(350_000).selectExpr(
        "string(id DIV 5) AS user_id", "string(id % 1000) AS product_id"
    )
    neighbours = make_disjoint_lists(spark, 1000)
    tasks = task_metrics(
        spark, lambda: consume(recommend_neighbours(history, neighbours))
    )
    records_read = [task.shuffleReadMetrics().recordsRead() for task in tasks]
    assert max(records_read) < MAX_ROWS_PER_TASK
    assert sum(records_read) < 350_000 * 23
    assert sum(task.diskBytesSpilled() for task in tasks) == 0


def test_crawler_candidates_are_distributed_across_tasks(spark):
    history = crawler(spark, 100_000)
    neighbours = make_disjoint_lists(spark, 100_000)
    assert (
        max_task_shuffle_rows(spark, lambda: recommend_neighbours(history, neighbours))
        < 100_000 * 20 * 0.6
    )


@pytest.mark.parametrize("crawled", [0, 30_000])
def test_null_ids_and_duplicate_rows_are_counted(spark, crawled):
    history_rows = [
        ("u", "a"),
        ("u", "a"),
        ("u", "b"),
        (None, "a"),
        ("", None),
        ("alone", "unlisted"),
    ]
    neighbour_rows = [
        ("a", "b", 5),
        ("a", "c", 2),
        ("b", "c", 3),
        ("b", None, 7),
        (None, "", 4),
    ]
    history = make_df(spark, OWNED_SCHEMA, history_rows).union(crawler(spark, crawled))
    neighbours = make_df(spark, NEIGHBOUR_SCHEMA, neighbour_rows).union(
        make_disjoint_lists(spark, 3)
    )
    expected = [
        ("u", 1, None, 7, 1),
        ("u", 2, "c", 7, 3),
        (None, 1, "b", 5, 1),
        (None, 2, "c", 2, 1),
        ("", 1, "", 4, 1),
    ]
    if crawled:
        expected += [("crawler", 1, "n59", 59, 1), ("crawler", 2, "n58", 58, 1)]
    assert_rows_equal(recommend_neighbours(history, neighbours, k=2), expected)


def test_empty_history_returns_no_recommendations(spark):
    assert recommend_neighbours(
        make_df(spark, OWNED_SCHEMA, []), make_disjoint_lists(spark, 3)
    ).isEmpty()
