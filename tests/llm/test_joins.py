"""Tests for joins with side tables that are too large to broadcast."""

import pytest

from shopsignals.llm.joins import SideTable
from shopsignals.sinks.tables import consume
from tests.checking import assert_rows_equal, task_metrics

NUM_ROWS = 30_000


@pytest.fixture
def attached(spark, small_partitions, monkeypatch):
    """Return a skewed join: a third of the rows have a null join key, the rest a unique key."""
    monkeypatch.setattr("shopsignals.llm.joins.BROADCAST_BYTES", -1)
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "id", "if(id % 3 = 0, NULL, int(id)) AS key"
    )
    side_df = spark.range(0, NUM_ROWS, 2).selectExpr(
        "nullif(id, 0) AS key", "id + 1 AS value"
    )
    return SideTable.measure(side_df, ["key"]).attach(skewed_df, spread_by="id")


def test_null_safe_left_join_returns_each_row_once(attached):
    hot_key_rows = [(n, None, 1) for n in range(0, NUM_ROWS, 3)]
    unique_key_rows = [
        (n, n, None if n % 2 else n + 1) for n in range(NUM_ROWS) if n % 3
    ]
    assert_rows_equal(attached, hot_key_rows + unique_key_rows)


def test_spreads_hot_key_across_tasks_without_replicating_other_keys(spark, attached):
    tasks = task_metrics(spark, lambda: consume(attached))
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < NUM_ROWS / 8
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < 4 * NUM_ROWS
    )
