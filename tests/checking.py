"""Helpers for comparing Spark results with reference SQL and expected rows."""

import math
import uuid
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from shopsignals.definitions import prepend_definitions
from shopsignals.sinks.tables import consume
from shopsignals.sources.shop import TABLE_SCHEMAS


def run_sql(data_dir: str, query: str):
    """Run a DuckDB query over the shop tables and SQL definitions and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(prepend_definitions(query)).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, query))


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or an Arrow table as tuples, with timestamps normalised to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(map(_to_utc, column.to_pylist()) for column in table.columns)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def task_metrics(spark, action) -> list:
    """Run ``action`` and return the metrics of every Spark task it launches."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    metrics = []
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 10_000)
        metrics += [
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ]
    return metrics


def max_task_shuffle_rows(spark, build_df) -> int:
    """Return the maximum shuffle records read by any task while computing ``build_df()``."""
    tasks = task_metrics(spark, lambda: consume(build_df()))
    return max(task.shuffleReadMetrics().recordsRead() for task in tasks)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with floats to nine digits."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(
    result_df: DataFrame, data_dir: str, name: str
) -> None:
    expected = run_sql(data_dir, f"SELECT * FROM {name}")
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_rows(expected))


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
