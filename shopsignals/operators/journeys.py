"""User journey operators: sessionization, product transitions, click attribution and funnels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.times import SESSION_GAP_MS, elapsed_ms, time_bucket
from shopsignals.operators.activity import USER_PRODUCT_KEYS
from shopsignals.operators.joins import null_safe_lookup_join, union_all
from shopsignals.operators.sequences import with_follow_up, with_previous_line
from shopsignals.workspace import materialize


def session_time_bucket(timestamp: Column | str = "access_ts") -> Column:
    """Return a time bucket short enough that all of a user's requests in it share a session."""
    return time_bucket(timestamp, SESSION_GAP_MS)


def assign_session_numbers(intervals: DataFrame) -> DataFrame:
    """Add a 1-based ``session_no`` per user to intervals from ``start_ts`` to ``end_ts``.

    Intervals may overlap. Callers first aggregate requests to one interval per
    ``session_time_bucket``, which limits the window to 48 rows per user per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        elapsed_ms(previous_max_end, "start_ts") > SESSION_GAP_MS, F.lit(True)
    )
    flagged = intervals.withColumn("_opens", is_new_session.cast("long"))
    return flagged.withColumn("session_no", F.sum("_opens").over(user_window)).drop(
        "_opens"
    )


def get_product_transitions(timed_views: DataFrame) -> DataFrame:
    """Return ``(user_id, from_product, to_product)`` for consecutive views of different products."""
    views = timed_views.select(
        *USER_PRODUCT_KEYS, "access_ts", "line_id", "item_position"
    )
    lag_columns = {"from_product": F.col("product_id"), "from_ts": F.col("access_ts")}
    return (
        with_previous_line(
            views, ["user_id"], lag_columns, within_line=["item_position"]
        )
        .filter(F.col("from_product") != F.col("product_id"))
        .filter(elapsed_ms("from_ts", "access_ts") <= SESSION_GAP_MS)
        .select("user_id", "from_product", F.col("product_id").alias("to_product"))
    )


def with_clicks(timed_impressions: DataFrame, timed_views: DataFrame) -> DataFrame:
    """Add ``clicked``: whether the user viewed the listed product within 30 minutes after the search."""
    return with_follow_up(timed_impressions, timed_views, USER_PRODUCT_KEYS, "clicked")


def build_funnel(stages: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key and 0-based ``stage`` reached, given one event DataFrame per stage.

    A stage is reached at its earliest event at or after the time the previous stage was reached.
    """
    reached_stages: list[DataFrame] = []
    for events in stages:
        if reached_stages:
            events = null_safe_lookup_join(events, reached_stages[-1], keys).filter(
                F.col("access_ts") >= F.col("since")
            )
        reached_stages.append(
            materialize(events.groupBy(*keys).agg(F.min("access_ts").alias("since")))
        )
    return union_all(
        [
            df.withColumn("stage", F.lit(stage))
            for stage, df in enumerate(reached_stages)
        ]
    )
