"""Browsing time: the whole seconds between a user's search and their previous one.

The time is put on the later search. A user's first search has none, nor has one without a
readable time. Lines without a user count as one anonymous user unless the caller filters them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.joins import null_safe_lookup_join, apply_bloom_filter
from shopsignals.operators.ranking import filter_by_weighted_rank, top_with_ties
from shopsignals.operators.sequences import with_previous, with_previous_line
from shopsignals.workspace import materialize

TOP_SEARCHES = 2
# The minimum set of columns needed to rank and publish a search.
SEARCH_COLUMNS = ("line_id", "user_id", "access_time", "access_ts", "items")
_HOUR_SECONDS = 3600


def with_browsing_time(searches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``before_time`` and ``browsing_time`` to every search, partitioned by ``scope`` and user."""
    lag_cols = {"before_time": F.col("access_time")}
    lagged = with_previous_line(searches, [*scope, "user_id"], lag_cols)
    return lagged.withColumn(
        "browsing_time", F.col("access_time") - F.col("before_time")
    )


def longest_browsing(
    searches: DataFrame,
    *,
    scope: Sequence[str] = (),
    k: int = TOP_SEARCHES,
    tiebreak: Sequence[str] = ("line_id",),
    competes: Column | None = None,
    drop_first: bool = False,
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` searches by browsing time, including ties.

    Args:
        searches: rows with ``user_id``, ``access_time`` and ``access_ts``. They are read twice.
        scope: columns that partition the input into independent batches.
        tiebreak: columns that uniquely order a user's searches within the same millisecond.
        competes: predicate for searches eligible for ranking. The rest still delimit gaps.
        drop_first: drop searches with a null browsing time instead of ranking them last.
        resume_from: each ``user_id``'s ``latest_time`` in earlier batches. The first gap is
            measured from this watermark, and older searches are dropped.

    Only the first search in each second can have a nonzero gap. Searches are therefore aggregated
    to one row per user and second before ranking, and the top-ranked seconds are joined back.
    The raw rows are never partitioned by user alone.
    """
    user_keys = [*scope, "user_id"]
    sort_key = f"struct(access_ts, {', '.join(tiebreak)}, _competes)"
    searches = searches.withColumn(
        "_competes", F.lit(True) if competes is None else competes
    )
    per_second = searches.groupBy(*user_keys, "access_time").agg(
        F.expr(f"min({sort_key}) AS _opener"),
        F.count_if("_competes").alias("_competing"),
    )
    previous_time = "before_time"
    if resume_from is not None:
        previous_time = "coalesce(before_time, latest_time)"
        per_second = per_second.join(resume_from, "user_id", "left")
        per_second = per_second.filter("(access_time < latest_time) IS NOT TRUE")

    # A single batch is small enough to partition by user. A full history may span years, so bucket by hour.
    is_full_history = not scope and resume_from is None
    time_buckets = (
        [[F.floor(F.col("access_time") / _HOUR_SECONDS)]] if is_full_history else []
    )
    lag_cols = {"before_time": F.col("access_time")}
    stack_expr = f"""
        stack(2,
            true, access_time - {previous_time}, bigint(_opener._competes),
            false, access_time - access_time, _competing - bigint(_opener._competes)
        ) AS (_opens, browsing_time, _searches)
    """
    gaps = (
        with_previous(per_second, user_keys, ["access_time"], lag_cols, time_buckets)
        .selectExpr(*user_keys, "access_time", "_opener", stack_expr)
        .filter("_searches > 0")
    )
    if drop_first:
        gaps = gaps.filter("browsing_time IS NOT NULL")

    if is_full_history:
        top_gaps = top_with_ties(
            materialize(gaps), user_keys, "browsing_time", k, "_searches"
        )
        # Few searches in a full history reach the top k. Prefilter to avoid shuffling the other result lists.
        searches = apply_bloom_filter(
            searches, top_gaps.select(*user_keys, "access_time")
        )
    else:
        top_gaps = filter_by_weighted_rank(
            gaps, user_keys, "browsing_time", k, "_searches"
        )
    return (
        null_safe_lookup_join(searches, top_gaps, [*user_keys, "access_time"])
        .filter(f"_competes AND ({sort_key} = _opener) = _opens")
        .drop("_competes", "_opener", "_opens", "_searches")
    )
