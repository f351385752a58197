"""Lag, as-of join and look-ahead operators that avoid sorting a whole key in one task.

A crawler, a shared address or the anonymous user can account for a large share of a log, and a
stuck log shipper can repeat one line indefinitely. To handle this skew, these operators split each
key's history into time buckets and pass only the required rows across bucket boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.times import MINUTE_MS, SESSION_GAP_MS, time_bucket
from shopsignals.operators.joins import null_safe_lookup_join, union_all

# Split rows with the same timestamp into blocks of 2**16 line ids, and history into 10-minute buckets.
_LINE_BLOCK_BITS = 16
_SLICE_MS = 10 * MINUTE_MS
# Each bucket in a period needs two aggregates, so longer periods trade memory for fewer rows.
_PERIOD_SLOTS = 6


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, Column],
    bucket_levels: Sequence[Sequence[Column]],
) -> DataFrame:
    """Add ``lag_columns`` from the previous row of the same key, or nulls for its first row.

    ``order_by`` must be unique within a key. ``bucket_levels`` run from fine to coarse, and each
    must split the ordering into contiguous ranges. Interior rows find their predecessor within the
    bucket; only its first and last rows are sorted together in the next, coarser window.
    """
    if not bucket_levels:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: F.lag(value).over(key_window) for name, value in lag_columns.items()}
        )
    current_values = F.struct(
        *(value.alias(name) for name, value in lag_columns.items())
    )
    df = df.withColumns(
        {"_own": current_values, "_previous": F.lit(None), "_at_edge": F.lit(True)}
    )
    for level, bucket_cols in enumerate([*bucket_levels, ()]):
        interior_row_salt = (
            [F.when(~F.col("_at_edge"), F.xxhash64(*order_by))] if level else []
        )
        bucket_window = Window.partitionBy(
            *keys, *bucket_cols, *interior_row_salt
        ).orderBy(*order_by)
        previous_values = F.lag("_own").over(bucket_window)
        next_flag = F.lead("_at_edge").over(bucket_window)
        df = df.withColumns(
            {
                "_previous": F.coalesce("_previous", previous_values),
                "_at_edge": F.col("_at_edge")
                & (previous_values.isNull() | next_flag.isNull()),
            }
        )
    return df.select("*", "_previous.*").drop("_own", "_previous", "_at_edge")


def with_previous_line(
    lines: DataFrame,
    keys: Sequence[str],
    lag_columns: Mapping[str, Column],
    within_line: Sequence[str] = (),
) -> DataFrame:
    """Apply ``with_previous`` in log order: by ``access_ts``, ``line_id`` and then ``within_line``."""
    fine_bucket = [F.col("access_ts"), F.shiftright("line_id", _LINE_BLOCK_BITS)]
    coarse_bucket = [time_bucket("access_ts", _SLICE_MS)]
    order_by = ["access_ts", "line_id", *within_line]
    return with_previous(
        lines, keys, order_by, lag_columns, [fine_bucket, coarse_bucket]
    )


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    match: Column,
    *,
    within_ms: int = SESSION_GAP_MS,
    strictly_later: bool = False,
    on_tie: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """As-of join on ``access_ts``: add the nearest candidate's ``match`` and its ``distance_ms``.

    Searches backward, including equal timestamps, or strictly forward if ``strictly_later`` is set.
    Both columns are null if no candidate is within the ``within_ms`` tolerance. ``df`` is read twice.

    The search runs over distinct timestamps in buckets of ``within_ms``, with each candidate also
    copied to the following bucket. A window partition thus holds at most two rows per millisecond
    of its bucket.
    """
    timestamps = (
        union_all(
            [
                df.select(*keys, "access_ts", F.lit(True).alias("_asked")),
                candidates.select(*keys, "access_ts", match.alias("match")),
            ]
        )
        .groupBy(*keys, "access_ts")
        .agg(F.max("_asked").alias("_asked"), on_tie(F.col("match")).alias("match"))
        .withColumn(
            "_clock", F.unix_millis("access_ts") * (-1 if strictly_later else 1)
        )
    )
    is_candidate = F.col("match").isNotNull()
    replicated = timestamps.withColumn(
        "_shift", F.explode(F.sequence(F.lit(0), is_candidate.cast("int")))
    )
    search_window = (
        Window.partitionBy(
            *keys, F.floor(F.col("_clock") / within_ms) + F.col("_shift")
        )
        .orderBy("_clock")
        .rowsBetween(
            Window.unboundedPreceding, -1 if strictly_later else Window.currentRow
        )
    )
    nearest = F.last(
        F.when(is_candidate, F.struct("_clock", "match")), ignorenulls=True
    ).over(search_window)
    matches = (
        replicated.withColumn("_nearest", nearest)
        .withColumn("distance_ms", F.col("_clock") - F.col("_nearest._clock"))
        .filter(
            F.col("_asked")
            & (F.col("_shift") == 0)
            & (F.col("distance_ms") <= within_ms)
        )
        .select(*keys, "access_ts", "_nearest.match", "distance_ms")
    )
    return df.join(matches, [*keys, "access_ts"], "left")


def with_follow_up(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    output_col: str,
    within_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Flag rows whose key has an event between the row's ``access_ts`` and ``within_ms`` later.

    With time buckets of that width, such an event exists if and only if the last event in the
    row's bucket or the first event in the next bucket is in range. Events therefore reduce to two
    timestamps per bucket, and a single equi-join is enough. These timestamps are stored in one row
    per period of several buckets, so only events in a period's first bucket are copied to the
    previous period.
    """
    bucket = time_bucket("access_ts", within_ms)
    access_ms = F.unix_millis("access_ts")
    period = F.floor(bucket / _PERIOD_SLOTS)
    previous_bucket_period = F.floor((bucket - 1) / _PERIOD_SLOTS)
    bucket_offset = bucket - F.col("_period") * _PERIOD_SLOTS
    last_in_bucket = [
        F.max(F.when(bucket_offset == n, access_ms)) for n in range(_PERIOD_SLOTS)
    ]
    first_in_next_bucket = [
        F.min(F.when(bucket_offset == n + 1, access_ms)) for n in range(_PERIOD_SLOTS)
    ]
    boundary_times = F.array_distinct(
        F.array_compact(F.array(*last_in_bucket, *first_in_next_bucket))
    )
    bounds = (
        events.withColumn(
            "_period", F.explode(F.sequence(previous_bucket_period, period))
        )
        .groupBy(*keys, "_period")
        .agg(boundary_times.alias("_times"))
    )
    has_follow_up = F.exists(
        "_times", lambda event_ms: event_ms.between(access_ms, access_ms + within_ms)
    )
    return (
        null_safe_lookup_join(
            df.withColumn("_period", period), bounds, [*keys, "_period"], "left"
        )
        .withColumn(output_col, F.coalesce(has_follow_up, F.lit(False)))
        .drop("_period", "_times")
    )


def with_forward_counts(
    df: DataFrame, keys: Sequence[str], count_col: str, window_ms: int
) -> DataFrame:
    """Add ``ahead``, the key's sum of ``count_col`` over ``[access_ts, access_ts + window_ms)``.

    ``df`` must have one row per key and timestamp. Each time bucket is aligned with the next by
    offset, so a running sum can subtract the current bucket's rows and add the next bucket's.
    This avoids a sliding window frame, which Spark would recompute for every row.
    """
    is_current_bucket = F.col("_shift") == 0
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy("_offset")
    full_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    bucket_total = F.sum(F.when(is_current_bucket, F.col(count_col))).over(full_frame)
    delta = F.sum(
        F.when(is_current_bucket, -F.col(count_col)).otherwise(F.col(count_col))
    ).over(preceding_frame)
    return (
        df.withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_slot", time_bucket("access_ts", window_ms) - F.col("_shift"))
        .withColumn("_offset", F.pmod(F.unix_millis("access_ts"), F.lit(window_ms)))
        .withColumn("ahead", bucket_total + F.coalesce(delta, F.lit(0)))
        .filter(is_current_bucket)
        .drop("_shift", "_slot", "_offset")
    )
