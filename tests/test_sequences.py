"""Test time-bucketed operators against brute-force results, focusing on bucket boundaries."""

import random

import pytest
from pyspark.sql import functions as F

from shopsignals.operators.sequences import (
    with_forward_counts,
    asof_join,
    with_follow_up,
    with_previous,
)
from tests.builders import make_df
from tests.checking import assert_rows_equal

WIDTH_MS = 10


def generate_events(seed, count):
    """Generate ``(key, ms, id)`` rows around the Unix epoch, with many duplicate timestamps."""
    rng = random.Random(seed)
    return [
        (rng.choice(["a", "a", "b", ""]), rng.randrange(-90, 90), n)
        for n in range(count)
    ]


def events(spark, rows):
    df = make_df(spark, "key string, ms bigint, id bigint", rows)
    return df.withColumn("access_ts", F.timestamp_millis("ms"))


@pytest.mark.parametrize("widths", [[], [10], [1, 5, 40]])
def test_with_previous_is_independent_of_bucket_widths(spark, widths):
    rows = generate_events(0, 300) + [(None, 5, 300), (None, 50, 301)]
    expected, latest_by_key = [], {}
    for key, _, row_id in sorted(rows, key=lambda row: row[1:]):
        expected.append((row_id, latest_by_key.get(key)))
        latest_by_key[key] = row_id if row_id % 2 else None
    lag_exprs = {"before": F.when(F.col("id") % 2 == 1, F.col("id"))}
    bucket_exprs = [[F.floor(F.col("ms") / width)] for width in widths]
    result_df = with_previous(
        events(spark, rows), ["key"], ["ms", "id"], lag_exprs, bucket_exprs
    )
    assert_rows_equal(result_df.select("id", "before"), expected)


@pytest.mark.parametrize("later", [False, True])
def test_asof_join_finds_nearest_match_within_tolerance(spark, later):
    left_rows = generate_events(1, 300)
    right_rows = generate_events(2, 60)
    expected = []
    for key, ms, row_id in left_rows:
        candidates = [
            (ts - ms if later else ms - ts, n) for k, ts, n in right_rows if k == key
        ]
        matches = [match for match in candidates if int(later) <= match[0] <= WIDTH_MS]
        expected.append((row_id, *min(matches, default=(None, None))))
    joined_df = asof_join(
        events(spark, left_rows),
        events(spark, right_rows),
        ["key"],
        F.col("id"),
        within_ms=WIDTH_MS,
        strictly_later=later,
        on_tie=F.min,
    )
    assert_rows_equal(joined_df.select("id", "distance_ms", "match"), expected)


def test_follow_up_window_includes_both_bounds(spark):
    left = generate_events(3, 300)
    right = generate_events(4, 40)
    expected = [
        (row_id, any(k == key and 0 <= ts - ms <= WIDTH_MS for k, ts, _ in right))
        for key, ms, row_id in left
    ]
    result_df = with_follow_up(
        events(spark, left), events(spark, right), ["key"], "hit", WIDTH_MS
    )
    assert_rows_equal(result_df.select("id", "hit"), expected)


def test_follow_up_window_is_independent_of_bucket_alignment(spark):
    timestamps = range(-13 * WIDTH_MS, 13 * WIDTH_MS)
    delays = [-1, 0, 1, WIDTH_MS, WIDTH_MS + 1]
    left = [(str(ms), ms - delay, delay) for ms in timestamps for delay in delays]
    right = [(str(ms), ms, 0) for ms in timestamps]
    result_df = with_follow_up(
        events(spark, left), events(spark, right), ["key"], "hit", WIDTH_MS
    )
    assert_rows_equal(
        result_df.drop("access_ts"), [(*row, 0 <= row[2] <= WIDTH_MS) for row in left]
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_follow_up_preserves_duplicates_and_null_timestamps_and_matches_null_keys(
    spark, copies
):
    hits = [("a", 0, 0), ("a", 0, 0), (None, 0, 1)]
    misses = [("a", None, 2), (None, None, 3), ("", 0, 4), ("b", 0, 5)]
    right = [
        ("a", 5, 0),
        (None, 5, 1),
        ("a", None, 2),
        ("b", None, 3),
        (None, None, 4),
    ] * copies
    left_df = events(spark, hits + misses)
    result_df = with_follow_up(left_df, events(spark, right), ["key"], "hit", WIDTH_MS)
    expected = [(*row, copies > 0) for row in hits] + [(*row, False) for row in misses]
    assert_rows_equal(result_df.drop("access_ts"), expected)


def test_forward_counts_exclude_window_end(spark):
    rows = generate_events(5, 300)
    expected = {
        (key, ms, sum(k == key and 0 <= ts - ms < WIDTH_MS for k, ts, _ in rows))
        for key, ms, _ in rows
    }
    counts_df = events(spark, rows).groupBy("key", "ms", "access_ts").count()
    result_df = with_forward_counts(counts_df, ["key"], "count", WIDTH_MS)
    assert_rows_equal(result_df.select("key", "ms", "ahead"), expected)
