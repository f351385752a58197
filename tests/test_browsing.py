"""Test selection of each user's top-k searches by browsing time."""

import pytest

from shopsignals.plans.signals import search_top_browsing
from tests.builders import make_log_rows, search, write_shop
from tests.checking import assert_rows_equal, collect_rows

# User ID -> (search times, expected top searches as (index, browsing time)).
CASES = {
    "gap goes on the later search": ([0, 10, 13, 33], [(3, 20), (1, 10)]),
    "one search": ([0], [(0, None)]),
    "two searches": ([0, 4], [(1, 4), (0, None)]),
    "three searches": ([0, 4, 5], [(1, 4), (2, 1)]),
    "ties all stay": ([0, 5, 10, 15], [(1, 5), (2, 5), (3, 5)]),
    "whole seconds": ([0.9, 1.1], [(1, 1), (0, None)]),
    "same second": ([0.9, 0.1], [(0, 0), (1, None)]),
    "copies tie at zero": ([0, 7, 7, 7], [(1, 7), (2, 0), (3, 0)]),
    "two zeros outrank the first": ([3, 3, 3], [(1, 0), (2, 0)]),
    "untimed tie with the first": (
        [None, 0, 9, None],
        [(2, 9), (0, None), (1, None), (3, None)],
    ),
    "across hours and days": ([3599, 3600, 90000, 90002], [(2, 86400), (3, 2)]),
    None: ([0, 4], [(1, 4), (0, None)]),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    lines = [
        search(seconds, user, [str(index)])
        for user, (times, _) in CASES.items()
        for index, seconds in enumerate(times)
    ]
    return write_shop(
        tmp_path_factory.mktemp("browsing"), search_log=make_log_rows(lines)
    )


@pytest.fixture(scope="module")
def kept(spark, shop):
    return collect_rows(search_top_browsing(spark, shop))


@pytest.mark.parametrize("user", CASES)
def test_selects_top_searches_per_user(kept, user):
    expected = [
        (user, [str(index)], browsing_time) for index, browsing_time in CASES[user][1]
    ]
    assert_rows_equal([row for row in kept if row[0] == user], expected)


def test_can_exclude_first_searches_and_anonymous_users(spark, shop, kept):
    filtered_df = search_top_browsing(spark, shop, drop_first=True, drop_anonymous=True)
    assert_rows_equal(filtered_df, [row for row in kept if None not in row])


def test_k_limits_searches_per_user(spark, shop):
    top_search_df = search_top_browsing(spark, shop, k=1).filter(
        "user_id = 'three searches'"
    )
    assert_rows_equal(top_search_df, [("three searches", ["1"], 4)])
