"""Test sketch estimates against exact counts on edge cases and on data exceeding sketch capacity."""

import json
import random
from collections import Counter, defaultdict

import pytest

from shopsignals.operators.sketches import rolling_viewers
from shopsignals.plans import estimates
from tests.builders import make_log_rows, detail, messages, search, write_shop
from tests.checking import collect_rows, sql_rows


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    rng = random.Random(0)

    def make_search_with_common_and_unique_tokens(index):
        tokens = [
            f"Top{int(rng.paretovariate(0.5))}",
            *(f"{index}x{n}" for n in range(5)),
        ]
        return search(rng.uniform(0, 1e6), str(index % 50), keyword=" ".join(tokens))

    searches = [
        make_search_with_common_and_unique_tokens(index) for index in range(12_000)
    ]
    views = [detail(86400 * (n % 10), str(n % 14_001), ["hit"]) for n in range(20_000)]
    signals = [
        (str(n), json.dumps({"items": ["hit", str(n % 7)]})) for n in range(20_000)
    ]
    return write_shop(
        tmp_path_factory.mktemp("crowded"),
        search_log=make_log_rows(searches),
        detail_log=make_log_rows(views),
        signal_messages=messages(*signals),
    )


@pytest.fixture(params=["awkward_shop", "crowded_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(estimated[key] - count) <= 0.05 * count, key


def test_product_reach(spark, shop):
    exact_query = """
        SELECT product, max(msg_ts), count(DISTINCT user_id)
        FROM (SELECT *, unnest(coalesce(items, [product_id])) AS product FROM decoded_messages)
        WHERE user_id IS NOT NULL AND product IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        collect_rows(estimates.approx_product_reach(spark, shop)),
        sql_rows(shop, exact_query),
    )


def test_computes_rolling_viewers_from_compact_stored_sketches(spark, shop, tmp_path):
    exact_query = """
        SELECT product_id, day, views, count(DISTINCT user_id)
        FROM (SELECT product_id, event_day AS day, count(*) AS views FROM timed_views GROUP BY ALL)
        JOIN timed_views USING (product_id)
        WHERE event_day BETWEEN day - 6 AND day GROUP BY ALL
    """
    output_path = str(tmp_path / "summaries")
    estimated = collect_rows(
        estimates.approx_rolling_viewers(spark, shop, output=output_path)
    )
    assert_close_counts(estimated, sql_rows(shop, exact_query))
    sketches_df = spark.read.parquet(output_path)
    assert sorted(collect_rows(rolling_viewers(sketches_df))) == sorted(estimated)
    assert sketches_df.filter("length(viewers) > 10000").isEmpty()


def test_browsing_quantiles(spark, shop):
    query = """
        SELECT order_by, reverse, access_time - lag(access_time)
            OVER (PARTITION BY user_id ORDER BY access_ts, line_id) AS gap
        FROM user_requests WHERE feed = 'search' QUALIFY gap IS NOT NULL
    """
    gaps_by_group = defaultdict(list)
    for order_by, reverse, gap in sql_rows(shop, query):
        gaps_by_group[order_by, reverse].append(gap)
    result = collect_rows(estimates.approx_browsing_quantiles(spark, shop))
    assert {row[:2]: row[2] for row in result} == {
        key: len(gaps) for key, gaps in gaps_by_group.items()
    }
    for order_by, reverse, count, *quantiles in result:
        gaps = gaps_by_group[order_by, reverse]
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in gaps
            assert sum(gap < value for gap in gaps) <= (probability + 0.005) * count
            assert sum(gap <= value for gap in gaps) >= (probability - 0.005) * count


def test_frequent_tokens(spark, shop):
    tokens = sql_rows(shop, "SELECT unnest(keyword_tokenizer) FROM search_events")
    exact_counts = Counter(token.lower() for (token,) in tokens if token)
    total = exact_counts.total()
    result = collect_rows(estimates.approx_frequent_tokens(spark, shop))
    frequent_tokens = {
        token for token, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_tokens <= {token for token, _, _ in result}
    for token, estimate, reported_total in result:
        assert reported_total == total
        assert exact_counts[token] >= 0.004 * total
        assert abs(estimate - exact_counts[token]) <= 0.001 * total
