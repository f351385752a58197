"""Test pair and triple counts against brute force, using low limits to force large-basket handling."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopsignals.operators.cooccurrence import (
    count_frequent_pairs,
    find_pair_occurrences,
    find_incremental_candidate_pairs,
    find_frequent_pairs,
    find_frequent_triples,
)
from shopsignals.operators.similarity import (
    generate_candidate_pairs,
    find_similar_baskets,
)
from shopsignals.streaming.recommender import ProductPairs
from shopsignals.workspace import materialize
from tests.builders import make_df
from tests.checking import assert_rows_equal


def make_mixed_baskets(seed):
    """Build small and large baskets of best sellers and rare items, some overlapping or identical."""
    rng = random.Random(seed)
    baskets = {}
    for i, size in enumerate(
        [1, 2, 2, 3, 3, 4, 4] * 2 + [5, 5, 6, 6, 7] * 3 + [15, 25]
    ):
        best_sellers = rng.sample(range(3), min(size, 2))
        baskets[f"u{i}"] = {*best_sellers, *rng.sample(range(3, 45), max(size - 2, 0))}
    baskets |= {f"twin{i}": set(range(50, 58)) for i in range(3)}
    baskets["crawler"] = set(range(70))
    return {name: {str(item) for item in items} for name, items in baskets.items()}


def members(spark, baskets):
    rows = [(name, item) for name, items in baskets.items() for item in items]
    return make_df(spark, "basket string, item string", rows)


def count_frequent_itemsets(baskets, size):
    counts = Counter()
    for items in baskets.values():
        counts.update(combinations(sorted(items), size))
    return [(*itemset, count) for itemset, count in counts.items() if count >= 2]


@pytest.mark.parametrize("small", [1, 4, 1000])
def test_pair_counts_are_exact_for_any_small_basket_limit(spark, small):
    baskets = make_mixed_baskets(seed=small)
    assert_rows_equal(
        find_frequent_pairs(members(spark, baskets), small),
        count_frequent_itemsets(baskets, 2),
    )


def test_pair_counts_are_exact_as_baskets_grow_across_batches(spark):
    rng = random.Random(5)
    baskets = make_mixed_baskets(seed=5)
    batch_by_member = {
        (name, item): rng.randrange(3)
        for name in baskets
        for item in sorted(baskets[name])
    }
    job = ProductPairs(spark, small_basket=4)
    for batch_id in range(3):
        batch_rows = [
            member for member in batch_by_member if batch_by_member[member] == batch_id
        ]
        job.apply(make_df(spark, "basket string, item string", batch_rows), batch_id)
    assert_rows_equal(job.result(), count_frequent_itemsets(baskets, 2))


def test_triple_counts_are_exact_with_large_baskets(spark):
    baskets = make_mixed_baskets(seed=2)
    occurrences_df = materialize(
        find_pair_occurrences(members(spark, baskets), small=4)
    )
    triples_df = find_frequent_triples(
        occurrences_df, count_frequent_pairs(occurrences_df), small=4
    )
    assert_rows_equal(triples_df, count_frequent_itemsets(baskets, 3))


@pytest.mark.parametrize("small, threshold", [(2, 0.3), (1000, 0.5)])
def test_similar_baskets_match_brute_force(spark, small, threshold):
    baskets = make_mixed_baskets(seed=3)
    eligible_baskets = sorted(
        name for name, items in baskets.items() if len(items) >= 5
    )
    expected = []
    for a, b in combinations(eligible_baskets, 2):
        intersection_size = len(baskets[a] & baskets[b])
        union_size = len(baskets[a] | baskets[b])
        if intersection_size / union_size >= threshold:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    assert expected
    assert_rows_equal(
        find_similar_baskets(members(spark, baskets), 5, threshold, small), expected
    )


@pytest.mark.parametrize("users", [500, 2000])
def test_best_sellers_do_not_inflate_candidate_pairs(spark, users):
    """Each user has three best sellers, one unique product and one shared with one other user."""
    baskets = {
        f"u{n}": {"a", "b", "c", f"own {n}", f"both {n // 2}"} for n in range(users)
    }
    members_df = members(spark, baskets).withColumn("size", F.lit(5))
    assert generate_candidate_pairs(members_df, 0.5).count() == users / 2


def test_incremental_candidates_require_new_item_and_skip_crawler_only_pairs(spark):
    crawler_df = spark.range(50_000).selectExpr("'crawler'", "string(id)")
    shoppers_df = members(spark, {"a": {"1", "2", "3"}, "b": {"7", "8", "9"}})
    is_new = F.expr("basket = 'crawler' AND item IN ('1', '20')")
    pairs_df = find_incremental_candidate_pairs(
        shoppers_df.union(crawler_df).withColumn("is_new", is_new)
    )
    assert_rows_equal(pairs_df, [("1", "2"), ("1", "3")])


def test_full_catalogue_basket_is_not_expanded_into_pairs(spark):
    """Enumerating all pairs in the crawler's basket would produce twenty billion rows."""
    crawler_df = spark.range(200_000).select(
        F.lit("crawler"), F.col("id").cast("string")
    )
    shoppers_df = members(
        spark, {"a": {"1", "2", "3"}, "b": {"2", "3"}, "c": {"7", "new"}}
    )
    expected = [("1", "2", 2), ("1", "3", 2), ("2", "3", 3)]
    assert_rows_equal(find_frequent_pairs(shoppers_df.union(crawler_df)), expected)
