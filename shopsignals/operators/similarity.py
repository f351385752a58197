"""Set similarity join: find all basket pairs with high Jaccard similarity without a cross join.

Implements the prefix, length and positional filtering of Xiao, Wang, Lin and Yu (2008). Items are
sorted in a strict global order, least frequent first. Similar baskets must share an item early in
that order, so popular items, which would pair almost all baskets, are used as join keys only for
baskets that contain little else.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.operators.cooccurrence import MAX_SMALL_BASKET_SIZE
from shopsignals.operators.joins import (
    grid_join,
    null_safe_lookup_join,
    with_group_size,
)
from shopsignals.workspace import materialize

# Floating-point tolerance, so that rounding cannot reject a value exactly on a threshold.
_EPSILON = 1e-9


def find_similar_baskets(
    basket_items: DataFrame,
    min_items: int,
    min_similarity: float,
    tile: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return ``(basket_a, basket_b, shared, similarity)`` for pairs meeting the Jaccard threshold.

    ``basket_items`` holds distinct ``(basket, item)`` rows and is read several times. Identical
    baskets are deduplicated to the one with the smallest id for comparison, then expanded again
    so that no pair is missed.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    basket_groups = materialize(_group_identical_baskets(basket_items, min_items))
    canonical = basket_groups.filter("basket = leader")
    canonical_items = materialize(
        null_safe_lookup_join(
            basket_items, canonical.select("basket", "size"), ["basket"]
        )
    )

    items = canonical_items.select("basket", "item")
    candidates = generate_candidate_pairs(canonical_items, min_similarity, tile)
    smaller_items = candidates.withColumn("basket", F.col("smaller.basket")).join(
        items, "basket"
    )
    shared_items = smaller_items.withColumn("basket", F.col("larger.basket")).join(
        items, items.columns
    )
    overlaps = shared_items.groupBy("smaller", "larger").agg(
        F.count("*").alias("shared")
    )
    scored_pairs = overlaps.selectExpr(
        "smaller.basket AS a",
        "larger.basket AS b",
        "shared",
        "shared / (smaller.size + larger.size - shared) AS similarity",
    )
    identical_pairs = basket_groups.filter("basket != leader").select(
        "leader", "leader", "size", F.lit(1.0)
    )
    pairs = (
        scored_pairs.filter(F.col("similarity") >= min_similarity)
        .union(identical_pairs)
        .distinct()
    )

    for side in ("a", "b"):
        group_members = basket_groups.select("leader", "basket").toDF(
            side, f"basket_{side}"
        )
        pairs = grid_join(materialize(pairs), group_members, side, tile)
    return pairs.filter("a != b OR basket_a < basket_b").select(
        F.least("basket_a", "basket_b").alias("basket_a"),
        F.greatest("basket_a", "basket_b").alias("basket_b"),
        "shared",
        "similarity",
    )


def generate_candidate_pairs(
    basket_items: DataFrame, min_similarity: float, tile: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the pairs that pass the filters, as ``smaller`` and ``larger`` (size, basket) structs.

    ``basket_items`` must have ``basket``, ``item`` and the basket's ``size``.
    """
    frequency_window = Window.partitionBy("basket").orderBy(
        F.desc("holders"), F.desc("item")
    )
    ranked_items = with_group_size(basket_items, ["item"], "holders").select(
        "item",
        F.struct("size", "basket").alias("set"),
        F.row_number().over(frequency_window).alias("rest"),
    )

    def min_overlap(total_size: Column) -> Column:
        return total_size * (min_similarity / (1 + min_similarity)) - _EPSILON

    # ``rest`` is the suffix length from this item: the maximum overlap if it is the first shared item.
    probe_prefixes = materialize(
        ranked_items.filter(
            F.col("rest") >= F.col("set.size") * min_similarity - _EPSILON
        )
    )
    index_prefixes = probe_prefixes.filter(
        F.col("rest") >= min_overlap(2 * F.col("set.size"))
    )
    sides = index_prefixes.toDF("item", "smaller", "rest"), probe_prefixes.toDF(
        "item", "larger", "other_rest"
    )
    prefix_matches = grid_join(*sides, "item", tile)
    required_overlap = min_overlap(F.col("smaller.size") + F.col("larger.size"))
    is_candidate = (F.col("smaller") < F.col("larger")) & (
        F.least("rest", "other_rest") >= required_overlap
    )
    return prefix_matches.filter(is_candidate).select("smaller", "larger").distinct()


def _group_identical_baskets(basket_items: DataFrame, min_items: int) -> DataFrame:
    """Return baskets of at least ``min_items`` with ``size`` and ``leader``, the lowest identical basket id."""
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2))
    )
    baskets = basket_items.groupBy("basket").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    baskets = baskets.filter(F.col("size") >= min_items)
    canonical = baskets.groupBy("size", "digest").agg(F.min("basket").alias("leader"))
    return null_safe_lookup_join(baskets, canonical, ["size", "digest"]).drop("digest")
