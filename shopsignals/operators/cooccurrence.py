"""Exact co-occurrence counts for item pairs that appear in at least two baskets.

The input is a table of distinct ``(basket, item)`` rows, for instance users and their products.
Enumerating a basket's pairs is quadratic, so it is limited to ``MAX_SMALL_BASKET_SIZE`` items.
A crawler's basket may contain the whole catalogue, but few of its pairs appear in a second basket,
and those can be found from the item side. Each row of a large basket is expanded through its
basket or its item, whichever has the lower degree (Chiba and Nishizeki, 1985).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.joins import (
    grid_join,
    null_safe_lookup_join,
    union_all,
    with_group_size,
)
from shopsignals.operators.sizing import estimate_task_count
from shopsignals.workspace import materialize

MAX_SMALL_BASKET_SIZE = 512
ITEM_PAIR_COLUMNS = ("item_a", "item_b")


def select_basket_items(
    df: DataFrame, basket_col: Column | str, item_col: Column | str
) -> DataFrame:
    return df.select(basket_col, item_col).toDF("basket", "item")


def find_frequent_pairs(
    basket_items: DataFrame, small: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return ``(item_a, item_b, baskets)`` for pairs in two or more baskets, with ``item_a < item_b``."""
    return count_frequent_pairs(find_pair_occurrences(basket_items, small))


def count_frequent_pairs(occurrences: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count baskets and compute ``extra_aggs`` per pair, keeping pairs in two or more baskets."""
    counts = occurrences.groupBy(*ITEM_PAIR_COLUMNS).agg(
        F.count("*").alias("baskets"), *extra_aggs
    )
    return counts.filter(F.col("baskets") >= 2)


def symmetrize_pairs(
    pairs: DataFrame,
    first_col: str,
    second_col: str,
    pair: Sequence[str] = ITEM_PAIR_COLUMNS,
) -> DataFrame:
    """Emit each unordered pair in both directions, as columns ``first_col`` and ``second_col``."""
    directions = [
        F.struct(F.col(a).alias(first_col), F.col(b).alias(second_col))
        for a, b in (pair, pair[::-1])
    ]
    other_cols = [name for name in pairs.columns if name not in pair]
    return pairs.select(F.inline(F.array(*directions)), *other_cols)


def find_pair_occurrences(
    basket_items: DataFrame, small: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return all ``(basket, item_a, item_b)`` occurrences of pairs in two or more baskets.

    Pairs in a single basket may be omitted. ``basket_items`` is read several times. Partial
    aggregation keeps pairs in the task that generates them, so partitions are sized by pair count
    rather than input row count.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    size = F.col("size")
    pair_count_expr = F.zeroifnull(F.sum(F.when(size <= small, size * (size - 1) / 2)))
    num_pairs, num_large_baskets = basket_sizes.agg(
        pair_count_expr, F.count_if(size > small)
    ).first()
    num_partitions = estimate_task_count(basket_items.sparkSession, num_pairs)
    if not num_large_baskets:
        return find_small_basket_pairs(
            basket_items.repartition(num_partitions, "basket")
        )
    large_baskets = materialize(basket_sizes.filter(size > small).select("basket"))
    small_basket_items = null_safe_lookup_join(
        basket_items, large_baskets, ["basket"], "left_anti"
    )
    small_basket_pairs = find_small_basket_pairs(
        small_basket_items.repartition(num_partitions, "basket")
    )
    large_basket_items = null_safe_lookup_join(
        basket_items, large_baskets, ["basket"], "left_semi"
    )
    return small_basket_pairs.unionByName(
        find_large_basket_pairs(large_basket_items, small_basket_pairs, small)
    )


def find_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Enumerate all item pairs in each basket. The caller must ensure that baskets are small."""
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("*", F.posexplode("items").alias("index", "item_a"))
    remaining_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select(
        "basket", "item_a", F.explode(remaining_items).alias("item_b")
    )


def find_large_basket_pairs(
    basket_items: DataFrame,
    known_pairs: DataFrame,
    tile_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Find occurrences of pairs that are in ``known_pairs`` or in two or more of these baskets.

    Items are ordered by frequency in these baskets, and each pair is generated from its more
    frequent item. If that frequency is at least the basket size, it is cheaper to pair the item
    with the rest of the basket. All other rows are *sparse*: they are only checked against pairs
    found elsewhere, or paired where two baskets overlap.
    """
    basket_items = materialize(basket_items)
    with_sizes = with_group_size(basket_items, ["basket"], "size")
    with_counts = materialize(
        null_safe_lookup_join(with_sizes, _holders(basket_items), ["item"])
    )
    is_common = F.col("holders") >= F.col("size")
    frequency_keyed = with_counts.withColumn("item", F.struct("holders", "item"))
    common_pairs = _generate_tiled_pairs(
        frequency_keyed, frequency_keyed.filter(is_common), ["basket"], tile_size
    ).select(
        "basket",
        F.least("item_a.item", "item_b.item").alias("item_a"),
        F.greatest("item_a.item", "item_b.item").alias("item_b"),
    )
    sparse_items = with_counts.filter(~is_common).select("basket", "item")
    candidates = union_all(
        [
            known_pairs.select(*ITEM_PAIR_COLUMNS),
            common_pairs.select(*ITEM_PAIR_COLUMNS),
        ]
    ).distinct()
    sparse_pairs = union_all(
        [
            find_baskets_containing_pairs(sparse_items, candidates, tile_size),
            _find_overlap_pairs(sparse_items, tile_size),
        ]
    )
    return common_pairs.unionByName(sparse_pairs.distinct())


def find_incremental_candidate_pairs(
    basket_items: DataFrame, tile_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return a superset of the pairs that are shared by two baskets and involve an ``is_new`` row.

    A new item is paired with the rest of its own basket. If that basket is larger than the item's
    other baskets combined (a crawler's, for example), the item is paired within those instead.
    """
    with_sizes = materialize(with_group_size(basket_items, ["basket"], "size"))
    item_stats = with_sizes.groupBy("item").agg(
        F.sum("size").alias("total"),
        F.max(F.when(F.col("is_new"), F.col("size"))).alias("newest"),
    )
    should_expand = "IF(2 * newest > total, size < newest, is_new)"
    seed_items = materialize(
        null_safe_lookup_join(with_sizes, item_stats.dropna(), ["item"]).filter(
            should_expand
        )
    )
    directions = (with_sizes, seed_items), (seed_items, with_sizes)
    return union_all(
        [_generate_tiled_pairs(*sides, ["basket"], tile_size) for sides in directions]
    ).select(*ITEM_PAIR_COLUMNS)


def _holders(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(F.count("*").alias("holders"))


def find_baskets_containing_pairs(
    basket_items: DataFrame, pairs: DataFrame, tile_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Find the baskets that contain each pair, joining on the less frequent item first."""
    item_counts = _holders(basket_items)
    for item_col in ITEM_PAIR_COLUMNS:
        pairs = null_safe_lookup_join(
            pairs, item_counts.toDF(item_col, f"{item_col}_holders"), [item_col]
        )
    a_is_rarer = F.col("item_a_holders") <= F.col("item_b_holders")
    a, b = F.col("item_a"), F.col("item_b")
    keyed_pairs = materialize(
        pairs.withColumn("item", F.when(a_is_rarer, a).otherwise(b))
    )
    candidates = grid_join(keyed_pairs, basket_items, "item", tile_size)
    rekeyed_candidates = candidates.withColumn(
        "item", F.when(a_is_rarer, b).otherwise(a)
    )
    return rekeyed_candidates.join(
        basket_items, ["basket", "item"], "left_semi"
    ).select("basket", *ITEM_PAIR_COLUMNS)


def _find_overlap_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Enumerate pairs in each basket's overlap with another basket; all such pairs are frequent.

    If many overlaps would generate the same pairs repeatedly, fall back to the cheaper option of
    enumerating the whole basket once (its overlap with itself).
    """
    group_keys = ["basket", "other"]
    overlaps = grid_join(
        basket_items,
        basket_items.withColumnRenamed("basket", "other"),
        "item",
        tile_size,
    )
    overlap_sizes = (
        overlaps.groupBy(*group_keys)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= 2)
    )
    overlap_sizes = materialize(overlap_sizes)
    is_self = F.col("basket") == F.col("other")
    cost = F.pow("size", 2)
    strategy = overlap_sizes.groupBy("basket").agg(
        (F.sum(F.when(is_self, -cost).otherwise(cost)) >= 0).alias("take_self")
    )
    selected_overlaps = null_safe_lookup_join(
        overlap_sizes, strategy, ["basket"]
    ).filter(is_self == F.col("take_self"))
    shared_items = null_safe_lookup_join(overlaps, selected_overlaps, group_keys)
    return _generate_tiled_pairs(
        shared_items, shared_items, group_keys, tile_size
    ).drop("other")


def _generate_tiled_pairs(
    left: DataFrame, right: DataFrame, group_keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Pair each item in ``right`` with every smaller item in ``left`` within the same group.

    A group of ``size`` items is split into chunks of about ``tile_size``, and the chunk ID is added
    to the join key. The partition count is set explicitly because Spark would size partitions by
    their input, which is much smaller than their output.
    """

    def collect_chunks(df: DataFrame, output_col: str) -> DataFrame:
        num_chunks = F.ceil(F.col("size") / tile_size)
        chunk_id = F.pmod(F.xxhash64("item"), num_chunks)
        grouped = df.groupBy(
            *group_keys, num_chunks.alias("chunks"), chunk_id.alias("chunk")
        )
        return grouped.agg(F.collect_list("item").alias(output_col))

    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return (
        collect_chunks(right, "right")
        .withColumn("chunk", all_chunk_ids)
        .repartition(num_partitions, *group_keys, "chunk")
        .join(collect_chunks(left, "left"), [*group_keys, "chunk"])
        .select(*group_keys, "right", F.explode("left").alias("item_a"))
        .select(*group_keys, "item_a", F.explode("right").alias("item_b"))
        .filter(F.col("item_a") < F.col("item_b"))
    )


def find_frequent_triples(
    occurrences: DataFrame,
    frequent_pairs: DataFrame,
    small: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return ``(item_a, item_b, item_c, baskets)`` for each sorted triple in two or more baskets.

    A frequent triple consists of two frequent pairs with the same first item. Pair counting is
    therefore run again, with pairs as the items and ``(basket, item_a)`` as the basket key.
    """
    frequent_occurrences = null_safe_lookup_join(
        occurrences, frequent_pairs, ITEM_PAIR_COLUMNS, "left_semi"
    )
    basket_items = select_basket_items(
        frequent_occurrences, F.struct("basket", "item_a"), F.struct(*ITEM_PAIR_COLUMNS)
    )
    return find_frequent_pairs(materialize(basket_items), small).select(
        "item_a.*", F.col("item_b.item_b").alias("item_c"), "baskets"
    )
