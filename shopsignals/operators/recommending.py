"""Item-based nearest neighbours and product recommendations.

``interactions`` is always a DataFrame of distinct ``(user_id, product_id)`` that is cheap to reread.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.activity import USER_PRODUCT_KEYS
from shopsignals.operators.cooccurrence import (
    ITEM_PAIR_COLUMNS,
    symmetrize_pairs,
    select_basket_items,
    find_frequent_pairs,
)
from shopsignals.operators.joins import (
    null_safe_lookup_join,
    union_all,
    with_group_size,
)
from shopsignals.operators.ranking import top_k_per_group, with_global_row_number
from shopsignals.operators.sizing import TARGET_ROWS_PER_TASK, estimate_task_count
from shopsignals.workspace import materialize

NUM_NEIGHBOURS = 20
NUM_RECOMMENDATIONS = 10
_TOP_RANK_REPLICAS = 128


def find_nearest_products(
    interactions: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each product's ``k`` nearest neighbours by cosine similarity, requiring two shared users."""
    user_counts = interactions.groupBy("product_id").agg(F.count("*").alias("users"))
    # Count pairs on numeric surrogate keys, then restore product ids only for the few frequent pairs.
    products = materialize(
        user_counts.withColumn("number", F.monotonically_increasing_id())
    )
    items = select_basket_items(
        null_safe_lookup_join(interactions, products, ["product_id"]),
        "user_id",
        "number",
    )
    pairs = find_frequent_pairs(materialize(items))
    for side in ITEM_PAIR_COLUMNS:
        product_lookup = products.select(
            "number", F.struct("product_id", "users")
        ).toDF(side, "named")
        pairs = (
            null_safe_lookup_join(pairs, product_lookup, [side])
            .drop(side)
            .withColumnRenamed("named", side)
        )
    pairs = symmetrize_pairs(pairs, "own", "other")
    shared_users = F.col("baskets")
    neighbour_users = F.col("other.users")
    scored = pairs.select(
        "own.product_id",
        F.col("other.product_id").alias("neighbour_id"),
        shared_users.alias("shared_users"),
        (shared_users / F.sqrt(F.col("own.users") * neighbour_users)).alias(
            "similarity"
        ),
        # A single division gives the same order as the cosine, without rounding errors breaking ties.
        (shared_users * shared_users / neighbour_users).alias("closeness"),
    )
    nearest = top_k_per_group(
        scored, ["product_id"], [F.desc("closeness"), "neighbour_id"], k
    )
    return nearest.select(
        "product_id", "place", "neighbour_id", "shared_users", "similarity"
    )


def select_top_neighbours(pairs: DataFrame, score_col: str, k: int | None) -> DataFrame:
    """Return the top ``k`` rows per ``product_id`` by ``score_col``, or all rows if ``k`` is None."""
    if k is None:
        return pairs
    return top_k_per_group(
        pairs, ["product_id"], [F.desc(score_col), "neighbour_id"], k
    ).drop("place")


def generate_neighbour_candidates(
    interactions: DataFrame, neighbours: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Return one candidate per neighbour of each user's products, with ``extra_cols`` added."""
    return null_safe_lookup_join(interactions, neighbours, ["product_id"]).select(
        "user_id",
        F.col("neighbour_id").alias("product_id"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def aggregate_unseen_candidates(
    candidates: DataFrame,
    interactions: DataFrame,
    dealt_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Sum the non-key columns of ``candidates`` per user and product, excluding seen products.

    Seen products are flagged in the same aggregate, which avoids an anti-join. ``dealt_by`` lists
    the columns to repartition by; they must exist in both inputs and be determined by the user
    and product. ``num_partitions`` sets the partition count, which Spark chooses by default.
    """
    keys = list(dict.fromkeys([*USER_PRODUCT_KEYS, *dealt_by]))
    totals = [
        F.sum(name).alias(name) for name in candidates.columns if name not in keys
    ]
    combined = union_all(
        [candidates, interactions.select(*keys, F.lit(True).alias("_owned"))]
    )
    if dealt_by:
        combined = (
            combined.repartition(num_partitions, *dealt_by)
            if num_partitions
            else combined.repartition(*dealt_by)
        )
    return (
        combined.groupBy(*keys)
        .agg(F.max("_owned").alias("_owned"), *totals)
        .filter(F.col("_owned").isNull())
        .drop("_owned")
    )


def get_top_k_per_user(
    candidates: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``k`` candidates by ``score``, with user, rank and product columns first."""
    top_candidates = top_k_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], k
    )
    extra_cols = [name for name in candidates.columns if name not in USER_PRODUCT_KEYS]
    return top_candidates.select("user_id", "place", "product_id", *extra_cols)


def recommend_neighbours(
    interactions: DataFrame, neighbours: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend each user's top ``k`` unseen products, scored by co-occurrence with their history.

    Candidates are generated per product, where partial aggregation would hold them all in memory
    and merge few. They are therefore repartitioned by user first, then summed and ranked after
    that single shuffle. Users with too many candidates for one task, such as crawlers, are salted
    by candidate product.
    """
    estimates = interactions.groupBy("user_id").agg(
        (F.count("*") * NUM_NEIGHBOURS).alias("offers")
    )
    is_skewed = F.col("offers") > TARGET_ROWS_PER_TASK
    num_rows, num_skewed_users = estimates.agg(
        F.zeroifnull(F.sum("offers")), F.count_if(is_skewed)
    ).first()
    metrics = {"score": F.col("shared_users"), "sources": F.lit(1)}
    if num_skewed_users:
        interactions = null_safe_lookup_join(
            interactions, estimates.filter(is_skewed), ["user_id"], "left"
        )
        candidates = generate_neighbour_candidates(
            interactions, neighbours, **metrics, offers=F.col("offers")
        )
        salt = F.pmod(
            F.xxhash64("product_id"), F.ceil(F.col("offers") / TARGET_ROWS_PER_TASK)
        )
        candidates, interactions = (
            df.withColumn("part", salt).drop("offers")
            for df in (candidates, interactions)
        )
        partition_cols = ["user_id", "part"]
    else:
        candidates, partition_cols = generate_neighbour_candidates(
            interactions, neighbours, **metrics
        ), ["user_id"]
    totals = aggregate_unseen_candidates(
        candidates,
        interactions,
        partition_cols,
        estimate_task_count(interactions.sparkSession, num_rows),
    )
    return get_top_k_per_user(totals.drop("part"), k)


def rank_products_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return each product's ``users`` count and its popularity rank in ``chart_place``."""
    return add_popularity_rank(
        materialize(interactions.groupBy("product_id").agg(F.count("*").alias("users")))
    )


def add_popularity_rank(user_counts: DataFrame) -> DataFrame:
    """Add ``chart_place``, the rank by descending ``users``. Expects one row per product."""
    return materialize(
        with_global_row_number(
            user_counts, [F.desc("users"), "product_id"], "chart_place"
        )
    )


def recommend_popular_unseen(
    interactions: DataFrame, popularity: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend each user's ``k`` most popular unseen products, regardless of history size.

    For a user with n products, these are within the top n + k ranks, and at most ``k`` ranks below
    either the top or a seen product. Only those ranks are checked. A row with a null product
    includes a user who may have no interactions.
    """
    ranked = null_safe_lookup_join(
        with_group_size(interactions, ["user_id"], "_owned"),
        popularity,
        ["product_id"],
        "left",
    )
    rank_within_bound = F.when(
        F.col("chart_place") <= F.col("_owned") + k, F.col("chart_place")
    )
    start_ranks = F.array_compact(F.array(F.lit(0), rank_within_bound))
    unseen_ranks = (
        ranked.select("user_id", F.explode(start_ranks).alias("_start"))
        .distinct()
        .withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(k))))
        .groupBy("user_id", (F.col("_start") + F.col("_step")).alias("chart_place"))
        .agg(F.min("_step").alias("_step"))
        .filter(F.col("_step") > 0)
    )
    top_ranks = top_k_per_group(unseen_ranks, ["user_id"], ["chart_place"], k)
    # The top ranks are hot keys shared by nearly all users, so replicate them most and salt by user.
    num_replicas = F.ceil(k * _TOP_RANK_REPLICAS / F.greatest("chart_place", F.lit(k)))
    salted = top_ranks.withColumn("_copy", F.pmod(F.xxhash64("user_id"), num_replicas))
    replicated = popularity.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    return null_safe_lookup_join(salted, replicated, ["chart_place", "_copy"]).select(
        *USER_PRODUCT_KEYS
    )
