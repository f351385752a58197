"""Exact top-k products per user over all neighbours, without generating every candidate.

A best seller is linked to most users and has most products as neighbours, so expanding full
neighbour lists costs O(users * products). Instead, candidates come only from a prefix of each
sorted list. The first excluded entry bounds what the remainder can contribute, and users whose
results cannot be verified against this bound are retried with longer prefixes (the threshold
algorithm: Fagin, Lotem and Naor, 2001).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.operators.activity import USER_PRODUCT_KEYS
from shopsignals.operators.joins import null_safe_lookup_join, union_all
from shopsignals.operators.ranking import top_k_per_group
from shopsignals.operators.recommending import (
    NUM_RECOMMENDATIONS,
    get_top_k_per_user,
    generate_neighbour_candidates,
    aggregate_unseen_candidates,
)
from shopsignals.workspace import materialize

# Target candidate rows per task. Aggregating this many is faster than running a pruning pass.
TASK_OFFERS = 1 << 21
_INITIAL_DEPTH_FACTOR = 3
_DEPTH_GROWTH_FACTOR = 8


def get_top_k_by_neighbours(
    history: DataFrame, neighbours: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``k`` unseen products as ``(user_id, product_id, score)``.

    ``neighbours`` must hold distinct ``(product_id, neighbour_id)`` pairs with a positive integer
    ``score``. A candidate's score is summed over the neighbour lists of all products in the
    user's ``history``. Ties are broken by ascending product ID.
    """
    neighbours = materialize(neighbours)
    lengths = materialize(
        neighbours.groupBy("product_id").agg(F.count("*").alias("length"))
    )
    results, depth = [], _INITIAL_DEPTH_FACTOR * k
    history = materialize(
        null_safe_lookup_join(history, lengths, ["product_id"], "left")
    )
    while _has_long_lists(history, depth):
        results.append(_get_verified_top_k(history, neighbours, k, depth))
        verified_users = results[-1].filter("place = 1").select("user_id")
        history = materialize(
            null_safe_lookup_join(history, verified_users, ["user_id"], "left_anti")
        )
        depth *= _DEPTH_GROWTH_FACTOR
    results.append(_get_exhaustive_top_k(history, neighbours, k))
    return union_all([df.select(*USER_PRODUCT_KEYS, "score") for df in results])


def _has_long_lists(history: DataFrame, depth: int) -> bool:
    tail_size = history.filter(F.col("length") > depth).agg(
        F.sum(F.col("length") - depth)
    )
    return (tail_size.first()[0] or 0) > TASK_OFFERS


def _get_exhaustive_top_k(
    history: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` products using every entry in ``neighbours``.

    ``history`` must include each product's neighbour list ``length``. A user's candidates are
    hash-partitioned into task-sized parts, then aggregated and ranked after a single shuffle.
    """
    partition_counts = history.groupBy("user_id").agg(
        F.ceil(F.sum("length") / TASK_OFFERS).alias("parts")
    )
    history = null_safe_lookup_join(
        history.select(*USER_PRODUCT_KEYS),
        partition_counts.filter("parts > 0"),
        ["user_id"],
    )
    candidates = generate_neighbour_candidates(
        history, neighbours, score=F.col("score"), parts=F.col("parts")
    )
    partition_id = F.pmod(F.xxhash64("product_id"), "parts")
    candidates, history = (
        df.withColumn("part", partition_id).drop("parts")
        for df in (candidates, history)
    )
    totals = aggregate_unseen_candidates(
        candidates, history, dealt_by=["user_id", "part"]
    )
    partition_top_k = top_k_per_group(
        totals, ["user_id", "part"], [F.desc("score"), "product_id"], k
    )
    return get_top_k_per_user(partition_top_k.select(*USER_PRODUCT_KEYS, "score"), k)


def _truncate_lists(neighbours: DataFrame, depth: int) -> DataFrame:
    """Keep the top ``depth + 1`` entries of each neighbour list, ranked in ``place``.

    ``cut`` is the list's cutoff: the score at rank ``depth + 1``, or 0 for shorter lists.
    """
    prefixes = top_k_per_group(
        neighbours, ["product_id"], [F.desc("score"), "neighbour_id"], depth + 1
    )
    cutoff = F.max(F.when(F.col("place") > depth, F.col("score")).otherwise(0))
    return prefixes.withColumn("cut", cutoff.over(Window.partitionBy("product_id")))


def _get_verified_top_k(
    history: DataFrame, neighbours: DataFrame, k: int, depth: int
) -> DataFrame:
    """Return the top ``k``, with ``place``, for users whose results are verifiable at ``depth``.

    Each entry's score is split into its *excess* over the list's cutoff, which is nonzero only in
    the prefix, and a residual. The ``depth`` products with the highest excess are shortlisted and
    scored exactly. Any other product's score is bounded by the last shortlisted product's excess
    plus the sum of the user's cutoffs.
    """
    active_lists = null_safe_lookup_join(
        neighbours, history.select("product_id").distinct(), ["product_id"], "left_semi"
    )
    prefixes = materialize(_truncate_lists(active_lists, depth))
    excess = prefixes.filter(F.col("place") <= depth).withColumn(
        "score", F.expr("score - cut")
    )
    capped_history = history.withColumn(
        "length", F.least(F.coalesce("length", F.lit(0)), F.lit(depth))
    )
    shortlist = materialize(_get_exhaustive_top_k(capped_history, excess, depth))

    cutoffs = prefixes.filter(F.col("place") > depth).selectExpr(
        "product_id", "cut", "neighbour_id AS id"
    )
    long_lists = null_safe_lookup_join(neighbours, cutoffs, ["product_id"], "left_semi")
    cutoffs = materialize(
        null_safe_lookup_join(
            history.select(*USER_PRODUCT_KEYS), cutoffs, ["product_id"]
        )
    )
    lookups = null_safe_lookup_join(
        cutoffs,
        shortlist.selectExpr("user_id", "product_id AS neighbour_id"),
        ["user_id"],
    )
    residuals = lookups.join(long_lists, ["product_id", "neighbour_id"])
    residuals = residuals.selectExpr(
        "user_id", "neighbour_id AS product_id", "least(score, cut) AS score"
    )
    scores = (
        union_all([shortlist, residuals])
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(F.sum("score").alias("score"))
    )

    # Lower bounds on the ascending sort key of any product outside the shortlist.
    bounds = cutoffs.groupBy("user_id").agg(
        F.sum("cut").alias("cuts"), F.max("id").alias("id")
    )
    last_shortlisted = shortlist.filter(F.col("place") == depth).selectExpr(
        "user_id", "struct(*) AS last"
    )
    sort_key = F.struct(-F.col("score"), "product_id")
    outranks_unlisted = sort_key < F.struct(
        -F.col("cuts"), F.col("id").alias("product_id")
    )
    outranks_listed = sort_key <= F.struct(
        -F.expr("last.score + cuts"), "last.product_id"
    )
    is_verified = F.isnull("cuts") | (
        outranks_unlisted & (F.isnull("last") | outranks_listed)
    )
    top_k = (
        get_top_k_per_user(scores, k)
        .join(bounds, "user_id", "left")
        .join(last_shortlisted, "user_id", "left")
    )
    verified = top_k.withColumn(
        "proven", F.count_if(is_verified).over(Window.partitionBy("user_id"))
    )
    verified = verified.filter(F.isnull("cuts") | (F.col("proven") == k))
    return materialize(verified.select(*USER_PRODUCT_KEYS, "score", "place"))
