"""Collaborative filtering based on exact co-occurrence counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators.activity import USER_PRODUCT_KEYS
from shopsignals.operators.cooccurrence import (
    ITEM_PAIR_COLUMNS,
    count_frequent_pairs,
    select_basket_items,
    find_pair_occurrences,
    find_frequent_triples,
)
from shopsignals.operators.joins import semi_join, null_safe_lookup_join, union_all
from shopsignals.operators.ranking import top_k_per_group
from shopsignals.operators.recommending import (
    find_nearest_products,
    recommend_popular_unseen,
    rank_products_by_popularity,
    recommend_neighbours,
)
from shopsignals.operators.similarity import find_similar_baskets
from shopsignals.sinks.tables import save_result
from shopsignals.sources.shop import Shop
from shopsignals.workspace import materialize


def similar_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each product's twenty nearest neighbours based on shared users."""
    user_products = materialize(Shop(spark, data_dir).user_products())
    return save_result(find_nearest_products(user_products), output, "neighbours")


def neighbour_recommendations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write ten unseen products per user from the neighbours of those they viewed or carted."""
    user_products = materialize(Shop(spark, data_dir).user_products())
    recommendations = recommend_neighbours(
        user_products, find_nearest_products(user_products)
    )
    return save_result(recommendations, output, "recommendations")


def suggested_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a type for each product missing from the manual lists by weighted neighbour vote.

    A neighbour votes for each of its types, weighted by how many users it shares with the product.
    """
    shop = Shop(spark, data_dir)
    types = shop.product_types()
    neighbours = find_nearest_products(materialize(shop.user_products()))
    unlabelled_pairs = neighbours.join(types, "product_id", "left_anti")
    votes = (
        null_safe_lookup_join(
            unlabelled_pairs,
            types.withColumnRenamed("product_id", "neighbour_id"),
            ["neighbour_id"],
        )
        .groupBy("product_id", "type_id")
        .agg(F.sum("shared_users").alias("votes"), F.count("*").alias("neighbours"))
    )
    return top_k_per_group(votes, ["product_id"], [F.desc("votes"), "type_id"], 1).drop(
        "place"
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the neighbour and popularity recommenders on the latest batch's new interactions."""
    shop = Shop(spark, data_dir)
    is_new = F.min("batch_no") == shop.last_batch("detail", "cart")
    pairs = materialize(
        shop.actions().groupBy(*USER_PRODUCT_KEYS).agg(is_new.alias("is_new"))
    )
    history, held_out = (
        pairs.filter(F.col("is_new") == flag).select(*USER_PRODUCT_KEYS)
        for flag in (False, True)
    )
    test_user_history = materialize(semi_join(history, held_out.select("user_id")))
    recommendations = {
        "neighbours": recommend_neighbours(
            test_user_history, find_nearest_products(history)
        ),
        "popular": recommend_popular_unseen(
            test_user_history, rank_products_by_popularity(history)
        ),
    }
    targets = semi_join(held_out, test_user_history.select("user_id"))
    return compute_hit_rates(recommendations, targets)


def compute_hit_rates(
    recommendations: dict[str, DataFrame], targets: DataFrame
) -> DataFrame:
    """Return one row of hit metrics per method, comparing its recommended pairs to ``targets``."""
    sources = {"_target": targets, **recommendations}
    tagged_pairs = union_all(
        [
            df.select(*USER_PRODUCT_KEYS, F.lit(1).alias(name))
            for name, df in sources.items()
        ]
    )
    per_user = (
        tagged_pairs.groupBy(*USER_PRODUCT_KEYS)
        .agg(*(F.max(name).alias(name) for name in sources))
        .groupBy("user_id")
        .agg(
            *(F.count(name).alias(name) for name in sources),
            *(
                F.count(F.col(name) * F.col("_target")).alias(f"{name}_hits")
                for name in recommendations
            ),
        )
    )

    def build_summary(method: str) -> Column:
        hits = F.col(f"{method}_hits")
        return F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("test_users"),
            F.zeroifnull(F.sum("_target")).alias("targets"),
            F.zeroifnull(F.sum(method)).alias("recommended"),
            F.zeroifnull(F.sum(hits)).alias("hits"),
            F.count_if(hits > 0).alias("hit_users"),
        )

    return (
        per_user.agg(F.array(*map(build_summary, recommendations)).alias("methods"))
        .select(F.inline("methods"))
        .withColumn("hit_rate", F.try_divide("hit_users", "test_users"))
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    min_products: int = 5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find user pairs whose product overlap is at least ``min_similarity``, without a cross join."""
    basket_items = materialize(
        select_basket_items(Shop(spark, data_dir).user_products(), *USER_PRODUCT_KEYS)
    )
    similar_pairs = find_similar_baskets(basket_items, min_products, min_similarity)
    return similar_pairs.toDF("user_a", "user_b", "shared_products", "similarity")


def cart_association_rules(
    spark: SparkSession, data_dir: str, *, min_confidence: float = 0.5
) -> DataFrame:
    """Mine cart association rules with one or two antecedent products, for product bundling.

    Each rule has a single consequent and requires a minimum support of two users.
    """
    basket_items = materialize(
        select_basket_items(
            Shop(spark, data_dir).cart_actions(), *USER_PRODUCT_KEYS
        ).distinct()
    )
    num_baskets = basket_items.select("basket").distinct().count()
    occurrences = find_pair_occurrences(basket_items)
    pairs = materialize(count_frequent_pairs(occurrences))
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))

    def to_itemsets(df: DataFrame, *item_columns: str) -> DataFrame:
        return df.select(F.array(*item_columns).alias("products"), "baskets")

    triples = to_itemsets(
        find_frequent_triples(occurrences, pairs), *ITEM_PAIR_COLUMNS, "item_c"
    )
    rules = (
        triples.unionByName(to_itemsets(pairs, *ITEM_PAIR_COLUMNS))
        .withColumn("then_product", F.explode("products"))
        .withColumn("given_products", F.array_remove("products", F.col("then_product")))
    )
    antecedents = to_itemsets(item_counts, "item").unionByName(
        to_itemsets(pairs, *ITEM_PAIR_COLUMNS)
    )
    confidence = F.col("baskets") / F.col("given_baskets")
    rules = null_safe_lookup_join(
        rules, antecedents.toDF("given_products", "given_baskets"), ["given_products"]
    )
    rules = rules.filter(confidence >= min_confidence)
    return null_safe_lookup_join(
        rules, item_counts.toDF("then_product", "then_baskets"), ["then_product"]
    ).select(
        "given_products",
        "then_product",
        "baskets",
        confidence.alias("confidence"),
        (confidence * num_baskets / F.col("then_baskets")).alias("lift"),
    )
