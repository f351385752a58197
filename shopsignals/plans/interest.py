"""User-product interest signals and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_user, has_timestamp
from shopsignals.functions.times import DAY_MS, elapsed_ms
from shopsignals.operators.activity import USER_PRODUCT_KEYS, explode_distinct_items
from shopsignals.operators.browsing import SEARCH_COLUMNS, longest_browsing
from shopsignals.operators.joins import union_all
from shopsignals.operators.messages import decode_messages, explode_message_products
from shopsignals.sinks.tables import save_result
from shopsignals.sources.shop import Shop
from shopsignals.workspace import materialize

# Sums of decayed weights below this threshold have lost precision and are reported as 0.
_NEGLIGIBLE_SCORE = 1e-300


def user_product_interest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write search, view and cart signals as recommender input, one row per user and product.

    ``search_hits`` and ``browsing_seconds`` cover the published searches that listed the product,
    and ``cart_batches`` counts the batches in which it was added or checked.
    """
    shop = Shop(spark, data_dir)
    searches = shop.events("search", "user_id", "items").filter(has_user())
    searches = materialize(searches.select("batch_no", *SEARCH_COLUMNS))
    search_hits = explode_distinct_items(longest_browsing(searches, scope=["batch_no"]))
    cart_batches = shop.cart_actions().select(*USER_PRODUCT_KEYS, "batch_no").distinct()
    browsing_seconds = F.col("browsing_time").alias("browsing_seconds")
    signals = union_all(
        [
            search_hits.select(
                *USER_PRODUCT_KEYS, F.lit(1).alias("search_hits"), browsing_seconds
            ),
            shop.views().select(*USER_PRODUCT_KEYS, F.lit(1).alias("views")),
            cart_batches.select(*USER_PRODUCT_KEYS, F.lit(1).alias("cart_batches")),
        ]
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in signals.columns
        if name not in USER_PRODUCT_KEYS
    ]
    return save_result(
        signals.groupBy(*USER_PRODUCT_KEYS).agg(*totals), output, "interest"
    )


def decayed_interest_scores(
    spark: SparkSession, data_dir: str, *, half_life_days: float = 3.0
) -> DataFrame:
    """Score user-product interest, halving each action's weight every ``half_life_days``.

    Age is measured as of the latest log line's arrival, so the same logs give the same scores.
    """
    shop = Shop(spark, data_dir)
    age_days = elapsed_ms("access_ts", shop.last_receipt("detail", "cart")) / DAY_MS
    score = F.sum(F.pow(0.5, F.greatest(age_days, F.lit(0.0)) / half_life_days))
    return (
        shop.actions()
        .filter(has_timestamp())
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.count("*").alias("actions"),
            F.max("access_ts").alias("last_ts"),
            F.when(score < _NEGLIGIBLE_SCORE, 0.0).otherwise(score).alias("score"),
        )
    )


def message_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal counts and browsing time per product using only the published messages.

    A search message's browsing time is split evenly among the products it lists.
    """
    messages = decode_messages(
        Shop(spark, data_dir).table("signal_messages").distinct()
    )
    seconds_per_product = F.greatest("browsing_time", F.lit(0)) / F.col("listed")
    return (
        explode_message_products(messages)
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("kind") == "product").alias("direct_signals"),
            F.count_if(F.col("kind") == "search").alias("listings"),
            F.sum(seconds_per_product).alias("browsing_seconds"),
        )
    )
