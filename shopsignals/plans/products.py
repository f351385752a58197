"""Reports on products and product types."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_timestamp
from shopsignals.functions.times import utc_day
from shopsignals.operators.activity import (
    ACTION_COLUMNS,
    USER_PRODUCT_KEYS,
    action_counts,
    impressions,
    explode_type_tokens,
)
from shopsignals.operators.journeys import build_funnel
from shopsignals.operators.ranking import top_k_per_group
from shopsignals.sources.shop import Shop


def merge_type_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both manually maintained type lists on commas, then merge and deduplicate them."""
    return explode_type_tokens(*Shop(spark, data_dir).type_lists())


def product_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, actions and active users by day and product, with subtotals and totals."""
    is_impression = F.col("action") == "impression"
    count_columns = ("impressions", "views", "adds", "checks")
    # Pre-aggregate events per user because the cube expands each input row into four.
    per_user = (
        _union_impressions_and_actions(Shop(spark, data_dir))
        .groupBy(
            utc_day("access_ts").alias("event_day"),
            "product_id",
            F.when(~is_impression, F.col("user_id")).alias("user_id"),
        )
        .agg(F.count_if(is_impression).alias("impressions"), *action_counts())
    )
    grain = F.get(
        F.lit(["day_product", "day", "product", "all"]), F.grouping_id().cast("int")
    )
    return (
        per_user.cube("event_day", "product_id")
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_distinct("user_id").alias("users"),
        )
        .select("grain", "event_day", "product_id", *count_columns, "users")
    )


def top_products_per_type(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per type by distinct users, to show to new visitors.

    Products missing from the type lists are ranked under a null type.
    """
    shop = Shop(spark, data_dir)
    products = (
        shop.actions()
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(F.max(F.col("action") != "view").alias("carted"))
        .groupBy("product_id")
        .agg(F.count("*").alias("users"), F.count_if("carted").alias("cart_users"))
        .join(shop.product_types(), "product_id", "left")
    )
    sort_order = [F.desc("users"), F.desc("cart_users"), "product_id"]
    top_k = top_k_per_group(products, ["type_id"], sort_order, k)
    return top_k.select("type_id", "place", "product_id", "users", "cart_users")


def trending_products(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Return each day's top ``k`` products by day-over-day increase in distinct viewers."""
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("event_day"))
    previous_day = product_window.rangeBetween(-1, -1)
    trending = (
        Shop(spark, data_dir)
        .timed_views()
        .groupBy(utc_day("access_ts").alias("event_day"), "product_id")
        .agg(F.count_distinct("user_id").alias("viewers"))
        .withColumn(
            "previous_viewers", F.zeroifnull(F.sum("viewers").over(previous_day))
        )
        .withColumn("rise", F.col("viewers") - F.col("previous_viewers"))
        .filter(F.col("rise") > 0)
    )
    top_k = top_k_per_group(trending, ["event_day"], [F.desc("rise"), "product_id"], k)
    return top_k.select(
        "event_day", "place", "product_id", "viewers", "previous_viewers", "rise"
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per product at each ordered funnel stage: impression, view, add and check."""
    shop = Shop(spark, data_dir)
    cart_actions = shop.cart_actions()
    stages = {
        "shown_users": impressions(shop.timed_searches("items")),
        "viewed_users": shop.views(),
        "added_users": cart_actions.filter(F.col("action") == "add"),
        "checked_users": cart_actions.filter(F.col("action") == "check"),
    }
    user_counts = [
        F.count_if(F.col("stage") == stage).alias(name)
        for stage, name in enumerate(stages)
    ]
    return (
        build_funnel(list(stages.values()), USER_PRODUCT_KEYS)
        .groupBy("product_id")
        .agg(*user_counts)
    )


def _union_impressions_and_actions(shop: Shop) -> DataFrame:
    """Union impressions and actions, keeping only rows with a timestamp."""
    impressions_df = impressions(shop.events("search", "user_id", "items"))
    impressions_df = impressions_df.withColumn("action", F.lit("impression")).select(
        *ACTION_COLUMNS
    )
    return impressions_df.unionByName(shop.actions()).filter(has_timestamp())
