"""Jobs for current cart state and cart abandonment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import (
    ADD_PATH,
    CHECK_PATH,
    REMOVE_PATH,
    UPDATE_PATH,
    has_timestamp,
)
from shopsignals.functions.text import plain_count
from shopsignals.functions.times import HOUR_MS, elapsed_ms
from shopsignals.operators.activity import (
    USER_PRODUCT_KEYS,
    drop_incomplete_pairs,
    filter_by_paths,
    keep_successful,
)
from shopsignals.operators.sequences import with_follow_up
from shopsignals.sources.shop import Shop


def cart_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each user's cart from their successful cart requests.

    A product's latest add, update or removal determines its presence and quantity. It is
    ``checked`` if the latest check request after that change selected it.
    """
    cart_events = keep_successful(Shop(spark, data_dir).events("cart")).filter(
        has_timestamp()
    )
    requests = filter_by_paths(
        cart_events, ADD_PATH, UPDATE_PATH, REMOVE_PATH, CHECK_PATH
    )
    is_check = F.col("request_path") == CHECK_PATH
    products = F.when(is_check, F.col("items")).otherwise(F.array("product_id"))
    event_order = F.struct("access_ts", "line_id").alias("moment")
    change = F.struct(
        event_order,
        (F.col("request_path") == REMOVE_PATH).alias("removes"),
        plain_count(F.col("quantity")).alias("quantity"),
    )
    check = F.struct(event_order, (F.col("checked") == "true").alias("ticks"))
    is_selected = F.col("check.ticks") & (
        F.col("check.moment") > F.col("change.moment")
    )
    return (
        drop_incomplete_pairs(requests.withColumn("product_id", F.explode(products)))
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.max(F.when(~is_check, change)).alias("change"),
            F.max(F.when(is_check, check)).alias("check"),
        )
        .filter(~F.col("change.removes"))
        .select(
            *USER_PRODUCT_KEYS,
            "change.quantity",
            is_selected.eqNullSafe(True).alias("checked"),
            F.col("change.moment.access_ts").alias("changed_ts"),
        )
    )


def abandoned_cart_products(
    spark: SparkSession, data_dir: str, *, hours: int = 24
) -> DataFrame:
    """Find products a user added but did not check within ``hours`` of the last add, for reminders.

    Adds that had not yet timed out when the latest log line arrived are excluded.
    """
    shop = Shop(spark, data_dir)
    timeout_ms = hours * HOUR_MS
    actions = shop.cart_actions().filter(has_timestamp())
    expired_adds = (
        actions.filter(F.col("action") == "add")
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(F.max("access_ts").alias("access_ts"), F.count("*").alias("adds"))
        .filter(elapsed_ms("access_ts", shop.last_receipt("cart")) > timeout_ms)
    )
    selections = actions.filter(
        (F.col("action") == "check") & (F.col("checked") == "true")
    )
    return (
        with_follow_up(
            expired_adds, selections, USER_PRODUCT_KEYS, "selected", timeout_ms
        )
        .filter(~F.col("selected"))
        .select(*USER_PRODUCT_KEYS, F.col("access_ts").alias("added_ts"), "adds")
    )
