"""Interest signals computed over the full history of the live logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_user
from shopsignals.functions.times import (
    SECOND_MS,
    SESSION_GAP_MS,
    elapsed_ms,
    time_bucket,
    utc_day,
)
from shopsignals.operators.activity import (
    USER_PRODUCT_KEYS,
    action_counts,
    explode_distinct_items,
)
from shopsignals.operators.browsing import (
    SEARCH_COLUMNS,
    TOP_SEARCHES,
    longest_browsing,
    with_browsing_time,
)
from shopsignals.operators.joins import union_all
from shopsignals.operators.ranking import with_rank
from shopsignals.operators.sequences import with_previous_line
from shopsignals.operators.signals import SIGNAL_FIELDS, cart_signals, search_signals
from shopsignals.sources.shop import Shop
from shopsignals.workspace import materialize


def search_top_browsing(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_SEARCHES,
    drop_first: bool = False,
    drop_anonymous: bool = False,
) -> DataFrame:
    """Return each user's top ``k`` search result lists by browsing time, including ties.

    Failed and malformed lines are included. Lines without a user are ranked as one group unless
    ``drop_anonymous`` is set. Searches with a null browsing time rank last, or are excluded if
    ``drop_first`` is set.
    """
    searches = Shop(spark, data_dir).events("search", *SIGNAL_FIELDS["search"])
    if drop_anonymous:
        searches = searches.filter(has_user())
    searches = materialize(searches.select(*SEARCH_COLUMNS))
    top_searches = longest_browsing(searches, k=k, drop_first=drop_first)
    return top_searches.select("user_id", "items", "browsing_time")


def search_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search with the user's previous search time, the time gap and the gap's rank."""
    searches = with_browsing_time(Shop(spark, data_dir).events("search", "user_id"))
    gaps = searches.select(
        "line_id", "user_id", "access_time", "before_time", "browsing_time"
    )
    return with_rank(materialize(gaps), ["user_id"], "browsing_time", "gap_rank")


def daily_interesting_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in the top two searches by browsing time, per known user and day.

    The day's first search and searches with a null result list are excluded from the ranking.
    """
    searches = Shop(spark, data_dir).timed_searches("items")
    top_searches = longest_browsing(
        materialize(
            searches.select(utc_day("access_ts").alias("event_day"), *SEARCH_COLUMNS)
        ),
        scope=["event_day"],
        competes=F.col("items").isNotNull(),
        drop_first=True,
    )
    return (
        explode_distinct_items(top_searches)
        .groupBy("event_day", *USER_PRODUCT_KEYS)
        .agg(
            F.max("browsing_time").alias("browsing_time"),
            F.count("*").alias("searches"),
        )
    )


def detail_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-product pairs for successful detail page views, including duplicates."""
    return Shop(spark, data_dir).views().select(*USER_PRODUCT_KEYS)


def cart_added_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-product pairs for add-to-cart events, including duplicates."""
    return (
        Shop(spark, data_dir)
        .cart_actions()
        .filter(F.col("action") == "add")
        .select(*USER_PRODUCT_KEYS)
    )


def cart_checked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-product pairs for cart check and uncheck events, including duplicates."""
    return (
        Shop(spark, data_dir)
        .cart_actions()
        .filter(F.col("action") == "check")
        .select(*USER_PRODUCT_KEYS)
    )


def cart_interest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cart adds and checks per user and product."""
    return (
        Shop(spark, data_dir)
        .cart_actions()
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(*action_counts())
        .drop("views")
    )


def replay_trigger_signals(
    spark: SparkSession, data_dir: str, *, trigger_seconds: int = 5
) -> DataFrame:
    """Simulate the search and cart jobs' output with a micro-batch every ``trigger_seconds``.

    Both jobs are stateless across batches, so this shows how the trigger interval affects results.
    """
    shop = Shop(spark, data_dir)
    batch_keys = ["slot_start"]
    slot_start = (
        time_bucket("received_at", trigger_seconds * SECOND_MS) * trigger_seconds
    )
    searches, carts = (
        shop.events(feed, *SIGNAL_FIELDS[feed]).withColumn("slot_start", slot_start)
        for feed in ("search", "cart")
    )
    searches = materialize(searches.select(*batch_keys, *SEARCH_COLUMNS))
    return union_all(
        [search_signals(searches, batch_keys), cart_signals(carts, batch_keys)]
    ).drop("topic")


def trigger_interval_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    intervals: Sequence[int] = (5, 60, 600, 3600, 86400),
) -> DataFrame:
    """Return the share of browsing times the search job measures per trigger interval in seconds.

    The job measures a gap only if both searches arrive in the same batch. This counts gaps within
    known users' sessions to show the trade-off between trigger latency and coverage.
    """
    lag_columns = {
        "before_ts": F.col("access_ts"),
        "before_receipt": F.col("received_at"),
    }
    current_batch, previous_batch = (
        F.floor(F.unix_seconds(ts_column) / F.col("trigger_seconds"))
        for ts_column in ("received_at", "before_receipt")
    )
    return (
        with_previous_line(
            Shop(spark, data_dir).timed_searches(), ["user_id"], lag_columns
        )
        .filter(elapsed_ms("before_ts", "access_ts") <= SESSION_GAP_MS)
        .withColumn("trigger_seconds", F.explode(F.lit(list(intervals))))
        .groupBy("trigger_seconds")
        .agg(
            F.count("*").alias("gaps"),
            F.count_if(current_batch == previous_batch).alias("measured"),
        )
        .withColumn("share", F.col("measured") / F.col("gaps"))
    )
