"""Search analytics: keyword volume, click-through rate, dwell time and query reformulation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_user, has_timestamp
from shopsignals.functions.text import normalize_keyword, normalize_search_tokens
from shopsignals.functions.times import SESSION_GAP_MS, elapsed_ms
from shopsignals.operators.activity import (
    USER_PRODUCT_KEYS,
    impressions,
    keep_successful,
    explode_distinct_items,
)
from shopsignals.operators.joins import semi_join
from shopsignals.operators.journeys import with_clicks
from shopsignals.operators.parsing import with_column_evaluated_once
from shopsignals.operators.ranking import top_k_per_group
from shopsignals.operators.reach import count_with_reach
from shopsignals.operators.sequences import asof_join, with_previous_line
from shopsignals.sources.shop import Shop
from shopsignals.workspace import materialize


def keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search, user and product counts and the zero-result rate per normalized keyword."""
    counts = count_with_reach(
        _keyword_searches(Shop(spark, data_dir)),
        ["keyword"],
        searches=F.lit(True),
        empty_results=F.array_size("items") == 0,
    )
    empty_share = (F.col("empty_results") / F.col("searches")).alias("empty_share")
    return counts.select(
        "keyword", "searches", "users", "products", "empty_results", empty_share
    )


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword changes between a user's consecutive searches within 30 minutes.

    Used for related-search suggestions. ``rescues`` counts changes from a keyword with no results
    to one with results.
    """
    searches = _keyword_searches(Shop(spark, data_dir)).filter(
        has_timestamp() & has_user()
    )
    searches = searches.withColumn("results", F.array_size("items"))
    lag_columns = {
        f"from_{name}": F.col(name) for name in ("keyword", "access_ts", "results")
    }
    return (
        with_previous_line(searches, ["user_id"], lag_columns)
        .filter(F.col("from_keyword") != F.col("keyword"))
        .filter(elapsed_ms("from_access_ts", "access_ts") <= SESSION_GAP_MS)
        .groupBy("from_keyword", F.col("keyword").alias("to_keyword"))
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("user_id").alias("users"),
            F.count_if((F.col("from_results") == 0) & (F.col("results") > 0)).alias(
                "rescues"
            ),
        )
    )


def view_search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each timestamped view to the user's latest search that listed the product.

    The lookback window is 30 minutes.
    """
    shop = Shop(spark, data_dir)
    view_columns = ["line_id", "item_position", *USER_PRODUCT_KEYS]
    views = materialize(shop.timed_views().select(*view_columns, "access_ts"))
    all_impressions = impressions(shop.timed_searches("client_args", "items"))
    # Most results are never viewed, so filter them out before the as-of join sorts by time.
    viewed_impressions = semi_join(all_impressions, views.select(*USER_PRODUCT_KEYS))
    # The max of this struct breaks timestamp ties by last line, then the product's first position.
    search_struct = F.struct(
        "line_id", (-F.col("list_position")).alias("negated_position"), "keyword"
    )
    return asof_join(
        views, viewed_impressions, USER_PRODUCT_KEYS, search_struct
    ).select(
        *view_columns,
        F.col("match.line_id").alias("search_line_id"),
        "match.keyword",
        (-F.col("match.negated_position")).alias("list_position"),
        F.col("distance_ms").alias("delay_ms"),
    )


def search_position_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click-through rate of search results by sort order, page and list position."""
    return (
        Shop(spark, data_dir)
        .clicks("client_args")
        .groupBy("order_by", "page", "list_position")
        .agg(F.count("*").alias("impressions"), F.count_if("clicked").alias("clicked"))
        .withColumn("click_rate", F.col("clicked") / F.col("impressions"))
    )


def token_product_index(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` most-clicked products for each search token."""
    shop = Shop(spark, data_dir)
    searches = shop.timed_searches("keyword_tokenizer", "items")
    searches = searches.withColumn(
        "tokens", F.array_distinct(normalize_search_tokens("keyword_tokenizer"))
    )
    click_counts = (
        with_clicks(explode_distinct_items(searches), shop.timed_views())
        .withColumn("token", F.explode_outer("tokens"))
        .groupBy("token", "product_id")
        .agg(F.count_if("clicked").alias("clicked"), F.count("*").alias("searches"))
        .filter(F.col("token").isNotNull() & (F.col("clicked") > 0))
    )
    top_products = top_k_per_group(
        click_counts, ["token"], [F.desc("clicked"), "searches", "product_id"], k
    )
    return top_products.select("token", "place", "product_id", "clicked", "searches")


def search_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dwell time from each search to the user's next request of any kind.

    Unlike browsing time, dwell time is attributed to the earlier request. The session times out
    after 30 minutes.
    """
    requests = Shop(spark, data_dir).user_requests()
    requests = materialize(requests.select("feed", "line_id", "user_id", "access_ts"))
    searches = requests.filter(F.col("feed") == "search")
    # Break timestamp ties by the feed closest to a purchase, which sorts first alphabetically.
    with_next_request = asof_join(
        searches,
        requests,
        ["user_id"],
        F.col("feed"),
        strictly_later=True,
        on_tie=F.min,
    )
    dwell_ms = F.col("distance_ms").alias("dwell_ms")
    next_feed = F.col("match").alias("next_feed")
    return with_next_request.select("line_id", "user_id", dwell_ms, next_feed)


def _keyword_searches(shop: Shop) -> DataFrame:
    """Return successful searches with a non-null, normalized keyword."""
    searches = keep_successful(shop.events("search", "user_id", "client_args", "items"))
    keyword = normalize_keyword("client_args.keyword")
    normalized = with_column_evaluated_once(
        searches.drop("keyword"), "keyword", keyword
    )
    return normalized.filter(F.col("keyword").isNotNull())
