"""Approximate metrics from mergeable sketches, which use fixed memory regardless of input size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_user
from shopsignals.functions.text import normalize_search_tokens
from shopsignals.operators.browsing import with_browsing_time
from shopsignals.operators.messages import decode_messages, explode_message_products
from shopsignals.operators.sketches import (
    daily_view_summaries,
    rolling_viewers,
    user_sketch,
)
from shopsignals.sinks.tables import save_result
from shopsignals.sources.shop import Shop

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)
# Pre-merge token sketches in this many groups so no task receives one from every other task.
_MERGE_GROUPS = 256


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users each product reached through the published signals."""
    messages = decode_messages(Shop(spark, data_dir).table("signal_messages")).filter(
        has_user()
    )
    return (
        explode_message_products(messages)
        .groupBy("product_id")
        .agg(
            F.max("msg_ts").alias("last_ts"),
            F.hll_sketch_estimate(user_sketch()).alias("users_estimate"),
        )
    )


def approx_rolling_viewers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write daily product summaries and estimate rolling seven-day viewers from them alone."""
    summaries = daily_view_summaries(Shop(spark, data_dir).timed_views())
    return rolling_viewers(save_result(summaries, output, "view-summaries"))


def approx_browsing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of browsing time per sort order and direction."""
    fractions = [percent / 100 for percent in _PERCENTILES]
    quantiles = F.percentile_approx("browsing_time", fractions, _QUANTILE_ACCURACY)
    return (
        with_browsing_time(Shop(spark, data_dir).timed_searches("client_args"))
        .filter(F.col("browsing_time").isNotNull())
        .groupBy("order_by", "reverse")
        .agg(
            F.count("*").alias("gaps"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_frequent_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find all search tokens with at least ``min_share`` of occurrences, in bounded memory.

    Tokens with a share below ``min_share - tolerance`` are never reported, and the error in each
    count is at most ``tolerance`` times the total.
    """
    # Sketch error is at most 3.5 / max_tracked of the total; keep it below half the tolerance.
    max_tracked = math.ceil(8 / tolerance)
    max_results = math.ceil(1 / (min_share - tolerance))
    searches = Shop(spark, data_dir).events("search", "keyword_tokenizer")
    return (
        searches.select(
            F.explode(normalize_search_tokens("keyword_tokenizer")).alias("token")
        )
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Without a grouping key, an empty task emits an empty sketch, which Spark cannot serialise.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})")), "total"
        )
        .toDF("token", "count_estimate", "total")
        .filter(F.col("count_estimate") >= F.col("total") * (min_share - tolerance / 2))
    )
