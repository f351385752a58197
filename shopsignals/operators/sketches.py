"""Approximate distinct user counts with HyperLogLog sketches, which merge without double counting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.functions.times import utc_day

# 2**13 registers: a standard error of about 1.2% in at most 8 KB.
_HLL_BITS = 13


def user_sketch() -> Column:
    """Build a sketch of a group's distinct users. Ids are hashed because sketches skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_BITS)


def daily_view_summaries(timed_views: DataFrame) -> DataFrame:
    """Return the exact ``views`` count and a ``viewers`` sketch per product and day."""
    by_product_day = timed_views.groupBy(
        "product_id", utc_day("access_ts").alias("event_day")
    )
    return by_product_day.agg(
        F.count("*").alias("views"), user_sketch().alias("viewers")
    )


def merge_view_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries into one per key, for example to add late-arriving data to a daily summary."""
    return summaries.groupBy(*keys).agg(
        F.sum("views").alias("views"), F.hll_union_agg("viewers").alias("viewers")
    )


def rolling_viewers(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct viewers over the trailing ``window_days`` from ``daily_view_summaries``."""
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("event_day"))
    merged_sketch = F.hll_union_agg("viewers").over(
        product_window.rangeBetween(1 - window_days, 0)
    )
    estimate = F.hll_sketch_estimate(merged_sketch).alias(f"viewers_{window_days}d")
    return summaries.select("product_id", "event_day", "views", estimate)
