"""Keyword signal job, which also serves as an example of adding a custom rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators.ranking import top_k_per_group
from shopsignals.sources.shop import Shop
from shopsignals.streaming.signals import SignalJob, replay_jobs


def favourite_keywords(searches: DataFrame) -> DataFrame:
    """Return each known user's most frequent keyword.

    Keywords are compared exactly, and ties go to the lexicographically smallest.
    """
    counts = (
        searches.dropna(subset=["user_id", "keyword"])
        .groupBy("user_id", "keyword")
        .count()
    )
    top_keywords = top_k_per_group(counts, ["user_id"], [F.desc("count"), "keyword"], 1)
    return top_keywords.select("user_id", "keyword")


KEYWORD_JOB = SignalJob.from_rule(
    "keywords", "search", "user_keywords", favourite_keywords
)


def stream_custom_rule_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search log through a custom rule that emits each user's top keyword per batch."""
    return replay_jobs([KEYWORD_JOB], Shop(spark, data_dir).table("search_log")).drop(
        "job"
    )
