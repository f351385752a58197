"""Track the longest browsing times across micro-batches, unlike the per-batch search job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_user, has_timestamp
from shopsignals.operators.browsing import (
    SEARCH_COLUMNS,
    TOP_SEARCHES,
    longest_browsing,
)
from shopsignals.operators.parsing import parse_lines
from shopsignals.operators.ranking import top_with_ties
from shopsignals.sinks.keyed import KeyedTable, combine_by
from shopsignals.sources.replay import Replay
from shopsignals.sources.shop import Shop
from shopsignals.streaming.runner import TableJob
from shopsignals.workspace import cached


class LongestBrowsing(TableJob):
    """Maintains each known user's searches with the two longest browsing times so far.

    Browsing time is measured from the latest event time among the user's previously received
    searches. A search older than that has no browsing time, and earlier gaps are never recomputed.
    """

    @property
    def clocks(self) -> KeyedTable:
        schema = "user_id string, latest_time bigint"
        keep_latest = combine_by(F.max)
        return self.keyed_table(
            "clocks", schema, ["user_id"], keep_latest, hash_key="user_id"
        )

    @property
    def longest(self) -> KeyedTable:
        schema = (
            "line_id bigint, user_id string, batch_no int, items array<string>, "
            "browsing_time bigint"
        )
        keep_longest = partial(top_with_ties, score="browsing_time", k=TOP_SEARCHES)
        return self.keyed_table("longest", schema, ["user_id"], keep_longest)

    def prepare(self, search_lines: DataFrame) -> DataFrame:
        searches = parse_lines(search_lines, "search", ["user_id", "items"])
        return searches.filter(has_timestamp() & has_user()).select(
            "batch_no", *SEARCH_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            previous_times = self.clocks.rows_for(
                batch.select("user_id"), before=batch_id
            )
            top_searches = longest_browsing(
                batch, resume_from=previous_times, drop_first=True
            )
            latest_times = batch.groupBy("user_id").agg(
                F.max("access_time").alias("latest_time")
            )
            self.write_all(
                batch_id,
                (self.longest.merge, top_searches.drop("access_time", "access_ts")),
                (self.clocks.merge, latest_times),
            )

    def result(self) -> DataFrame:
        return self.longest.read()


def stream_top_browsing_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search log and keep each user's two longest browsing times across batches."""
    return LongestBrowsing(spark).run_replay(
        Replay(Shop(spark, data_dir).table("search_log"))
    )
