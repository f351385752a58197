"""A persistent table of activity aggregated by user and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators.activity import USER_PRODUCT_KEYS, action_counts, all_actions
from shopsignals.operators.parsing import parse_lines
from shopsignals.sinks.keyed import KeyedTable
from shopsignals.sources.shop import Shop
from shopsignals.streaming.runner import TableJob


class InterestTable(TableJob):
    """Maintains view, add and check counts and first/last timestamps per user and product.

    Spark's state store holds the running totals, and each batch upserts the pairs it changed.
    """

    output_mode = "update"

    @property
    def interest(self) -> KeyedTable:
        schema = (
            "user_id string, product_id string, views bigint, adds bigint, checks bigint, "
            "first_ts timestamp, last_ts timestamp, last_batch int"
        )
        return self.keyed_table("interest", schema, USER_PRODUCT_KEYS)

    def prepare(self, detail_lines: DataFrame, cart_lines: DataFrame) -> DataFrame:
        actions = all_actions(
            parse_lines(detail_lines, "detail"), parse_lines(cart_lines, "cart")
        )
        return actions.groupBy(*USER_PRODUCT_KEYS).agg(
            *action_counts(),
            F.min("access_ts").alias("first_ts"),
            F.max("access_ts").alias("last_ts"),
            F.max("batch_no").alias("last_batch"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.interest.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self.interest.read()


def stream_interest_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the detail and cart logs into a table of actions keyed by user and product."""
    shop = Shop(spark, data_dir)
    return InterestTable(spark, output).run(
        shop.stream("detail_log"), shop.stream("cart_log")
    )
