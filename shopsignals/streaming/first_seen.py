"""Streaming deduplication: emit each key's first occurrence, however late its duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators.activity import USER_PRODUCT_KEYS, cart_actions
from shopsignals.operators.joins import union_all
from shopsignals.operators.parsing import parse_lines
from shopsignals.operators.signals import SIGNAL_FIELDS
from shopsignals.sinks.tables import BatchLog
from shopsignals.sources.feeds import LOG_SCHEMA
from shopsignals.sources.replay import Replay
from shopsignals.sources.shop import Shop
from shopsignals.streaming.runner import TableJob
from shopsignals.workspace import cached


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate a stream for update mode, setting ``is_new`` for keys not seen in earlier batches.

    ``dropDuplicates`` would shuffle all rows of a hot key to one task and keep an arbitrary one.
    An aggregation combines duplicates before the shuffle and can choose which to keep. A key is
    new while all its rows share one batch timestamp, which Spark restores when retrying a batch.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    with_batch_time = stream.withColumn("_batch_time", F.current_timestamp())
    return with_batch_time.groupBy(*keys).agg(*aggregations, is_new)


class NewCartPairs(TableJob):
    """Appends each ``(user_id, product_id)`` in the cart feed once, with its first ``batch_no``."""

    output_mode = "update"

    @property
    def pairs(self) -> BatchLog:
        return self.batch_log(
            "pairs", "user_id string, product_id string, batch_no int"
        )

    def prepare(self, cart_lines: DataFrame) -> DataFrame:
        actions = cart_actions(parse_lines(cart_lines, "cart", SIGNAL_FIELDS["cart"]))
        return aggregate_with_new_flag(
            actions, USER_PRODUCT_KEYS, F.min("batch_no").alias("batch_no")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.pairs.append(batch.filter("is_new").drop("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


class CleanedLog(TableJob):
    """Appends a feed's lines unchanged, deduplicated by their exact text.

    State holds one fixed-size entry per distinct line, keyed by its SHA-256 digest. The text
    bypasses the state store, and each batch semi-joins it to the line IDs flagged as new.
    """

    output_mode = "update"

    @property
    def lines(self) -> BatchLog:
        return self.batch_log("lines", LOG_SCHEMA)

    def prepare(self, lines: DataFrame) -> DataFrame:
        earliest_line = F.min(F.struct("batch_no", "received_at", "line_id")).alias(
            "first"
        )
        hashed_lines = lines.withColumn("digest", F.unhex(F.sha2("value", 256)))
        first_occurrences = aggregate_with_new_flag(
            hashed_lines, ["digest"], earliest_line
        )
        return union_all([lines, first_occurrences.select("first.line_id", "is_new")])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            input_lines = batch.filter("is_new IS NULL").drop("is_new")
            new_ids = batch.filter("is_new").select("line_id")
            self.lines.append(
                input_lines.join(new_ids, "line_id", "left_semi"), batch_id
            )

    def result(self) -> DataFrame:
        return self.lines.read()


def stream_new_cart_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cart log and emit each user-product pair once, in the first batch that has it."""
    return NewCartPairs(spark).run_replay(
        Replay(Shop(spark, data_dir).table("cart_log"))
    )


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detail log, drop duplicate lines and return the remaining lines' metadata."""
    replay = Replay(Shop(spark, data_dir).table("detail_log"))
    return CleanedLog(spark).run_replay(replay).drop("value")
