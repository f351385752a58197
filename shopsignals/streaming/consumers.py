"""Consumers that materialize the signal topics as tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.times import HOUR_MS, time_bucket
from shopsignals.operators.activity import USER_PRODUCT_KEYS
from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.operators.messages import (
    DECODED_COLUMNS,
    MESSAGE_ID_COLUMNS,
    decode_messages,
    decode_keyed_product_messages,
)
from shopsignals.operators.ranking import top_k_per_group
from shopsignals.sinks.keyed import KeyedTable, combine_by
from shopsignals.sinks.tables import BatchLog, consume
from shopsignals.sources.feeds import MESSAGE_SCHEMA
from shopsignals.sources.shop import Shop
from shopsignals.streaming.runner import TableJob
from shopsignals.workspace import cached, materialize

_DECODED_SCHEMA = "kind string, user_id string, product_id string, items array<string>, browsing_time bigint"


class TopicSubscriber(TableJob):
    """Appends every message of a subscription, decoded using only its key and value."""

    @property
    def decoded(self) -> BatchLog:
        return self.batch_log("decoded", _DECODED_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages).select(*DECODED_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.decoded.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.decoded.read()


class MessageConsumer(TableJob):
    """Deduplicates and decodes messages into a typed table, quarantining bad ones as raw bytes.

    A message may be redelivered at any later time, so no watermark can bound the deduplication
    state. Instead, consumed offsets are tracked in bitmaps, one bit per offset, keyed by the hour
    of the message timestamp. Each batch looks up only the hours it contains.
    """

    _WORD = ("hour", "topic", "msg_partition", "word")

    @property
    def fetched(self) -> KeyedTable:
        schema = (
            "hour bigint, topic string, msg_partition int, word bigint, bits bigint"
        )
        merge_bitmaps = combine_by(F.bit_or)
        return self.keyed_table(
            "fetched", schema, self._WORD, merge_bitmaps, time_key="hour"
        )

    @property
    def decoded(self) -> BatchLog:
        schema = (
            f"topic string, msg_partition int, msg_offset bigint, {_DECODED_SCHEMA}"
        )
        return self.batch_log("decoded", schema)

    @property
    def quarantine(self) -> BatchLog:
        return self.batch_log("quarantine", MESSAGE_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bitmap_columns = {
            "hour": time_bucket("msg_ts", HOUR_MS),
            "word": F.shiftright("msg_offset", 6),
            "bit": F.expr("shiftleft(1L, int(msg_offset & 63))"),
        }
        is_new = "(nvl(bits, 0) & bit) = 0"
        with cached(
            decode_messages(batch.distinct()).withColumns(bitmap_columns)
        ) as messages:
            # Setting a bit is idempotent, so the same bitmaps serve both the lookup and the merge.
            bitmaps = materialize(
                messages.groupBy(*self._WORD).agg(F.bit_or("bit").alias("bits"))
            )
            with cached(
                self.fetched.rows_for(bitmaps.drop("bits"), before=batch_id)
            ) as stored_bitmaps:
                # Run the lookup once for both tables. This also gives Spark its size statistics.
                consume(stored_bitmaps)
                new_messages = null_safe_lookup_join(
                    messages, stored_bitmaps, self._WORD, "left"
                ).filter(is_new)
                bad_messages = new_messages.filter(F.col("kind") == "bad")
                self.write_all(
                    batch_id,
                    (
                        self.decoded.append,
                        new_messages.select(*MESSAGE_ID_COLUMNS, *DECODED_COLUMNS),
                    ),
                    (self.quarantine.append, bad_messages.select(*batch.columns)),
                    (self.fetched.merge, bitmaps),
                )

    def result(self) -> DataFrame:
        return self.decoded.read()


class RecentProducts(TableJob):
    """Maintains one serving row per user with their twenty most recently signalled products.

    The row also stores the timestamp and ID of each product's latest message, which is enough to
    rank messages that arrive out of order.
    """

    PRODUCTS_PER_USER = 20

    @property
    def serving(self) -> KeyedTable:
        sort_key_type = (
            "struct<msg_ts:timestamp,topic:string,msg_partition:int,msg_offset:bigint>"
        )
        schema = f"user_id string, recent array<struct<sent:{sort_key_type},product_id:string>>"
        return self.keyed_table("serving", schema, ["user_id"], hash_key="user_id")

    def prepare(self, messages: DataFrame) -> DataFrame:
        sort_key = F.struct("msg_ts", *MESSAGE_ID_COLUMNS).alias("sent")
        return decode_keyed_product_messages(messages).select(
            *USER_PRODUCT_KEYS, sort_key
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            stored_rows = self.serving.rows_for(
                batch.select("user_id"), before=batch_id
            )
            latest_signals = (
                batch.unionByName(stored_rows.select("user_id", F.inline("recent")))
                .groupBy(*USER_PRODUCT_KEYS)
                .agg(F.max("sent").alias("sent"))
            )
            recent = F.sort_array(
                F.collect_list(F.struct("sent", "product_id")), asc=False
            )
            top_products = top_k_per_group(
                latest_signals, ["user_id"], [F.desc("sent")], self.PRODUCTS_PER_USER
            )
            self.serving.merge(
                top_products.groupBy("user_id").agg(recent.alias("recent")), batch_id
            )

    def result(self) -> DataFrame:
        products = F.col("recent.product_id").alias("products")
        last_ts = F.col("recent")[0]["sent"]["msg_ts"].alias("last_ts")
        return self.serving.read().select("user_id", products, last_ts)


def consume_signal_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the published messages into a typed table that keeps topic, partition and offset."""
    return MessageConsumer(spark, output).run(
        Shop(spark, data_dir).stream("signal_messages")
    )


def stream_recent_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the published messages into a table of each user's twenty most recent products."""
    return RecentProducts(spark, output).run(
        Shop(spark, data_dir).stream("signal_messages")
    )
