"""Streaming sessionization and view-to-cart attribution, with corrections for late data.

Spark's session windows and stream-stream joins need a watermark, which drops late data, and they
process each key in a single task. These jobs store their history in tables instead and update
only the rows affected by each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_timestamp
from shopsignals.functions.times import DAY_MS, SESSION_GAP_MS
from shopsignals.operators.activity import (
    USER_PRODUCT_KEYS,
    cart_actions,
    product_views,
)
from shopsignals.operators.joins import union_all
from shopsignals.operators.journeys import assign_session_numbers, session_time_bucket
from shopsignals.operators.parsing import parse_lines
from shopsignals.operators.sequences import asof_join
from shopsignals.sinks.keyed import KeyedTable, combine_as_set
from shopsignals.sources.shop import Shop
from shopsignals.streaming.runner import TableJob
from shopsignals.workspace import cached


class ViewSessions(TableJob):
    """Maintains each user's product-browsing sessions. A late view may extend one or merge two."""

    @property
    def sessions(self) -> KeyedTable:
        schema = "user_id string, start_ts timestamp, end_ts timestamp, views bigint, products bigint"
        return self.keyed_table(
            "sessions", schema, ["user_id", "start_ts"], hash_key="user_id"
        )

    @property
    def slot_products(self) -> KeyedTable:
        """Products viewed per user and ``session_time_bucket``, unaffected by session merges."""
        schema = "user_id string, slot bigint, product_id string"
        # Cluster by day and then by user, so a long-running session rereads only its own history.
        layout = {
            "time_key": f"slot DIV {DAY_MS // SESSION_GAP_MS}",
            "hash_key": "user_id",
        }
        return self.keyed_table(
            "slot_products",
            schema,
            ["slot", *USER_PRODUCT_KEYS],
            combine_as_set,
            **layout,
        )

    def prepare(self, detail_lines: DataFrame) -> DataFrame:
        views = product_views(parse_lines(detail_lines, "detail")).filter(
            has_timestamp()
        )
        return views.select(
            *USER_PRODUCT_KEYS, "access_ts", session_time_bucket().alias("slot")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            self._changed_sessions(batch, batch_id)
        ) as changed_sessions:
            self.slot_products.merge(
                batch.select(*self.slot_products.keys).distinct(), batch_id
            )
            slot = F.explode(
                F.sequence(
                    session_time_bucket("start_ts"), session_time_bucket("end_ts")
                )
            )
            session_slots = changed_sessions.drop("absorbed").withColumn("slot", slot)
            viewed_products = self.slot_products.rows_for(
                session_slots.select("user_id", "slot"), batch_id + 1
            )
            upserts = (
                session_slots.join(viewed_products, ["user_id", "slot"])
                .groupBy("user_id", "start_ts", "end_ts", "views")
                .agg(F.count_distinct("product_id").alias("products"))
            )
            old_starts = F.explode(F.array_remove("absorbed", F.col("start_ts"))).alias(
                "start_ts"
            )
            tombstones = changed_sessions.select(
                "user_id", old_starts, F.lit(True).alias("deleted")
            )
            self.sessions.merge(union_all([upserts, tombstones]), batch_id)

    def _changed_sessions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the sessions that contain a new view.

        ``absorbed`` lists the start timestamps of the stored sessions merged into each one.
        """
        new_intervals = batch.groupBy("user_id", "slot").agg(
            F.min("access_ts").alias("start_ts"),
            F.max("access_ts").alias("end_ts"),
            F.count("*").alias("views"),
        )
        stored_sessions = self.sessions.rows_for(
            batch.select("user_id"), before=batch_id
        )
        is_new = F.col("slot").isNotNull()
        return (
            assign_session_numbers(union_all([new_intervals, stored_sessions]))
            .groupBy("user_id", "session_no")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("views").alias("views"),
                F.collect_list(F.when(~is_new, F.col("start_ts"))).alias("absorbed"),
                F.max(is_new).alias("is_changed"),
            )
            .filter("is_changed")
            .drop("session_no", "is_changed")
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class ViewToCart(TableJob):
    """Matches each cart add to the user's latest view of that product in the prior 30 minutes."""

    _KEYS = ("slot", *USER_PRODUCT_KEYS, "line_id")
    _LINE = "slot bigint, user_id string, product_id string, line_id bigint, access_ts timestamp"

    @property
    def views(self) -> KeyedTable:
        return self.keyed_table(
            "views", self._LINE, self._KEYS, combine_as_set, time_key="slot"
        )

    @property
    def matches(self) -> KeyedTable:
        schema = f"{self._LINE}, view_line_id bigint, delay_ms bigint"
        return self.keyed_table("matches", schema, self._KEYS, time_key="slot")

    def prepare(self, detail_lines: DataFrame, cart_lines: DataFrame) -> DataFrame:
        columns = [
            session_time_bucket().alias("slot"),
            *USER_PRODUCT_KEYS,
            "line_id",
            "access_ts",
        ]
        views = product_views(parse_lines(detail_lines, "detail"))
        adds = cart_actions(parse_lines(cart_lines, "cart")).filter(
            F.col("action") == "add"
        )
        tagged_streams = [
            views.select(*columns, F.lit(False).alias("is_add")),
            adds.select(*columns, F.lit(True).alias("is_add")),
        ]
        return union_all(tagged_streams).filter(has_timestamp())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_adds = batch.filter("is_add")
            new_views = batch.filter(~F.col("is_add")).drop("is_add")
            stored_adds = self.matches.rows_for(
                _explode_adjacent_slots(new_views, +1), before=batch_id
            )
            stored_views = self.views.rows_for(
                _explode_adjacent_slots(new_adds, -1), before=batch_id
            )
            with cached(union_all([new_adds, stored_adds])) as adds:
                views = new_views.unionByName(stored_views)
                matched = asof_join(adds, views, USER_PRODUCT_KEYS, F.col("line_id"))
                new_priority = F.array(-F.col("distance_ms"), "match")
                stored_priority = F.array(-F.col("delay_ms"), "view_line_id")
                upserts = matched.filter(
                    F.col("is_add") | (new_priority > stored_priority)
                ).select(
                    *self._KEYS,
                    "access_ts",
                    F.col("match").alias("view_line_id"),
                    F.col("distance_ms").alias("delay_ms"),
                )
                self.write_all(
                    batch_id,
                    (self.matches.merge, upserts),
                    (self.views.merge, new_views.distinct()),
                )

    def result(self) -> DataFrame:
        return self.matches.read().select(
            "line_id", *USER_PRODUCT_KEYS, "view_line_id", "delay_ms"
        )


def _explode_adjacent_slots(events: DataFrame, direction: int) -> DataFrame:
    slots = F.array("slot", F.col("slot") + direction)
    return events.select(*USER_PRODUCT_KEYS, F.explode(slots).alias("slot"))


def stream_view_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the detail log into a table of users' product-browsing sessions."""
    return ViewSessions(spark, output).run(Shop(spark, data_dir).stream("detail_log"))


def stream_view_to_cart(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the detail and cart logs and attribute each cart add to its preceding product view."""
    shop = Shop(spark, data_dir)
    return ViewToCart(spark, output).run(
        shop.stream("detail_log"), shop.stream("cart_log")
    )
