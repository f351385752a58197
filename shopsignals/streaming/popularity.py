"""Streaming popularity metrics for products and product types, computed from the detail feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignals.functions.lines import is_late, has_timestamp
from shopsignals.functions.times import MINUTE_MS, time_bucket
from shopsignals.operators.activity import product_views
from shopsignals.operators.joins import enrich_stream, union_all
from shopsignals.operators.parsing import parse_lines
from shopsignals.operators.sketches import (
    daily_view_summaries,
    merge_view_summaries,
    rolling_viewers,
)
from shopsignals.sinks.keyed import KeyedTable, combine_as_set, combine_by
from shopsignals.sinks.tables import BatchLog
from shopsignals.sources.feeds import LOG_SCHEMA
from shopsignals.sources.replay import Replay
from shopsignals.sources.shop import Shop
from shopsignals.streaming.first_seen import aggregate_with_new_flag
from shopsignals.streaming.runner import TableJob
from shopsignals.workspace import cached, materialize

# Slide interval. Each window spans two slots and is identified by its starting slot.
_SLOT_MS = 30 * MINUTE_MS
_WINDOW_KEYS = ("slot", "product_id")


class ProductWindows(TableJob):
    """Maintains exact view and viewer counts per product in 1-hour windows sliding by 30 minutes.

    Lateness is based on each line's arrival time rather than a watermark, so the counts do not
    depend on micro-batch boundaries. Lines that are late or have no timestamp are quarantined
    instead of dropped.
    """

    @property
    def counts(self) -> KeyedTable:
        schema = "slot bigint, product_id string, views bigint, viewers bigint"
        return self.keyed_table("counts", schema, _WINDOW_KEYS, combine_by(F.sum))

    @property
    def viewers(self) -> KeyedTable:
        schema = "slot bigint, product_id string, user_id string"
        keys = [*_WINDOW_KEYS, "user_id"]
        return self.keyed_table(
            "viewers", schema, keys, combine_as_set, time_key="slot"
        )

    @property
    def set_aside(self) -> BatchLog:
        return self.batch_log("set_aside", f"{LOG_SCHEMA}, reason string")

    def prepare(self, detail_lines: DataFrame) -> DataFrame:
        reason = F.when(F.col("access_ts").isNull(), "untimed").when(is_late(), "late")
        quarantine_record = F.when(
            reason.isNotNull(), F.struct(*detail_lines.columns, reason.alias("reason"))
        )
        return parse_lines(detail_lines, "detail").select(
            "log_level",
            "message",
            "user_id",
            "items",
            "access_ts",
            quarantine_record.alias("aside"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_quarantined = F.col("aside").isNotNull()
        viewer_keys = list(self.viewers.keys)
        with cached(batch):
            slot = time_bucket("access_ts", _SLOT_MS)
            views = product_views(batch.filter(~is_quarantined))
            windowed_views = views.withColumn(
                "slot", F.explode(F.array(slot - 1, slot))
            )
            per_viewer = windowed_views.groupBy(*viewer_keys).agg(
                F.count("*").alias("views")
            )
            seen_viewers = self.viewers.rows_for(
                windowed_views.select("slot"), before=batch_id
            )
            flagged = per_viewer.join(
                seen_viewers.withColumn("counted", F.lit(True)), viewer_keys, "left"
            )
            is_new = F.col("counted").isNull()
            increments = flagged.groupBy(*_WINDOW_KEYS).agg(
                F.sum("views").alias("views"), F.count_if(is_new).alias("viewers")
            )
            with cached(flagged):
                self.write_all(
                    batch_id,
                    (
                        self.set_aside.append,
                        batch.filter(is_quarantined).select("aside.*"),
                    ),
                    (self.viewers.merge, flagged.filter(is_new).select(*viewer_keys)),
                    (self.counts.merge, increments),
                )

    def result(self) -> DataFrame:
        window_start = F.timestamp_millis(F.col("slot") * _SLOT_MS).alias(
            "window_start"
        )
        return self.counts.read().select(window_start, "product_id", "views", "viewers")


class RollingViewers(TableJob):
    """Maintains a sketch per product and day to estimate rolling seven-day distinct viewers.

    Each batch merges in only its own sketches, so earlier lines are never reprocessed, even when
    late data arrives.
    """

    @property
    def summaries(self) -> KeyedTable:
        schema = "product_id string, event_day date, views bigint, viewers binary"
        keys = ["product_id", "event_day"]
        return self.keyed_table("summaries", schema, keys, merge_view_summaries)

    def prepare(self, detail_lines: DataFrame) -> DataFrame:
        views = product_views(parse_lines(detail_lines, "detail")).filter(
            has_timestamp()
        )
        return views.select("user_id", "product_id", "access_ts")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.summaries.merge(daily_view_summaries(batch), batch_id)

    def result(self) -> DataFrame:
        return rolling_viewers(self.summaries.read())


class TypeDemand(TableJob):
    """Records views, cumulative views and new viewers per product type and delivery (``batch_no``).

    A view counts toward every type of its product, or toward a null type if it has none.
    Deliveries must arrive in order. If one continues in the next micro-batch, its metrics are
    updated.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, product_types: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.product_types = product_types

    @property
    def demand(self) -> KeyedTable:
        schema = "batch_no int, type_id bigint, views bigint, total_views bigint, new_viewers bigint"
        return self.keyed_table("demand", schema, ["type_id", "batch_no"])

    def prepare(self, detail_lines: DataFrame) -> DataFrame:
        views = product_views(parse_lines(detail_lines, "detail"))
        enriched = enrich_stream(
            views, materialize(self.product_types), "product_id", "line_id"
        )

        def state_key(user_id: Column, batch_no: Column) -> Column:
            return F.struct(user_id.alias("viewer"), batch_no.alias("delivery"))

        # Update mode allows only one aggregation, so it tracks both viewers and deliveries by type.
        keys = [
            state_key(F.col("user_id"), F.lit(None)),
            state_key(F.lit(None), F.col("batch_no")),
        ]
        return aggregate_with_new_flag(
            enriched.select("type_id", "batch_no", F.inline(F.array(*keys))),
            ["type_id", "viewer", "delivery"],
            F.min("batch_no").alias("batch_no"),
            F.count("delivery").alias("views"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_delivery = F.col("delivery").isNotNull()
        updates = batch.filter(is_delivery | F.col("is_new")).select(
            "batch_no",
            "type_id",
            "views",
            (~is_delivery).cast("long").alias("new_viewers"),
            F.lit(True).alias("is_changed"),
        )
        cumulative_window = Window.partitionBy("type_id").orderBy("batch_no")
        metrics = (
            union_all([updates, self.demand.read(before=batch_id)])
            .groupBy("batch_no", "type_id")
            .agg(
                F.max("views").alias("views"),
                F.sum(F.max("views")).over(cumulative_window).alias("total_views"),
                F.sum("new_viewers").alias("new_viewers"),
                F.max(F.max("is_changed")).over(cumulative_window).alias("is_changed"),
            )
        )
        self.demand.merge(metrics.filter("is_changed").drop("is_changed"), batch_id)

    def result(self) -> DataFrame:
        return self.demand.read()


def stream_product_windows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the detail log and count product views and viewers per sliding event-time hour."""
    return ProductWindows(spark, output).run(Shop(spark, data_dir).stream("detail_log"))


def stream_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detail log and return demand metrics per product type and delivery."""
    shop = Shop(spark, data_dir)
    return TypeDemand(spark, shop.product_types()).run_replay(
        Replay(shop.table("detail_log"))
    )
