"""The shop's raw tables, and the typed views of them that jobs use as input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_user, has_timestamp
from shopsignals.functions.payloads import FEEDS
from shopsignals.operators import activity
from shopsignals.operators.joins import union_all
from shopsignals.operators.journeys import with_clicks
from shopsignals.operators.parsing import decode_payload, parse_lines, split_lines
from shopsignals.sources.feeds import LOG_SCHEMA, MESSAGE_SCHEMA

TABLE_SCHEMAS = {
    "search_log": LOG_SCHEMA,
    "detail_log": LOG_SCHEMA,
    "cart_log": LOG_SCHEMA,
    "stored_log": "file_name string, line_no bigint, value string",
    "signal_messages": MESSAGE_SCHEMA,
    "type_lists_main": "type_id bigint, value string",
    "type_lists_extra": "type_id bigint, value string",
}

_STREAM_BYTES_PER_CORE = 512 << 20


@dataclass(frozen=True)
class Shop:
    """Reads the tables in ``TABLE_SCHEMAS``, each stored as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream a table's files in place, sizing micro-batches by the cluster's parallelism."""
        batch_bytes = (
            self.spark.sparkContext.defaultParallelism * _STREAM_BYTES_PER_CORE
        )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The braces make the path a glob, the only way to point a stream at a single file.
        path = self.path(f"{{{name}}}")
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)

    def lines(self, feed: str) -> DataFrame:
        """Return the raw log lines of a live feed."""
        return self.table(f"{feed}_log")

    def stored_lines(self) -> DataFrame:
        """Return the lines of the server log files, deduplicated across repeated uploads."""
        return self.table("stored_log").distinct()

    def events(self, feed: str, *fields: str) -> DataFrame:
        """Parse a feed's lines, extracting the given payload ``fields`` (all by default)."""
        return parse_lines(self.lines(feed), feed, fields)

    def timed_searches(self, *fields: str) -> DataFrame:
        """Return searches that have a timestamp and a user, with additional payload ``fields``."""
        return self.events("search", "user_id", *fields).filter(
            has_timestamp() & has_user()
        )

    def all_lines(self) -> DataFrame:
        """Union the raw lines of all three feeds, adding a ``feed`` column."""
        return union_all(
            [self.lines(feed).withColumn("feed", F.lit(feed)) for feed in FEEDS]
        )

    def requests(self) -> DataFrame:
        """Parse ``all_lines`` into the columns common to all feeds: line fields and ``user_id``."""
        return decode_payload(split_lines(self.all_lines()), {"user_id": "string"})

    def user_requests(self) -> DataFrame:
        """Return the ``requests`` that have both a timestamp and a user."""
        return self.requests().filter(has_timestamp() & has_user())

    def views(self) -> DataFrame:
        return activity.product_views(self.events("detail"))

    def timed_views(self) -> DataFrame:
        return self.views().filter(has_timestamp())

    def clicks(self, *fields: str) -> DataFrame:
        """Return timestamped impressions for known users, with a ``clicked`` flag."""
        impressions = activity.impressions(self.timed_searches("items", *fields))
        return with_clicks(impressions, self.timed_views())

    def cart_actions(self) -> DataFrame:
        return activity.cart_actions(self.events("cart"))

    def actions(self) -> DataFrame:
        return activity.all_actions(self.events("detail"), self.events("cart"))

    def user_products(self) -> DataFrame:
        """Return the distinct ``(user_id, product_id)`` pairs with at least one action."""
        return self.actions().select(*activity.USER_PRODUCT_KEYS).distinct()

    def type_lists(self) -> list[DataFrame]:
        return [self.table("type_lists_main"), self.table("type_lists_extra")]

    def product_types(self) -> DataFrame:
        return activity.product_types(*self.type_lists())

    def last_batch(self, *feeds: str) -> int:
        """Return the highest ``batch_no`` across the given feeds, or 0 if they are empty."""
        return self._greatest(F.col("batch_no"), feeds) or 0

    def last_receipt(self, *feeds: str) -> Column:
        """Return the latest ``received_at`` across the given feeds, as a literal column."""
        micros = self._greatest(F.unix_micros("received_at"), feeds)
        return F.timestamp_micros(F.lit(micros).cast("long"))

    def _greatest(self, column: Column, feeds: tuple[str, ...]) -> int | None:
        logs = union_all([self.table(f"{feed}_log") for feed in feeds])
        return logs.agg(F.max(column)).first()[0]
