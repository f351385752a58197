"""Intermediate stages of the signal jobs, exposed as separate tables for debugging feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions import lines as line_format
from shopsignals.functions.payloads import FEED_FIELDS
from shopsignals.functions.text import plain_count
from shopsignals.operators import activity
from shopsignals.operators.activity import USER_PRODUCT_KEYS
from shopsignals.operators.browsing import TOP_SEARCHES, with_browsing_time
from shopsignals.operators.joins import union_all
from shopsignals.operators.messages import (
    DECODED_COLUMNS,
    MESSAGE_ID_COLUMNS,
    decode_messages,
    encode_product_messages,
    encode_search_messages,
)
from shopsignals.operators.parsing import project_fields, split_lines
from shopsignals.operators.ranking import top_with_ties
from shopsignals.operators.signals import cart_signals, detail_signals
from shopsignals.plans import events, signals
from shopsignals.sinks.topics import TopicFolder
from shopsignals.sources.shop import Shop
from shopsignals.workspace import materialize, new_folder


def _split_live_lines(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return split_lines(Shop(spark, data_dir).all_lines()).select(
        "feed", "line_id", *fields
    )


def _searches_with_gaps(
    spark: SparkSession, data_dir: str, *extra_fields: str
) -> DataFrame:
    return with_browsing_time(
        Shop(spark, data_dir).events("search", "user_id", *extra_fields)
    )


def log_split_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each live log line into its six raw top-level fields."""
    return _split_live_lines(spark, data_dir, *line_format.LINE_FIELDS)


def log_access_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live log line's access time as raw text, epoch seconds and a timestamp."""
    return _split_live_lines(spark, data_dir, "time_text", "access_time", "access_ts")


def log_split_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the method, path, HTTP version and referrer from each live log line."""
    return _split_live_lines(spark, data_dir, *line_format.REQUEST_FIELDS)


def log_split_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the status, duration and raw payload from each live log line."""
    return _split_live_lines(spark, data_dir, *line_format.RESPONSE_FIELDS)


def log_parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each live log line's payload with its feed's schema and flag whether it is readable."""
    shop = Shop(spark, data_dir)
    payloads = [
        shop.events(feed).select(
            F.lit(feed).alias("feed"), "line_id", "readable", *fields
        )
        for feed, fields in FEED_FIELDS.items()
    ]
    return union_all(payloads).select("*", "client_args.*").drop("client_args")


def log_project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each live log line's response to a numeric status, duration and payload length."""
    status, duration, payload = map(F.col, line_format.RESPONSE_FIELDS)
    numeric_columns = {
        "status": plain_count(status),
        "duration": plain_count(duration),
        "payload_length": F.length(payload),
    }
    responses = log_split_response(spark, data_dir)
    return project_fields(responses, numeric_columns, *line_format.RESPONSE_FIELDS)


def filter_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail events with a successful response."""
    return activity.keep_successful(events.detail_events(spark, data_dir))


def filter_request_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart events whose request path exactly matches the add or check path."""
    carts = events.cart_events(spark, data_dir)
    return activity.filter_by_paths(carts, line_format.ADD_PATH, line_format.CHECK_PATH)


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each detail event's item list into one row per element, including nulls."""
    items = activity.explode_items(Shop(spark, data_dir).events("detail"))
    return items.select("line_id", "item_position", *USER_PRODUCT_KEYS)


def filter_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail event items that have both a user and a product."""
    return activity.drop_incomplete_pairs(explode_items(spark, data_dir))


def explode_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the two type lists into one row per token, including duplicates."""
    type_lists = union_all(Shop(spark, data_dir).type_lists())
    return activity.explode_delimited(type_lists, "value", "token")


def window_previous_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search with the time of the same user's previous search."""
    searches = _searches_with_gaps(spark, data_dir)
    return searches.select("line_id", "user_id", "access_time", "before_time")


def window_browsing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's result list and browsing time."""
    searches = _searches_with_gaps(spark, data_dir, "items")
    return searches.select("line_id", "user_id", "items", "browsing_time")


def window_rank_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's searches by descending browsing time."""
    return signals.search_gaps(spark, data_dir).drop("access_time", "before_time")


def topk_per_user(
    spark: SparkSession, data_dir: str, *, k: int = TOP_SEARCHES
) -> DataFrame:
    """Return the IDs of each user's top ``k`` searches by browsing time, including ties."""
    gaps = _searches_with_gaps(spark, data_dir).select(
        "line_id", "user_id", "browsing_time"
    )
    return top_with_ties(materialize(gaps), ["user_id"], "browsing_time", k)


def union_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-product pairs for all cart adds and checks, including duplicates."""
    return Shop(spark, data_dir).cart_actions().select(*USER_PRODUCT_KEYS)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated user-product pairs for all cart adds and checks."""
    return union_pairs(spark, data_dir).distinct()


def sink_search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the full history of search signals in the published message format."""
    return encode_search_messages(signals.search_top_browsing(spark, data_dir))


def sink_product_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the full history of cart signals in the published message format."""
    return encode_product_messages(distinct_pairs(spark, data_dir))


def sink_publish(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Bulk-publish the detail and cart signals of every input batch to a topic folder."""
    shop = Shop(spark, data_dir)
    batch_keys = ["batch_no"]
    topic = TopicFolder(spark, output or new_folder(spark, "topic"))
    topic.publish(
        detail_signals(shop.events("detail"), batch_keys), "detail-history", batch_id=0
    )
    topic.publish(
        cart_signals(shop.events("cart"), batch_keys), "cart-history", batch_id=0
    )
    return topic.read()


def source_signal_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all fetched messages, including duplicate deliveries."""
    messages = Shop(spark, data_dir).table("signal_messages")
    return decode_messages(messages).select(*MESSAGE_ID_COLUMNS, *DECODED_COLUMNS)
