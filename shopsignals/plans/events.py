"""Typed event tables with one row per log line, including malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.lines import REQUEST_FIELDS, RESPONSE_FIELDS
from shopsignals.operators.parsing import build_event_table, split_lines
from shopsignals.sources.shop import Shop


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored log lines from all page types into time, request and response fields."""
    return split_lines(Shop(spark, data_dir).stored_lines()).select(
        "file_name",
        "line_no",
        "access_time",
        "access_ts",
        "log_level",
        "remote_ip",
        *REQUEST_FIELDS,
        "message",
        *RESPONSE_FIELDS,
    )


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search event table with each search's user, query, arguments and results."""
    return build_event_table(
        Shop(spark, data_dir).lines("search"), "search", keep=["line_id"]
    )


def detail_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail event table with each page view's user, product and origin."""
    return build_event_table(
        Shop(spark, data_dir).lines("detail"), "detail", keep=["line_id"]
    )


def cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cart event table with each request's user, type and products."""
    return build_event_table(
        Shop(spark, data_dir).lines("cart"), "cart", keep=["line_id"]
    )
