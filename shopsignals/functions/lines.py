"""Column expressions for parsing and validating access-log lines.

::

    [time] - LEVEL - IP - `METHOD ~ PATH ~ VERSION ~ REFERRER` - MESSAGE - `STATUS ~ MS ~ <JSON>`

Fields are positional and never trimmed. Missing fields are null and extra fields are ignored, so a
separator inside a field shifts or truncates the content after it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignals.functions.times import LATE_AFTER_MS, elapsed_ms

# Separators and ordered field names for the line, its request and its response.
FIELD_SEPARATOR = " - "
PART_SEPARATOR = " ~ "
LINE_FIELDS = (
    "time_text",
    "log_level",
    "remote_ip",
    "request_info",
    "message",
    "response_info",
)
REQUEST_FIELDS = (
    "request_method",
    "request_path",
    "request_http_version",
    "request_referrer",
)
RESPONSE_FIELDS = (
    "response_info_status",
    "response_info_duration",
    "response_info_data",
)

# The shop's request paths.
SEARCH_PATH = "/product/search.action"
DETAIL_PATH = "/product/detail.action"
CART_PATH_PREFIX = "/product/car/"
ADD_PATH = "/product/car/add_to_car.action"
CHECK_PATH = "/product/car/checked_car_items.action"
UPDATE_PATH = "/product/car/update_car.action"
REMOVE_PATH = "/product/car/remove_from_car.action"

_PLAIN_RESPONSE_PATTERN = r"\A`\d++ ~ \d++ ~ <([^`~<>]*+)>`\z"
_TIMESTAMP_PATTERN = r"\A\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\]\z"


def array_to_columns(array_col: Column, names: Sequence[str]) -> dict[str, Column]:
    """Map ``names`` to the leading elements of an array. Missing elements are null."""
    return {name: F.get(array_col, index) for index, name in enumerate(names)}


def split_on_separator(text: Column, separator: str) -> Column:
    """Split ``text`` on every ``separator``, left to right.

    Spark compiles a regex per row unless the pattern is a single character, so the fast path first
    replaces the separator with a newline, which log lines rarely contain.
    """
    fast_path = F.split(F.replace(text, F.lit(separator), F.lit("\n")), "\n")
    return F.when(text.contains("\n"), F.split(text, separator)).otherwise(fast_path)


def split_parts(field: Column) -> Column:
    """Split a request or response field into its parts, removing all backticks."""
    return split_on_separator(F.replace(field, F.lit("`")), PART_SEPARATOR)


def extract_payload_json(response: Column) -> Column:
    """Extract the JSON payload from the third part of a response.

    All angle brackets are removed, even inside strings. Nearly all responses have no misplaced
    delimiters, so they take a fast path: one regex match instead of splitting and replacing.
    """
    raw_payload = F.get(
        split_parts(response), RESPONSE_FIELDS.index("response_info_data")
    )
    fast_path = F.get(F.regexp_extract_all(response, F.lit(_PLAIN_RESPONSE_PATTERN)), 0)
    return F.coalesce(
        fast_path, F.replace(F.replace(raw_payload, F.lit("<")), F.lit(">"))
    )


def parse_access_timestamp(time_text: Column) -> Column:
    """Parse ``[yyyy-MM-dd HH:mm:ss,SSS]`` as UTC, returning null for anything else."""
    iso = F.concat(
        time_text.substr(2, 19), F.lit("."), time_text.substr(22, 3), F.lit("Z")
    )
    return F.when(time_text.rlike(_TIMESTAMP_PATTERN), iso.try_cast("timestamp"))


def is_successful() -> Column:
    """Check whether the request succeeded, based on log level and message, not HTTP status."""
    return (F.col("log_level") == "INFO") & (F.col("message") == "OK")


def has_timestamp() -> Column:
    return F.col("access_ts").isNotNull()


def has_user() -> Column:
    return F.col("user_id").isNotNull()


def is_late() -> Column:
    """Check whether the arrival delay exceeds ``LATE_AFTER_MS``; null if there is no timestamp."""
    return elapsed_ms("access_ts", "received_at") > LATE_AFTER_MS


def first_validation_error() -> Column:
    """Return the first validation error for a parsed line, or null if it is valid."""
    return (
        F.when(F.col("response_info").isNull(), "short_line")
        .when(~has_timestamp(), "bad_time")
        .when(~F.col("readable"), "bad_payload")
    )


def feed_from_path() -> Column:
    """Derive the feed of a mixed-log line from its request path; null for unrecognized paths."""
    path = F.col("request_path")
    return (
        F.when(path == SEARCH_PATH, "search")
        .when(path == DETAIL_PATH, "detail")
        .when(path.startswith(CART_PATH_PREFIX), "cart")
    )
