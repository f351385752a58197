"""JSON payload schemas and event table columns for each feed."""

from collections.abc import Iterable

FEEDS = ("search", "detail", "cart")

# Spark type of each top-level payload key.
FIELD_TYPES = {
    "user_id": "string",
    "client_args": "struct<order_by:string,page:string,keyword:string,reverse:string>",
    "keyword_tokenizer": "array<string>",
    "items": "array<string>",
    "product_id": "string",
    "checked": "string",
    "quantity": "string",
}

# Payload keys for each feed.
FEED_FIELDS = {
    "search": ("user_id", "client_args", "keyword_tokenizer", "items"),
    "detail": ("user_id", "items"),
    "cart": ("user_id", "items", "product_id", "checked", "quantity"),
}

# The columns of each feed's event table, in order.
EVENT_COLUMNS = {
    "search": (
        "access_time",
        "log_level",
        "remote_ip",
        "message",
        "request_method",
        "request_path",
        "request_http_version",
        "request_referrer",
        "response_info_status",
        "response_info_duration",
        "user_id",
        "keyword_tokenizer",
        "items",
        "order_by",
        "page",
        "keyword",
        "reverse",
        "access_ts",
    ),
    "detail": (
        "request_referrer",
        "user_id",
        "items",
        "access_time",
        "log_level",
        "remote_ip",
        "message",
        "access_ts",
    ),
    "cart": (
        "request_path",
        "access_time",
        "log_level",
        "remote_ip",
        "message",
        "user_id",
        "checked",
        "product_id",
        "items",
        "quantity",
        "access_ts",
    ),
}


def payload_schema(feed: str, keys: Iterable[str] = ()) -> dict[str, str]:
    """Map a feed's payload keys to their Spark types, restricted to ``keys`` if non-empty."""
    if feed not in FEED_FIELDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {', '.join(FEEDS)}")
    selected_keys = tuple(keys) or FEED_FIELDS[feed]
    if unknown_keys := sorted(set(selected_keys) - set(FEED_FIELDS[feed])):
        raise ValueError(f"the {feed} payload has no {', '.join(unknown_keys)}")
    return {name: FIELD_TYPES[name] for name in selected_keys}
