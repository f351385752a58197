"""Build keyed messages for the search, detail and cart interest signals from typed events.

Live streams, backfills and replays all use these rules. ``scope`` lists the columns that identify
a batch, such as a delivery, a file or a time bucket. Each result has ``job``, the scope columns,
``topic``, ``msg_key`` and ``msg_value``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.activity import (
    USER_PRODUCT_KEYS,
    cart_actions,
    product_views,
)
from shopsignals.operators.browsing import longest_browsing
from shopsignals.operators.messages import (
    DEFAULT_TOPIC,
    encode_product_messages,
    encode_search_messages,
)

# Payload keys required by each signal. Decoding only these saves much of the parsing time.
SIGNAL_FIELDS = {
    "search": ("user_id", "items"),
    "detail": ("user_id", "items"),
    "cart": ("user_id", "items", "product_id"),
}


def search_signals(
    searches: DataFrame,
    scope: Sequence[str],
    topic: str = DEFAULT_TOPIC,
    tiebreak: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Build messages for the result lists with the two longest browsing times per batch and user."""
    top_searches = longest_browsing(searches, scope=scope, tiebreak=tiebreak)
    return _with_job_name("search", encode_search_messages(top_searches, topic, scope))


def detail_signals(
    details: DataFrame, scope: Sequence[str], topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Build a message per product on each successfully served detail page, keeping duplicates."""
    return _with_job_name(
        "detail", encode_product_messages(product_views(details), topic, scope)
    )


def cart_signals(
    carts: DataFrame, scope: Sequence[str], topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Build messages for products added to or checked in the cart, deduplicated per batch and user."""
    user_products = cart_actions(carts).select(*scope, *USER_PRODUCT_KEYS).distinct()
    return _with_job_name("cart", encode_product_messages(user_products, topic, scope))


def _with_job_name(job_name: str, messages: DataFrame) -> DataFrame:
    return messages.select(F.lit(job_name).alias("job"), "*")


SIGNAL_BUILDERS = {
    "search": search_signals,
    "detail": detail_signals,
    "cart": cart_signals,
}
