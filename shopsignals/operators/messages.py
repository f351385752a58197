"""Encode and decode signal messages, which are keyed by user and have a UTF-8 text value.

A *search message* holds ``{"items":[...],"browsing_time":n}`` and a *product message* holds a
plain product id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.parsing import decode_json, project_fields

# The topic that existing consumers subscribe to.
DEFAULT_TOPIC = "python_test1"

MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
DECODED_COLUMNS = ("kind", "user_id", "product_id", "items", "browsing_time")
SEARCH_MESSAGE_SCHEMA = {"items": "array<string>", "browsing_time": "bigint"}


def encode_search_messages(
    searches: DataFrame, topic: str = DEFAULT_TOPIC, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode each row as a search message, with the ``keep`` columns first. Nulls become JSON nulls."""
    value = F.to_json(F.struct(*SEARCH_MESSAGE_SCHEMA), {"ignoreNullFields": "false"})
    return _messages(searches, topic, value, keep)


def encode_product_messages(
    user_products: DataFrame, topic: str = DEFAULT_TOPIC, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode each row as a product message, with the ``keep`` columns first."""
    return _messages(user_products, topic, F.col("product_id"), keep)


def _messages(
    df: DataFrame, topic: str, value: Column, keep: Sequence[str]
) -> DataFrame:
    key = F.col("user_id").alias("msg_key")
    return df.select(*keep, F.lit(topic).alias("topic"), key, value.alias("msg_value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``DECODED_COLUMNS`` to messages with a binary ``msg_key`` and ``msg_value``.

    ``kind`` is 'search', 'product' or 'bad'. A message is bad if its value is null, it is not valid
    UTF-8, or it starts like JSON but cannot be parsed. Its other decoded columns are then null.
    """
    key = F.col("msg_key").cast("string")
    value = F.col("msg_value").cast("string")
    is_utf8 = F.is_valid_utf8(value) & (key.isNull() | F.is_valid_utf8(key))
    is_json = value.startswith("{")
    decoded = decode_json(
        messages, F.when(is_utf8 & is_json, value), SEARCH_MESSAGE_SCHEMA
    )
    is_product = is_utf8 & ~is_json
    is_search = F.col("readable")
    fields = {
        "kind": F.when(is_product, "product")
        .when(is_search, "search")
        .otherwise("bad"),
        "user_id": F.when(is_product | is_search, key),
        "product_id": F.when(is_product, value),
    }
    return project_fields(decoded, fields, "readable")


def decode_keyed_product_messages(messages: DataFrame) -> DataFrame:
    """Decode product messages and keep those with a non-null ``user_id``."""
    is_product = ~F.col("msg_value").cast("string").startswith("{")
    return decode_messages(messages.filter(is_product)).filter(
        F.col("user_id").isNotNull()
    )


def explode_message_products(decoded: DataFrame) -> DataFrame:
    """Explode messages to one row per product, with the message's product count in ``listed``."""
    products = F.array_compact(F.coalesce("items", F.array("product_id")))
    return (
        decoded.withColumn("items", products)
        .withColumn("listed", F.size("items"))
        .withColumn("product_id", F.explode_outer("items"))
        .filter(F.col("product_id").isNotNull())
        .drop("items")
    )
