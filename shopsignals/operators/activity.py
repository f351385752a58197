"""Extract user-product interactions from typed events.

* An *impression* is a product listed in a search result.
* A *view* is a product on a detail page that was successfully served to a known user.
* An *add* and a *check* are the two cart requests that show interest, successful or not.
* An *action* is a view, an add or a check.

Log lines and list elements are not deduplicated, and IDs are never trimmed or case-folded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.functions.lines import ADD_PATH, CHECK_PATH, is_successful
from shopsignals.operators.joins import union_all

USER_PRODUCT_KEYS = ("user_id", "product_id")
ACTION_COLUMNS = (*USER_PRODUCT_KEYS, "action", "access_ts", "batch_no")


def keep_successful(events: DataFrame) -> DataFrame:
    return events.filter(is_successful())


def filter_by_paths(events: DataFrame, *paths: str) -> DataFrame:
    """Keep requests that match one of ``paths`` exactly, including case and query string."""
    return events.filter(F.col("request_path").isin(*paths))


def drop_incomplete_pairs(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``product_id``. Empty strings are valid IDs."""
    return df.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def explode_items(events: DataFrame, position_col: str = "item_position") -> DataFrame:
    """Explode ``items`` into one ``product_id`` per row, with its 1-based position."""
    exploded = events.drop("product_id").select(
        "*", F.posexplode("items").alias(position_col, "product_id")
    )
    return exploded.withColumn(position_col, F.col(position_col) + 1).drop("items")


def explode_delimited(
    df: DataFrame, input_col: str, output_col: str, delimiter: str = ","
) -> DataFrame:
    """Explode a delimited string into one row per token. Empty tokens are kept; nulls yield no rows."""
    tokens = F.split(input_col, rf"\Q{delimiter}\E")
    return df.select("*", F.explode(tokens).alias(output_col)).drop(input_col)


def impressions(searches: DataFrame) -> DataFrame:
    """Return one row per listed product, with its ``list_position``."""
    return explode_items(searches, "list_position").filter(
        F.col("product_id").isNotNull()
    )


def explode_distinct_items(searches: DataFrame) -> DataFrame:
    """Return one row per distinct product in each search's result list."""
    products = F.array_distinct(F.array_compact("items"))
    return searches.withColumn("product_id", F.explode(products)).drop("items")


def product_views(detail_events: DataFrame) -> DataFrame:
    """Return one row per view, with its ``item_position`` on the page."""
    return drop_incomplete_pairs(explode_items(keep_successful(detail_events)))


def cart_actions(cart_events: DataFrame) -> DataFrame:
    """Return one row per add or check, labelled by ``action``, in a single pass over the events."""
    is_add = F.col("request_path") == ADD_PATH
    products = F.when(is_add, F.array("product_id")).otherwise(F.col("items"))
    return drop_incomplete_pairs(
        filter_by_paths(cart_events, ADD_PATH, CHECK_PATH)
        .withColumn("action", F.when(is_add, "add").otherwise("check"))
        .withColumn("product_id", F.explode(products))
        .drop("items")
    )


def all_actions(detail_events: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Union views, adds and checks into one DataFrame with ``ACTION_COLUMNS``."""
    views = product_views(detail_events).withColumn("action", F.lit("view"))
    return views.select(*ACTION_COLUMNS).unionByName(
        cart_actions(cart_events).select(*ACTION_COLUMNS)
    )


def action_counts() -> list[Column]:
    """Return aggregate expressions that count ``views``, ``adds`` and ``checks``."""
    action = F.col("action")
    return [
        F.count_if(action == kind).alias(f"{kind}s")
        for kind in ("view", "add", "check")
    ]


def explode_type_tokens(*type_lists: DataFrame) -> DataFrame:
    """Explode comma-separated type lists into distinct ``(type_id, token)`` rows."""
    return explode_delimited(union_all(type_lists), "value", "token").distinct()


def product_types(*type_lists: DataFrame) -> DataFrame:
    """Return the distinct ``(type_id, product_id)`` mappings in the type lists."""
    tokens = explode_type_tokens(*type_lists)
    valid_tokens = tokens.filter(F.col("type_id").isNotNull() & (F.col("token") != ""))
    return valid_tokens.withColumnRenamed("token", "product_id")
