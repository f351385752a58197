"""Event counts with distinct user and product counts, computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_with_reach(
    events: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count events matching each named condition, and distinct ``users`` and ``products``, per group.

    Two distinct counts in one aggregate would make Spark triple every exploded row. Instead, each
    event emits its user and items once, and partial aggregation merges duplicates before the shuffle.
    """
    entity_ids = F.array_prepend(F.coalesce("items", F.array()), F.col("user_id"))
    flags = [condition.alias(name) for name, condition in conditions.items()]
    is_user = F.col("is_user")
    has_id = F.col("member").isNotNull()
    return (
        events.select(*keys, *flags, F.posexplode(entity_ids).alias("index", "member"))
        .withColumn("is_user", F.col("index") == 0)
        .groupBy(*keys, "is_user", "member")
        .agg(*(F.count_if(is_user & F.col(name)).alias(name) for name in conditions))
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            F.count_if(is_user & has_id).alias("users"),
            F.count_if(~is_user & has_id).alias("products"),
        )
    )
