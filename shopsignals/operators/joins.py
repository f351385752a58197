"""Joins and group aggregates that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_OVERHEAD_BYTES = 64
_BLOOM_FILTER_WORDS = 1 << 21


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key, using null-safe equality.

    Spark shuffles both sides of a null-safe join, even a side that was just aggregated on the
    same keys. This plan lets adaptive query execution (AQE) split skewed partitions. ``lookup``
    is broadcast instead only if it is within the broadcast threshold.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``filter_keys`` on all of its columns."""
    return null_safe_lookup_join(
        df, filter_keys.distinct(), filter_keys.columns, "left_semi"
    )


def apply_bloom_filter(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Approximate ``semi_join`` without shuffling ``df``, with false positives but no false negatives.

    Each key sets one bit of a 16 MB bitmap, whose size is fixed so that it can always be broadcast.
    The false positive rate grows with the number of keys; the bitmap is half full at 90 million.
    """
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in filter_keys.columns)})"
    word_index = f"pmod({key_hash} >> 6, {_BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = filter_keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_bit_set = F.expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0")
    return df.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def grid_join(left: DataFrame, right: DataFrame, key: str, tile: int) -> DataFrame:
    """Run a many-to-many join, salting both sides to spread each key's output across tasks.

    AQE sizes tasks by their input, which here may be far smaller than their output. Each side of
    a key is therefore split into chunks of about ``tile`` rows, and each pair of chunks is joined
    separately. Each side is read twice.
    """
    sides = {"_left": left, "_right": right}
    num_chunks = F.ceil(F.count("*") / tile)
    chunk_counts = [
        df.groupBy(key).agg(num_chunks.alias(f"{side}_chunks"))
        for side, df in sides.items()
    ]
    grid = chunk_counts[0].join(chunk_counts[1], key)

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        columns = sides[side].columns
        salt = F.pmod(F.xxhash64(*columns), f"{side}_chunks").alias(side)
        other_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_chunks") - 1)
        ).alias(other_side)
        return null_safe_lookup_join(sides[side], grid, [key]).select(
            *columns, salt, other_salts
        )

    join_keys = [key, *sides]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = (
        salt_and_replicate("_left", "_right")
        .repartition(num_partitions, *join_keys)
        .hint("shuffle_hash")
    )
    return salted_left.join(salt_and_replicate("_right", "_left"), join_keys).drop(
        *sides
    )


def with_group_total(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the group's sum of ``value`` to each row. ``df`` is read twice.

    A window would move each group into a single task; this aggregate merges only partial sums.
    """
    return null_safe_lookup_join(
        df, df.groupBy(*keys).agg(F.sum(value).alias(output_col)), keys
    )


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    return with_group_total(df, keys, F.lit(1), output_col)


def with_group_share(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``share``, each row's fraction of the group total of ``value_col``. ``df`` is read twice."""
    with_totals = with_group_total(df, keys, F.col(value_col), "_total")
    return with_totals.withColumn("share", F.col(value_col) / F.col("_total")).drop(
        "_total"
    )


def enrich_stream(
    stream: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id_col: str,
    broadcast_bytes: int = 64 << 20,
    num_salts: int = 32,
) -> DataFrame:
    """Left-join a stateful stream to a static ``lookup`` table, where AQE is unavailable.

    The table is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise it is
    replicated ``num_salts`` times, and the stream is salted by ``row_id_col`` to spread hot keys.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    lookup_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    if lookup_bytes <= broadcast_bytes:
        return stream.join(F.broadcast(lookup), key, "left")
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = stream.withColumn("_salt", F.pmod(F.hash(row_id_col), F.lit(num_salts)))
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")
