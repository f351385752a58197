"""Ranking and top-k selection within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.workspace import materialize


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark plans this as a window group limit before and after the shuffle, so each task emits at
    most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def weighted_rank(keys: Sequence[str], score: str, weight: str) -> Column:
    """Rank by descending ``score``, nulls last, counting each row ``weight`` times."""
    score_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(score))
    cumulative_weight = F.sum(weight).over(score_window)
    tied_weight = F.sum(weight).over(
        score_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return cumulative_weight - tied_weight + 1


def filter_by_weighted_rank(
    rows: DataFrame, keys: Sequence[str], score: str, k: int, weight: str
) -> DataFrame:
    """Keep the rows whose ``weighted_rank`` is at most ``k``. Weights must be positive.

    The unweighted rank never exceeds the weighted rank, so it is a safe prefilter that Spark
    applies before the shuffle.
    """
    unweighted_rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(F.desc_nulls_last(score))
    )
    for rank in (unweighted_rank, weighted_rank(keys, score, weight)):
        rows = rows.withColumn("_rank", rank).filter(F.col("_rank") <= k)
    return rows.drop("_rank")


def with_rank(
    rows: DataFrame, keys: Sequence[str], score: str, output_col: str
) -> DataFrame:
    """Add each row's SQL ``RANK`` within its group, by descending ``score`` with nulls last.

    Only each group's score histogram is sorted, not its rows. ``rows`` is read twice.
    """
    ranks = _histogram(rows, keys, score).withColumn(
        output_col, weighted_rank(keys, score, "_rows")
    )
    return null_safe_lookup_join(rows, ranks.drop("_rows"), [*keys, score])


def top_with_ties(
    rows: DataFrame, keys: Sequence[str], score: str, k: int, weight: str | None = None
) -> DataFrame:
    """Keep the top ``k`` rows of each group by ``score``, including all ties.

    If a ``weight`` column is given, each row counts that many times. ``rows`` is read twice.
    """
    top_scores = filter_by_weighted_rank(
        _histogram(rows, keys, score, weight), keys, score, k, "_rows"
    )
    return null_safe_lookup_join(rows, top_scores, [*keys, score], "left_semi")


def with_row_number_in_stored_order(
    rows: DataFrame, keys: Sequence[str], block_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``block_col`` and then by physical row order.

    Each block must be contiguous within one partition. Only block sizes go through the window.
    """
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*keys).orderBy(block_col)
    )
    offsets = rows.groupBy(*keys, block_col).agg(
        (cumulative_count - F.max("_row")).alias("_shift")
    )
    joined = null_safe_lookup_join(rows, offsets, [*keys, block_col])
    return joined.withColumn(output_col, F.col("_row") + F.col("_shift")).drop(
        "_row", "_shift", block_col
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, using a distributed sort to avoid a single-partition window."""
    ordered = rows.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    return with_row_number_in_stored_order(ordered, [], "_range", output_col)


def _histogram(
    rows: DataFrame, keys: Sequence[str], score: str, weight: str | None = None
) -> DataFrame:
    return rows.groupBy(*keys, score).agg(F.sum(weight or F.lit(1)).alias("_rows"))
