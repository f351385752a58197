"""Forecast each product's views per batch with exponential smoothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate decay factors: a batch's weight relative to the next batch. 1 gives the unweighted mean.
DECAYS = (0.85, 1.0, 0.7, 0.5, 0.3)
_BACKTEST_BATCHES = 3


def forecast_views(history: DataFrame, batch_no: int) -> Column:
    """Return a per-product aggregate expression that forecasts ``views`` in batch ``batch_no``.

    ``history`` contains ``(product_id, batch_no, views)`` for earlier batches. All products share
    the decay factor with the lowest squared error in a backtest on the most recent batches.
    """
    first_batch = history.agg(F.min("batch_no")).first()[0]
    if first_batch is None:
        return F.sum(F.lit(0.0))
    origins = range(max(first_batch + 1, batch_no - _BACKTEST_BATCHES), batch_no)
    squared_errors = [
        sum(
            (
                F.pow(
                    _exponential_weighted_mean(first_batch, origin, decay)
                    - views_in_batch(origin),
                    2,
                )
                for origin in origins
            ),
            F.lit(0.0),
        )
        for decay in DECAYS
    ]
    product_errors = history.groupBy("product_id").agg(
        F.array(*squared_errors).alias("errors")
    )
    total_errors = product_errors.agg(
        *(F.sum(F.col("errors")[i]) for i in range(len(DECAYS)))
    ).first()
    return _exponential_weighted_mean(
        first_batch, batch_no, DECAYS[total_errors.index(min(total_errors))]
    )


def views_in_batch(batch_no: int) -> Column:
    """Return an aggregate expression that sums a product's views in the given batch."""
    return F.expr(f"sum(if(batch_no = {batch_no}, views, 0))")


def _exponential_weighted_mean(first_batch: int, origin: int, decay: float) -> Column:
    """Return the weighted mean of views over ``[first_batch, origin)``; missing batches count as 0."""
    num_batches = origin - first_batch
    total_weight = num_batches if decay == 1 else (1 - decay**num_batches) / (1 - decay)
    weighted_views = (
        f"if(batch_no < {origin}, views * power({decay}, {origin} - 1 - batch_no), 0)"
    )
    return F.sum(F.expr(weighted_views)) / total_weight
