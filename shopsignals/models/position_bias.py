"""Position-based click model (PBM), fitted by expectation maximisation (EM).

A click requires two independent events: the position is examined and the product is attractive.
A click implies both. An impression without a click lowers the posterior probability of each, to
the extent that the other does not explain the missing click.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.sinks.tables import save_result
from shopsignals.workspace import materialize

_INITIAL_ESTIMATE = 0.5
_PARAMETER_KINDS = ("position", "product")


def fit_position_bias(impressions: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit the model and return ``(kind, subject, impressions, estimate)`` per position and product.

    Impressions are first aggregated by product and position. Each iteration's estimates are
    written to a table, so Spark knows their size and broadcasts them only if they are small.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    group_keys = F.col("list_position").cast("string"), F.col("product_id")
    counts = impressions.groupBy(
        *(key.alias(kind) for key, kind in zip(group_keys, _PARAMETER_KINDS))
    )
    counts = counts.agg(
        F.count("*").alias("shown"), F.count_if("clicked").alias("clicks")
    )
    counts = materialize(counts)
    with_estimates = counts.withColumns(
        {f"{kind}_chance": F.lit(_INITIAL_ESTIMATE) for kind in _PARAMETER_KINDS}
    )
    for _ in range(iterations):
        estimates = save_result(_reestimate(with_estimates), None, "click-model")
        with_estimates = counts
        for kind in _PARAMETER_KINDS:
            probs = estimates.filter(F.col("kind") == kind).select(
                "subject", "estimate"
            )
            with_estimates = null_safe_lookup_join(
                with_estimates, probs.toDF(kind, f"{kind}_chance"), [kind]
            )
    return estimates


def _reestimate(counts: DataFrame) -> DataFrame:
    expected_counts = F.array(
        _expected_count(*_PARAMETER_KINDS), _expected_count(*reversed(_PARAMETER_KINDS))
    )
    exploded = counts.select("shown", F.inline(expected_counts))
    return exploded.groupBy("kind", "subject").agg(
        F.sum("shown").alias("impressions"),
        (F.sum("times") / F.sum("shown")).alias("estimate"),
    )


def _expected_count(kind: str, other_kind: str) -> Column:
    """Return the expected examination or attraction count for a position-product pair (E-step)."""
    prob = F.col(f"{kind}_chance")
    other_prob = F.col(f"{other_kind}_chance")
    no_click_posterior = F.coalesce(
        F.try_divide(prob * (1 - other_prob), 1 - prob * other_prob), F.lit(0.0)
    )
    expected = F.col("clicks") + (F.col("shown") - F.col("clicks")) * no_click_posterior
    return F.struct(
        F.lit(kind).alias("kind"), F.col(kind).alias("subject"), expected.alias("times")
    )
