"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

A concentration step (Rousseeuw and Van Driessen, 1999) refits a group's mean and covariance to the
points that are nearest under the previous fit. Here a step is one aggregation: moments are computed
per group and narrow distance band, and the nearest bands are combined. The band at the cutoff is
weighted proportionally. This uses every point without sorting a group or collecting it in one task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm.joins import SideTable

_BANDS_PER_DOUBLING = 16


@dataclass(frozen=True)
class RobustFit:
    """Fitted ``centre``, ``inverse`` covariance (row-major) and ``log_det`` for each group."""

    groups: SideTable
    features: Sequence[str]

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Add ``distance``, the squared Mahalanobis distance; null in a group that has no fit."""
        num_features = len(self.features)
        deviations = [
            f"(`{name}` - centre[{i}])" for i, name in enumerate(self.features)
        ]
        terms = (
            f"{1 if i == j else 2} * inverse[{i * num_features + j}] * {deviations[i]} * {deviations[j]}"
            for i, j in combinations_with_replacement(range(num_features), 2)
        )
        joined = self.groups.attach(points, spread_by=F.struct(*points.columns))
        return joined.withColumn("distance", F.expr(" + ".join(terms))).drop(
            "centre", "inverse"
        )


def fit_mcd(
    points: DataFrame,
    keys: Sequence[str],
    min_stddevs: Mapping[str, float],
    support: float = 0.7,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> RobustFit:
    """Fit an MCD model to the most concentrated ``support`` fraction of each ``keys`` group.

    ``min_stddevs`` maps each feature column, which must not be null, to a standard deviation whose
    square is added to the fitted variance. This regularization keeps the covariance invertible when
    a feature is constant or a group is tiny. Iteration stops when no log-determinant decreases by
    more than ``tolerance``. ``points`` is read once per step.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    features = list(min_stddevs)
    moments = {f"m{i}": f"`{name}`" for i, name in enumerate(features)}
    for i, j in combinations_with_replacement(range(len(features)), 2):
        moments[f"m{i}_{j}"] = f"`{features[i]}` * `{features[j]}`"
    # Correct for the variance lost by trimming the farthest points of normally distributed data.
    cutoff = chi_square_quantile(support, len(features))
    consistency_factor = support / chi_square_cdf(cutoff, len(features) + 2)

    means = points.groupBy(*keys).agg(*_moment_aggregates(moments))
    initial_params = means.select(
        *keys, _estimate_parameters(list(min_stddevs.values()), scale=0.0)
    )
    fit = RobustFit(SideTable.measure(initial_params, keys), features)
    estimate = _estimate_parameters(list(min_stddevs.values()), consistency_factor)
    for step in range(max_steps):
        nearest = _nearest_moments(fit.with_distance(points), keys, moments, support)
        refitted = SideTable.measure(nearest.select(*keys, "previous", estimate), keys)
        fit = RobustFit(
            replace(refitted, rows=refitted.rows.drop("previous")), features
        )
        if (
            step
            and not refitted.rows.filter(f"previous - log_det > {tolerance}").count()
        ):
            break
    return fit


def _moment_aggregates(moments: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"avg({moment}) AS {name}") for name, moment in moments.items()]


def _nearest_moments(
    points: DataFrame, keys: Sequence[str], moments: Mapping[str, str], support: float
) -> DataFrame:
    """Average ``moments`` over each group's nearest points, keeping its log_det as ``previous``."""
    band = F.floor(F.log2(F.greatest("distance", F.lit(1e-12))) * _BANDS_PER_DOUBLING)
    bands = points.groupBy(*keys, band.alias("band")).agg(
        F.count("*").alias("n"),
        F.max("log_det").alias("log_det"),
        *_moment_aggregates(moments),
    )
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("n").over(group_window.orderBy("band")) - F.col("n")
    band_weight = F.least(
        "n", F.ceil(F.sum("n").over(group_window) * support) - preceding_count
    )
    nearest = bands.withColumn("used", band_weight).filter("used > 0")
    means = (F.expr(f"sum(used * {name}) / sum(used) AS {name}") for name in moments)
    return nearest.groupBy(*keys).agg(F.max("log_det").alias("previous"), *means)


def _estimate_parameters(min_stddevs: Sequence[float], scale: float) -> Column:
    """Compute ``centre``, ``inverse`` and ``log_det`` using in-place Gauss-Jordan elimination."""
    num_features = len(min_stddevs)
    centre = ", ".join(f"m{i}" for i in range(num_features))
    covariance = ", ".join(
        f"{scale}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_stddevs[i] ** 2}D"
        for i, j in product(range(num_features), repeat=2)
    )
    pivot = f"fit.inverse[k * {num_features + 1}]"
    pivot_row_entry = f"fit.inverse[k * {num_features} + cell % {num_features}]"
    pivot_column_entry = f"fit.inverse[cell - cell % {num_features} + k]"
    return F.expr(f"""
        inline(array(aggregate(
            sequence(0, {num_features - 1}),
            named_struct('centre', array({centre}), 'inverse', array({covariance}), 'log_det', 0D),
            (fit, k) -> named_struct(
                'centre', fit.centre,
                'inverse', transform(fit.inverse, (entry, cell) -> CASE
                    WHEN cell = k * {num_features + 1} THEN 1 / entry
                    WHEN cell DIV {num_features} = k THEN entry / {pivot}
                    WHEN cell % {num_features} = k THEN -entry / {pivot}
                    ELSE entry - {pivot_column_entry} * {pivot_row_entry} / {pivot} END),
                'log_det', fit.log_det + ln({pivot})))))
    """)


def chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the power series of the lower incomplete gamma function."""
    x, shape = value / 2, degrees / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(500)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 100.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, degrees) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high
