"""Logistic regression fitted with MLlib and scored as a native column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.sinks.tables import write_table
from shopsignals.workspace import materialize

_MODEL_SCHEMA = "intercept double, features array<string>, weights array<double>"


def log_odds(successes: int, trials: int) -> float:
    """Return the log odds of success, with additive smoothing of 0.5 to keep the result finite."""
    return math.log((successes + 0.5) / (trials - successes + 0.5))


@dataclass(frozen=True)
class Logistic:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label_col: str
    ) -> "Logistic":
        """Fit on a boolean label. Return an intercept-only model unless both classes are present."""
        feature_vector = array_to_vector(
            F.array(*features).cast("array<double>")
        ).alias("features")
        training_data = materialize(
            examples.select(feature_vector, F.col(label_col).cast("int").alias("label"))
        )
        num_positives, num_examples = training_data.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        if num_positives in (0, num_examples):
            return cls(
                log_odds(num_positives, num_examples), dict.fromkeys(features, 0.0)
            )
        model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-4).fit(
            training_data
        )
        return cls(model.intercept, dict(zip(features, map(float, model.coefficients))))

    def probability(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        model_params = spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"),
            F.lit(list(self.weights)).alias("features"),
            F.lit(list(self.weights.values())).alias("weights"),
        )
        write_table(model_params, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Logistic":
        intercept, features, weights = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(intercept, dict(zip(features, weights)))
