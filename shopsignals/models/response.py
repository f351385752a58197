"""Predict the probability that a user responds to a product from historical response rates."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.models.logistic import Logistic, log_odds
from shopsignals.sinks.tables import write_table
from shopsignals.workspace import materialize

# Pseudo-count used to smooth each group's rate towards the global rate.
_PRIOR_TRIALS = 10
# Fraction of batches used for target encoding during training. Weights are fitted on the rest.
_EARLY_SPLIT_FRACTION = 0.7
_LIFTS_SCHEMA = "feature string, group bigint, lift double"
_LIFT_PREFIX = "lift_of_"
_FEATURE_SEPARATOR = "_and_"


@dataclass(frozen=True)
class ResponseModel:
    """Logistic regression on numeric features and target-encoded groupings.

    A grouping is a set of columns, such as the user or the product. Encodings are stored in the
    ``lifts`` table, so the model scales to any number of users and products; unseen groups default
    to the global rate. To prevent target leakage, weights are fitted on later batches using
    encodings computed from earlier ones.
    """

    lifts: DataFrame
    regression: Logistic

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        label_col: str,
        groupings: Sequence[Sequence[str]],
        features: Sequence[str] = (),
    ) -> "ResponseModel":
        """Train on a boolean label. ``examples`` must have ``batch_no`` and is read several times."""
        label = F.col(label_col)
        batch_no = F.col("batch_no")
        num_positives, num_examples, first_batch, last_batch = examples.agg(
            F.count_if(label), F.count("*"), F.min(batch_no), F.max(batch_no)
        ).first()
        is_early = batch_no < (
            first_batch + _EARLY_SPLIT_FRACTION * (last_batch - first_batch)
            if num_examples
            else 0
        )
        global_log_odds = log_odds(num_positives, num_examples)

        group_keys = F.array(*(_feature_group_key(columns) for columns in groupings))
        lifts = materialize(
            examples.select(F.inline(group_keys), label, batch_no)
            .groupBy("feature", "group")
            .agg(
                _lift(label, F.lit(True), global_log_odds).alias("lift"),
                _lift(label, is_early, global_log_odds).alias("early_lift"),
            )
        )
        feature_names = [*features, *(_feature_name(columns) for columns in groupings)]
        early_lifts = lifts.withColumn("lift", F.col("early_lift"))
        training_data = _with_lifts(
            examples.filter(~is_early), early_lifts, feature_names
        )
        return cls(
            lifts.drop("early_lift"),
            Logistic.fit(training_data, feature_names, label_col),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` to ``df``, which must have the model's grouping and feature columns."""
        encoded = _with_lifts(df, self.lifts, list(self.regression.weights))
        return encoded.select(
            *df.columns, self.regression.probability().alias("probability")
        )

    def save(self, path: str) -> None:
        write_table(self.lifts, f"{path}/lifts")
        self.regression.save(self.lifts.sparkSession, f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ResponseModel":
        lifts = spark.read.schema(_LIFTS_SCHEMA).parquet(f"{path}/lifts")
        return cls(lifts, Logistic.load(spark, f"{path}/regression"))


def _feature_name(columns: Sequence[str]) -> str:
    return _LIFT_PREFIX + _FEATURE_SEPARATOR.join(columns)


def _feature_group_key(columns: Sequence[str]) -> Column:
    feature = F.lit(_feature_name(columns))
    return F.struct(feature.alias("feature"), F.xxhash64(*columns).alias("group"))


def _lift(label: Column, condition: Column, global_log_odds: float) -> Column:
    """Return a group's smoothed log odds over rows matching ``condition``, minus the global log odds."""
    prior_positives = _PRIOR_TRIALS / (1 + math.exp(-global_log_odds))
    positives = F.count_if(condition & label) + prior_positives
    negatives = F.count_if(condition & ~label) + (_PRIOR_TRIALS - prior_positives)
    return F.log(positives / negatives) - global_log_odds


def _with_lifts(df: DataFrame, lifts: DataFrame, features: Sequence[str]) -> DataFrame:
    for name in features:
        if name.startswith(_LIFT_PREFIX):
            lookup = lifts.filter(F.col("feature") == name).select(
                "group", F.col("lift").alias(name)
            )
            group_key = F.xxhash64(
                *name.removeprefix(_LIFT_PREFIX).split(_FEATURE_SEPARATOR)
            )
            joined = df.withColumn("group", group_key).join(lookup, "group", "left")
            df = joined.drop("group").fillna(0.0, name)
    return df
