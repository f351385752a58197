"""User segmentation with k-means on log-transformed activity counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.workspace import materialize


@dataclass(frozen=True)
class Segments:
    """Cluster centres of the user segments, over the ``log1p``-transformed ``counts`` columns."""

    counts: Sequence[str]
    centres: Sequence[Sequence[float]]

    @classmethod
    def train(
        cls, users: DataFrame, count_cols: Sequence[str], k: int = 5
    ) -> "Segments":
        """Cluster distinct feature vectors weighted by user count, since duplicates are common."""
        feature_vector = array_to_vector(F.array(*map(F.log1p, count_cols))).alias(
            "features"
        )
        points = materialize(
            users.groupBy(*count_cols).count().select(feature_vector, "count")
        )
        centres = [row.features.toArray() for row in points.take(k + 1)]
        if len(centres) > k:
            kmeans = KMeans(k=k, seed=0, maxIter=100, weightCol="count")
            centres = kmeans.fit(points).clusterCenters()
        sorted_centres = sorted((centre.tolist() for centre in centres), key=sum)
        return cls(count_cols, sorted_centres or [[0.0] * len(count_cols)])

    def nearest(self) -> Column:
        """Return the index of a user's nearest cluster centre, where 0 is the least active segment."""
        squared_distances = []
        for centre in self.centres:
            deltas = [
                F.log1p(name) - coordinate
                for name, coordinate in zip(self.counts, centre)
            ]
            squared_distances.append(sum(delta * delta for delta in deltas))
        distance_array = F.array(*squared_distances)
        return (F.array_position(distance_array, F.array_min(distance_array)) - 1).cast(
            "int"
        )

    def describe(self, segmented: DataFrame) -> DataFrame:
        """Return each ``segment`` with its number of ``users`` and its ``centre``."""
        centres = F.array(*(F.lit(list(centre)) for centre in self.centres))
        sizes = segmented.groupBy("segment").agg(F.count("*").alias("users"))
        return sizes.withColumn("centre", centres[F.col("segment")])
