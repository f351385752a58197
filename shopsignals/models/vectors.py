"""Product embeddings by random projection of the user-product graph (Chen et al., 2019).

Each product is initialised with a pseudo-random vector. Each iteration averages product vectors per
user, then sums user vectors per product, so products with the same users get the same embedding.
Unlike matrix factorisation of the same rank, this separates any number of small niches. Every step
uses partial aggregation, so popular products do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.joins import null_safe_lookup_join

DIMENSIONS = 32


def train_product_embeddings(
    interactions: DataFrame,
    dimensions: int = DIMENSIONS,
    iterations: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(product_id, users, embedding)`` with L2-normalised embeddings.

    ``interactions`` must contain distinct ``(user_id, product_id)`` rows and is read several times.
    """
    vector_cols = [f"x{dim}" for dim in range(dimensions)]
    user_count = F.count("*").alias("users")
    initial_vector = {
        name: _pseudo_random(dim, seed) for dim, name in enumerate(vector_cols)
    }
    product_vectors = (
        interactions.groupBy("product_id").agg(user_count).withColumns(initial_vector)
    )
    for _ in range(iterations):
        # Down-weight popular products, which carry less signal about a user's preferences.
        product_vectors = product_vectors.withColumn(
            "weight", 1 / (_l2_norm(vector_cols) * F.sqrt("users"))
        )
        user_vectors = (
            null_safe_lookup_join(interactions, product_vectors, ["product_id"])
            .groupBy("user_id")
            .agg(*(F.expr(f"avg({name} * weight) AS {name}") for name in vector_cols))
        )
        product_vectors = (
            null_safe_lookup_join(interactions, user_vectors, ["user_id"])
            .groupBy("product_id")
            .agg(
                user_count, *(F.expr(f"sum({name}) AS {name}") for name in vector_cols)
            )
        )
    embedding = F.transform(
        F.array(*vector_cols), lambda value: value / F.col("length")
    )
    with_norm = product_vectors.withColumn("length", _l2_norm(vector_cols))
    return with_norm.select("product_id", "users", embedding.alias("embedding"))


def _pseudo_random(dim: int, seed: int) -> Column:
    """Hash the product ID to a value between -1 and 1 that is deterministic across retries."""
    return F.expr(f"xxhash64(product_id, {dim}, {seed}) / power(2, 63)")


def _l2_norm(vector_cols: list[str]) -> Column:
    return F.sqrt(F.expr(" + ".join(f"{name} * {name}" for name in vector_cols)))
