"""A two-stage recommender for implicit feedback.

Candidate generation computes the transition probabilities of a product-user-product random walk
and keeps each product's top neighbours. The ranker is trained on the latest batch to combine those
probabilities with recency and popularity. Only each user's candidates are scored, which avoids a
cross join of users and products.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.models.logistic import Logistic
from shopsignals.operators.activity import USER_PRODUCT_KEYS
from shopsignals.operators.cooccurrence import (
    symmetrize_pairs,
    count_frequent_pairs,
    select_basket_items,
    find_pair_occurrences,
)
from shopsignals.operators.joins import (
    semi_join,
    null_safe_lookup_join,
    union_all,
    with_group_size,
)
from shopsignals.operators.recommending import (
    NUM_NEIGHBOURS,
    NUM_RECOMMENDATIONS,
    get_top_k_per_user,
    generate_neighbour_candidates,
    select_top_neighbours,
    recommend_popular_unseen,
    rank_products_by_popularity,
    aggregate_unseen_candidates,
)
from shopsignals.sinks.tables import write_table
from shopsignals.workspace import materialize

_FEATURES = ("walk", "recent_walk", "sources", "popularity")
_HALF_LIFE_BATCHES = 3
# Avoids log(0) for candidates that the random walk does not reach.
_WALK_EPSILON = 1e-4
# Round before ranking so that floating-point summation order cannot break ties.
_DECIMALS = 10


def build_user_histories(actions: DataFrame) -> DataFrame:
    """Return one row per user and product, with the batch of their first interaction."""
    return actions.groupBy(*USER_PRODUCT_KEYS).agg(
        F.min("batch_no").alias("first_batch")
    )


@dataclass(frozen=True)
class Recommender:
    """Combines transition probabilities (``walks``) and popularity (``chart``) with a ``ranker``.

    ``neighbours`` limits model size: the number of neighbours kept per product, or None for all.
    """

    walks: DataFrame
    chart: DataFrame
    ranker: Logistic
    neighbours: int | None

    @classmethod
    def train(
        cls, histories: DataFrame, num_neighbours: int | None = NUM_NEIGHBOURS
    ) -> "Recommender":
        """Train on the output of ``build_user_histories``, which is read several times."""
        latest_batch = histories.agg(F.max("first_batch")).first()[0] or 0
        is_latest = F.col("first_batch") == latest_batch
        past_histories = histories.filter(~is_latest)
        new_interactions = histories.filter(is_latest)
        returning_histories = semi_join(
            past_histories, new_interactions.select("user_id")
        )
        past_transitions = _compute_transition_probabilities(
            past_histories, num_neighbours
        )
        candidates = _generate_candidates(
            returning_histories,
            past_transitions,
            _count_users_per_product(past_histories),
            latest_batch,
        )
        labels = new_interactions.select(*USER_PRODUCT_KEYS, F.lit(True).alias("taken"))
        examples = candidates.join(labels, list(USER_PRODUCT_KEYS), "left").fillna(
            False, "taken"
        )
        ranker = Logistic.fit(examples, _FEATURES, "taken")
        transitions = materialize(
            _compute_transition_probabilities(histories, num_neighbours)
        )
        return cls(
            transitions, rank_products_by_popularity(histories), ranker, num_neighbours
        )

    def recommend(
        self, histories: DataFrame, batch_no: int, k: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return each user's top ``k`` unseen products by interaction probability in ``batch_no``."""
        fallback = recommend_popular_unseen(
            histories.select(*USER_PRODUCT_KEYS), self.chart, k
        )
        candidates = _generate_candidates(
            histories, self.walks, self.chart, batch_no, fallback
        )
        score = F.round(self.ranker.probability(), _DECIMALS)
        return get_top_k_per_user(
            candidates.select(*USER_PRODUCT_KEYS, score.alias("score")), k
        )

    def save(self, path: str) -> None:
        write_table(self.walks, f"{path}/walks")
        write_table(self.chart, f"{path}/chart")
        spark = self.walks.sparkSession
        self.ranker.save(spark, f"{path}/ranker")
        num_neighbours = F.lit(self.neighbours).cast("int").alias("neighbours")
        write_table(
            spark.range(1, numPartitions=1).select(num_neighbours), f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        table_names = ("walks", "chart", "settings")
        transitions, popularity, settings = (
            spark.read.parquet(f"{path}/{name}") for name in table_names
        )
        return cls(
            transitions,
            popularity,
            Logistic.load(spark, f"{path}/ranker"),
            *settings.first(),
        )


def _count_users_per_product(histories: DataFrame) -> DataFrame:
    return histories.groupBy("product_id").agg(F.count("*").alias("users"))


def _compute_transition_probabilities(
    histories: DataFrame, num_neighbours: int | None
) -> DataFrame:
    """Return ``(product_id, neighbour_id, chance)``, down-weighting users with many products."""
    with_counts = with_group_size(
        histories.select(*USER_PRODUCT_KEYS), ["user_id"], "products"
    )
    basket_items = select_basket_items(
        null_safe_lookup_join(
            with_counts, _count_users_per_product(histories), ["product_id"]
        ),
        F.struct("user_id", "products"),
        F.struct("product_id", "users"),
    )
    pair_weight = F.sum(1 / F.col("basket.products")).alias("flow")
    pairs = count_frequent_pairs(
        find_pair_occurrences(materialize(basket_items)), pair_weight
    )
    transitions = symmetrize_pairs(pairs, "start", "end").select(
        "start.product_id",
        F.col("end.product_id").alias("neighbour_id"),
        F.round(F.col("flow") / F.col("start.users"), _DECIMALS).alias("chance"),
    )
    return select_top_neighbours(transitions, "chance", num_neighbours)


def _generate_candidates(
    histories: DataFrame,
    transitions: DataFrame,
    user_counts: DataFrame,
    batch_no: int,
    *extra_candidates: DataFrame,
) -> DataFrame:
    """Return each user's unseen random-walk candidates and ``extra_candidates``, with ``_FEATURES``."""
    walk_prob = F.col("chance") / F.col("products")
    recency_weight = F.pow(0.5, (batch_no - F.col("first_batch")) / _HALF_LIFE_BATCHES)
    candidates = generate_neighbour_candidates(
        with_group_size(histories, ["user_id"], "products"),
        transitions,
        walk=walk_prob,
        recent_walk=walk_prob * recency_weight,
        sources=F.lit(1),
    )
    totals = aggregate_unseen_candidates(
        union_all([candidates, *extra_candidates]), histories
    ).fillna(0)
    return null_safe_lookup_join(totals, user_counts, ["product_id"]).select(
        *USER_PRODUCT_KEYS,
        F.log(F.col("walk") + _WALK_EPSILON).alias("walk"),
        F.log(F.col("recent_walk") + _WALK_EPSILON).alias("recent_walk"),
        F.log1p("sources").alias("sources"),
        F.log("users").alias("popularity"),
    )
