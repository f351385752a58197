"""Item-to-item recommendations, updated incrementally from the signal topics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import has_user
from shopsignals.functions.times import DAY_MS, time_bucket
from shopsignals.operators.activity import USER_PRODUCT_KEYS
from shopsignals.operators.cooccurrence import (
    ITEM_PAIR_COLUMNS,
    MAX_SMALL_BASKET_SIZE,
    symmetrize_pairs,
    find_baskets_containing_pairs,
    select_basket_items,
    find_incremental_candidate_pairs,
    find_small_basket_pairs,
)
from shopsignals.operators.joins import semi_join, null_safe_lookup_join, union_all
from shopsignals.operators.messages import (
    decode_messages,
    decode_keyed_product_messages,
)
from shopsignals.operators.recommending import (
    get_top_k_per_user,
    add_popularity_rank,
    select_top_neighbours,
    recommend_popular_unseen,
)
from shopsignals.operators.top_scores import get_top_k_by_neighbours
from shopsignals.sinks.keyed import KeyedTable, combine_as_set, combine_by
from shopsignals.sinks.topics import Destination, TopicFolder
from shopsignals.sources.replay import Replay
from shopsignals.sources.shop import Shop
from shopsignals.streaming.runner import TableJob, stream_id
from shopsignals.workspace import cached, materialize, run_concurrently

RECOMMENDATION_TOPIC = "recommendations"
_MEMBER_KEYS = ("basket", "item")


class ProductPairs(TableJob):
    """Maintains exact co-occurrence counts: the number of users shared by each product pair.

    Each user's products form a basket. In a small basket, a new product increments the count of
    its pair with every other product. Once a basket exceeds ``small_basket``, its contributions
    are retracted and it counts only toward pairs that also occur in another basket. Pairs are
    stored in both directions, so a batch can look up its products without a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        small_basket: int = MAX_SMALL_BASKET_SIZE,
    ):
        super().__init__(spark, folder)
        self.small_basket = small_basket

    @property
    def baskets(self) -> KeyedTable:
        return self._members("baskets", found_by="basket")

    @property
    def large_baskets(self) -> KeyedTable:
        return self._members("large_baskets", found_by="item")

    @property
    def counts(self) -> KeyedTable:
        schema = "item_a string, item_b string, small bigint, large bigint"
        return self.keyed_table(
            "counts", schema, ITEM_PAIR_COLUMNS, combine_by(F.sum), hash_key="item_a"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return select_basket_items(
            decode_keyed_product_messages(messages), *USER_PRODUCT_KEYS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.learn(self.completed(batch, batch_id), batch_id)

    def completed(self, batch_items: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored and incoming items of the batch's baskets, with an ``is_new`` flag.

        A row with a null item selects its basket without adding an item.
        """
        stored_items = self.baskets.rows_for(
            batch_items.select("basket"), before=batch_id
        )
        return materialize(
            union_all(
                [batch_items.dropna(), stored_items.withColumn("held", F.lit(True))]
            )
            .groupBy(*_MEMBER_KEYS)
            .agg(F.max("held").isNull().alias("is_new"))
        )

    def learn(self, basket_items: DataFrame, batch_id: int) -> None:
        """Store the new basket items returned by ``completed`` and update the pair counts."""
        increments = self.counts.combine(
            self._count_changes(basket_items, batch_id), ITEM_PAIR_COLUMNS
        )
        increments = increments.filter("small != 0 OR large != 0")
        self.write_all(
            batch_id,
            (self.baskets.merge, basket_items.filter("is_new").select(*_MEMBER_KEYS)),
            (self.counts.merge, symmetrize_pairs(increments, *ITEM_PAIR_COLUMNS)),
        )

    def neighbours(self, products: DataFrame) -> DataFrame:
        """Return ``(product_id, neighbour_id, users)`` for a single-column DataFrame of IDs."""
        lookup_keys = products.toDF("item_a")
        # Most pairs have only one user, so filter them out before the join.
        pair_counts = _sum_shared_users(self.counts.rows_including(lookup_keys))
        return semi_join(pair_counts, lookup_keys).toDF(
            "product_id", "neighbour_id", "users"
        )

    def result(self) -> DataFrame:
        counts = self.counts.read().filter("item_a < item_b")
        return _sum_shared_users(counts).toDF("product_a", "product_b", "users")

    def _members(self, name: str, found_by: str) -> KeyedTable:
        schema = "basket string, item string"
        return self.keyed_table(
            name, schema, _MEMBER_KEYS, combine_as_set, hash_key=found_by
        )

    def _count_changes(self, basket_items: DataFrame, batch_id: int) -> DataFrame:
        is_new = F.col("is_new")
        was_small = F.col("size_before") <= self.small_basket
        is_small = F.col("size") <= self.small_basket
        sizes = basket_items.groupBy("basket").agg(
            F.count("*").alias("size"), F.count_if(~is_new).alias("size_before")
        )
        if (
            self.large_baskets.read(before=batch_id).isEmpty()
            and sizes.filter(~is_small).isEmpty()
        ):
            return _build_increments(_get_new_pairs(basket_items), small=1)

        with_sizes = materialize(null_safe_lookup_join(basket_items, sizes, ["basket"]))
        small_increments = _build_increments(
            _get_new_pairs(with_sizes.filter(is_small)), small=1
        )
        small_increments = materialize(
            self.counts.combine(small_increments, ITEM_PAIR_COLUMNS)
        )
        retracted_pairs = find_small_basket_pairs(
            with_sizes.filter(~is_small & was_small & ~is_new)
        )
        large = with_sizes.filter(~is_small).select(
            *_MEMBER_KEYS, (is_new | was_small).alias("is_new")
        )
        self.large_baskets.merge(large.filter("is_new").select(*_MEMBER_KEYS), batch_id)
        large_increments = self._recount_large(large, small_increments, batch_id)
        return union_all(
            [
                small_increments,
                _build_increments(retracted_pairs, small=-1),
                large_increments,
            ]
        )

    def _recount_large(
        self, large: DataFrame, small_increments: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return large-basket count increments for the pairs this batch may have affected.

        These are the pairs in ``small_increments`` and the pairs involving new items in ``large``.
        """
        new_items = large.filter("is_new").select("item")
        matching_baskets = self.large_baskets.rows_for(
            new_items, before=batch_id
        ).select("basket")
        other_baskets = materialize(matching_baskets.subtract(large.select("basket")))
        affected_items = union_all(
            [large, self.baskets.rows_for(other_baskets, before=batch_id)]
        )
        candidate_pairs = find_incremental_candidate_pairs(
            affected_items, self.small_basket
        )
        stored_pairs = self.counts.rows_for(new_items.toDF("item_a"), before=batch_id)
        known_pairs = union_all([stored_pairs, small_increments]).withColumn(
            "is_known", F.lit(True)
        )
        canonical_pair = F.least(*ITEM_PAIR_COLUMNS).alias("item_a"), F.greatest(
            *ITEM_PAIR_COLUMNS
        ).alias("item_b")
        pairs = union_all([candidate_pairs, known_pairs]).groupBy(*canonical_pair)
        pairs = materialize(pairs.agg(F.max("is_known").alias("is_known")))

        items = pairs.select(F.explode(F.array(*ITEM_PAIR_COLUMNS)).alias("item"))
        basket_items = materialize(self.large_baskets.rows_for(items))
        basket_pairs = find_baskets_containing_pairs(
            basket_items, pairs.select(*ITEM_PAIR_COLUMNS), self.small_basket
        )
        pair_counts = (
            basket_pairs.groupBy(*ITEM_PAIR_COLUMNS)
            .count()
            .join(pairs, list(ITEM_PAIR_COLUMNS))
        )
        previous_counts = self.counts.rows_for(
            pairs.select(*ITEM_PAIR_COLUMNS), before=batch_id
        )
        current_counts = _build_increments(
            pair_counts.filter("is_known OR count >= 2"), large=F.col("count")
        )
        return current_counts.unionByName(
            _build_increments(previous_counts, large=-F.col("large"))
        )


def _get_new_pairs(basket_items: DataFrame) -> DataFrame:
    """Return the pairs that include a new item, once per small basket."""
    baskets = basket_items.groupBy("basket").agg(
        F.collect_list(F.struct("item", "is_new")).alias("all")
    )
    new_items = F.filter("all", lambda basket_item: basket_item["is_new"])["item"]
    return (
        baskets.select(F.explode(new_items).alias("new_item"), "all")
        .select("new_item", F.inline("all"))
        .filter(~F.col("is_new") | (F.col("item") < F.col("new_item")))
        .select(F.least("new_item", "item"), F.greatest("new_item", "item"))
        .toDF(*ITEM_PAIR_COLUMNS)
    )


def _build_increments(
    pairs: DataFrame, small: int = 0, large: Column | int = 0
) -> DataFrame:
    return pairs.select(
        *ITEM_PAIR_COLUMNS, F.lit(small).alias("small"), F.lit(large).alias("large")
    )


def _sum_shared_users(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(*ITEM_PAIR_COLUMNS, "small + large AS users").filter(
        "users >= 2"
    )


class OnlineRecommender(TableJob):
    """Updates the model on each micro-batch and recommends ten unseen products per active user.

    Candidates are scored by co-occurrence with the user's products. All neighbours contribute
    unless ``neighbours`` limits them to the top N per product. Short lists are padded with the
    most popular products so far at a score of 0, so a list is short or empty only if the user has
    seen every other product. Each user's latest list is upserted into a serving table with the
    ``neighbours`` setting used, and every list is also published to ``destination`` as a JSON
    message keyed by user.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        destination: Destination | None = None,
        topic: str = RECOMMENDATION_TOPIC,
        neighbours: int | None = None,
    ):
        super().__init__(spark, folder)
        self.model = ProductPairs(spark, f"{self.folder}/model")
        self.destination = destination or TopicFolder(spark, f"{self.folder}/topic")
        self.topic, self.neighbours = topic, neighbours

    @property
    def popularity(self) -> KeyedTable:
        schema = "product_id string, users bigint"
        return self.keyed_table("popularity", schema, ["product_id"], combine_by(F.sum))

    @property
    def serving(self) -> KeyedTable:
        entry_type = "struct<product_id:string,score:bigint>"
        schema = f"user_id string, batch_no int, products array<{entry_type}>, neighbours int"
        return self.keyed_table("serving", schema, ["user_id"], hash_key="user_id")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages).filter(has_user()).select(*USER_PRODUCT_KEYS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as signals:
            basket_items = self.model.completed(
                select_basket_items(signals, *USER_PRODUCT_KEYS), batch_id
            )
            active_users = signals.select("user_id").distinct()
            entry = F.struct("place", F.struct("product_id", "score").alias("entry"))
            entries = F.sort_array(
                F.collect_list(F.when(F.col("place").isNotNull(), entry))
            )
            recommendations = (
                union_all(
                    [
                        self._recommend(active_users, basket_items, batch_id),
                        active_users,
                    ]
                )
                .groupBy("user_id", F.lit(batch_id).alias("batch_no"))
                .agg(entries["entry"].alias("products"))
                .withColumn("neighbours", F.lit(self.neighbours).cast("int"))
            )
            with cached(recommendations):
                self.serving.merge(recommendations, batch_id)
                publisher = f"recommender-{stream_id(batch)}"
                self.destination.publish(
                    self._messages(recommendations), publisher, batch_id
                )

    def result(self) -> DataFrame:
        entries = self.serving.read().select(
            "user_id", "batch_no", F.posexplode("products")
        )
        return entries.select(
            "user_id", (F.col("pos") + 1).alias("place"), "col.*", "batch_no"
        )

    def _recommend(
        self, active_users: DataFrame, basket_items: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each user's top products from the co-occurrence and popularity candidates.

        Pair counts and popularity counts are independent, so they are updated concurrently.
        """
        get_related = partial(self._related_products, basket_items, batch_id)
        get_popular = partial(
            self._popular_products, active_users, basket_items, batch_id
        )
        candidates = union_all(run_concurrently(self.spark, [get_related, get_popular]))
        # Each user has at most two short candidate lists, so one shuffle covers all later steps.
        scores = (
            candidates.repartition("user_id")
            .groupBy(*USER_PRODUCT_KEYS)
            .agg(F.max("score").alias("score"))
        )
        return get_top_k_per_user(scores)

    def _related_products(self, basket_items: DataFrame, batch_id: int) -> DataFrame:
        """Update the pair counts and return each user's top unseen products by co-occurrence."""
        self.model.learn(basket_items, batch_id)
        user_products = basket_items.select(*_MEMBER_KEYS).toDF(*USER_PRODUCT_KEYS)
        related = self.model.neighbours(user_products.select("product_id"))
        top_neighbours = select_top_neighbours(related, "users", self.neighbours)
        return materialize(
            get_top_k_by_neighbours(
                user_products, top_neighbours.withColumnRenamed("users", "score")
            )
        )

    def _popular_products(
        self, active_users: DataFrame, basket_items: DataFrame, batch_id: int
    ) -> DataFrame:
        """Update the popularity counts and return the most popular unseen products per user."""
        user_products = basket_items.toDF(*USER_PRODUCT_KEYS, "is_new")
        increments = (
            user_products.filter("is_new")
            .groupBy("product_id")
            .agg(F.count("*").alias("users"))
        )
        self.popularity.merge(increments, batch_id)
        ranked_products = add_popularity_rank(self.popularity.read())
        unseen = recommend_popular_unseen(
            union_all([user_products.select(*USER_PRODUCT_KEYS), active_users]),
            ranked_products,
        )
        return materialize(unseen.withColumn("score", F.lit(0)))

    def _messages(self, recommendations: DataFrame) -> DataFrame:
        return recommendations.select(
            F.lit("recommender").alias("job"),
            "batch_no",
            F.lit(self.topic).alias("topic"),
            F.col("user_id").alias("msg_key"),
            F.to_json(F.struct("products")).alias("msg_value"),
        )


def stream_product_pairs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the published messages and return the product pairs shared by at least two users."""
    return ProductPairs(spark, output).run(
        Shop(spark, data_dir).stream("signal_messages")
    )


def stream_online_recommender(
    spark: SparkSession, data_dir: str, *, neighbours: int | None = None
) -> DataFrame:
    """Replay the published messages day by day and return each user's latest recommendations.

    ``batch_no`` is the zero-based ID of the last micro-batch in which the user was active.
    """
    daily_replay = Replay(
        Shop(spark, data_dir).table("signal_messages"), time_bucket("msg_ts", DAY_MS)
    )
    return OnlineRecommender(spark, neighbours=neighbours).run_replay(daily_replay)
