"""Jobs that train, save and apply models.

Prediction jobs hold out the latest batch: they train only on earlier batches and return the actual
outcome alongside the prediction so each run can be evaluated. Models are saved to ``model_path``,
which defaults to a new shared directory. Pass ``train=False`` to load an existing model from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.models.forecast import forecast_views, views_in_batch
from shopsignals.models.position_bias import fit_position_bias
from shopsignals.models.recommender import Recommender, build_user_histories
from shopsignals.models.response import ResponseModel
from shopsignals.models.segments import Segments
from shopsignals.models.vectors import train_product_embeddings
from shopsignals.operators.activity import (
    USER_PRODUCT_KEYS,
    action_counts,
    impressions,
    explode_type_tokens,
)
from shopsignals.operators.joins import union_all, with_group_size
from shopsignals.operators.journeys import with_clicks
from shopsignals.operators.recommending import NUM_NEIGHBOURS
from shopsignals.sinks.tables import save_result
from shopsignals.sources.shop import Shop
from shopsignals.workspace import materialize, new_folder


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model_path: str | None = None,
    train: bool = True,
    neighbours: int | None = NUM_NEIGHBOURS,
) -> DataFrame:
    """Train a next-item recommender and write ten unseen products for each user with a history.

    ``neighbours`` is the number of related products kept per product, or None to keep all.
    """
    shop = Shop(spark, data_dir)
    latest_batch = shop.last_batch("detail", "cart")
    histories = materialize(
        build_user_histories(shop.actions().filter(F.col("batch_no") < latest_batch))
    )
    model_path = model_path or new_folder(spark, "recommender")
    if train:
        Recommender.train(histories, neighbours).save(model_path)
    model = Recommender.load(spark, model_path)
    return save_result(
        model.recommend(histories, latest_batch), output, "recommendations"
    )


def build_view_features(actions: DataFrame) -> DataFrame:
    """Build features and the ``added`` label for each batch, user and viewed product."""
    pairs = (
        actions.groupBy("batch_no", *USER_PRODUCT_KEYS)
        .agg(*action_counts())
        .filter(F.col("views") > 0)
    )
    return with_group_size(
        materialize(pairs), ["batch_no", "user_id"], "breadth"
    ).select(
        "batch_no",
        *USER_PRODUCT_KEYS,
        (F.col("adds") > 0).alias("added"),
        F.log("views").alias("log_views"),
        (F.col("views") > 1).cast("double").alias("viewed_again"),
        F.log("breadth").alias("log_breadth"),
    )


def cart_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict the add-to-cart probability for each product a user viewed in the latest batch."""
    shop = Shop(spark, data_dir)
    latest_batch = shop.last_batch("detail")
    view_features = build_view_features(
        shop.actions().filter(F.col("action") != "check")
    )
    model_path = model_path or new_folder(spark, "cart-propensity")
    if train:
        ResponseModel.train(
            view_features.filter(F.col("batch_no") < latest_batch),
            "added",
            groupings=[["user_id"], ["product_id"], USER_PRODUCT_KEYS],
            features=["log_views", "viewed_again", "log_breadth"],
        ).save(model_path)
    scored = ResponseModel.load(spark, model_path).score(
        view_features.filter(F.col("batch_no") == latest_batch)
    )
    return scored.select(*USER_PRODUCT_KEYS, "added", "probability")


def build_impression_features(timed_searches: DataFrame) -> DataFrame:
    """Build one feature row per impression.

    Position is a numeric feature, so the model generalises to lists longer than any in training.
    """
    log_position = F.log("list_position").alias("log_position")
    return impressions(timed_searches).select(
        "line_id",
        "batch_no",
        "access_ts",
        *USER_PRODUCT_KEYS,
        "list_position",
        log_position,
    )


def search_click_ranker(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict the click probability of each search result in the latest batch, for reranking."""
    shop = Shop(spark, data_dir)
    latest_batch = shop.last_batch("search")
    is_training_batch = F.col("batch_no") < latest_batch
    impression_features = build_impression_features(shop.timed_searches("items"))
    views = materialize(
        shop.timed_views().select("batch_no", "access_ts", *USER_PRODUCT_KEYS)
    )
    model_path = model_path or new_folder(spark, "click-ranker")
    if train:
        # Views in the latest batch may follow earlier searches; exclude them to prevent leakage.
        ResponseModel.train(
            materialize(
                with_clicks(
                    impression_features.filter(is_training_batch),
                    views.filter(is_training_batch),
                )
            ),
            "clicked",
            groupings=[["user_id"], ["product_id"]],
            features=["log_position"],
        ).save(model_path)
    held_out = with_clicks(
        impression_features.filter(F.col("batch_no") == latest_batch), views
    )
    scored = ResponseModel.load(spark, model_path).score(held_out)
    return scored.select(
        "line_id", "list_position", "product_id", "clicked", "probability"
    )


def position_bias_model(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Fit a click model that separates product attractiveness from position bias."""
    return fit_position_bias(Shop(spark, data_dir).clicks(), iterations)


def product_vectors(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write product embeddings, learned from behaviour, that place related products close together.

    ``type_id`` comes from the main type list and is only used to evaluate the embeddings.
    """
    shop = Shop(spark, data_dir)
    embeddings = train_product_embeddings(materialize(shop.user_products()))
    types_by_product = explode_type_tokens(shop.table("type_lists_main")).groupBy(
        F.col("token").alias("product_id")
    )
    labelled = embeddings.join(
        types_by_product.agg(F.min("type_id").alias("type_id")), "product_id", "left"
    )
    columns = ["product_id", "users", "type_id", "embedding"]
    return save_result(labelled.select(*columns), output, "vectors")


def user_segments(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Cluster users into five segments by their search, view, add and check counts.

    Each segment's centroid and size are written to ``model_path``.
    """
    shop = Shop(spark, data_dir)
    searches = shop.events("search", "user_id").select(
        "user_id", F.lit("search").alias("action")
    )
    user_features = materialize(
        union_all([searches.dropna(), shop.actions()])
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("action") == "search").alias("searches"), *action_counts()
        )
    )
    model = Segments.train(user_features, ["searches", "views", "adds", "checks"])
    segmented = user_features.withColumn("segment", model.nearest())
    save_result(model.describe(segmented), model_path, "segments")
    return segmented


def product_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's views in the latest batch from the earlier batches."""
    shop = Shop(spark, data_dir)
    latest_batch = shop.last_batch("detail")
    is_training_batch = F.col("batch_no") < latest_batch
    grouped_views = shop.views().groupBy("product_id", "batch_no")
    counts = materialize(grouped_views.agg(F.count("*").alias("views")))
    return (
        counts.groupBy("product_id")
        .agg(
            F.max(is_training_batch).alias("has_history"),
            views_in_batch(latest_batch - 1).alias("previous_views"),
            views_in_batch(latest_batch).alias("actual_views"),
            forecast_views(counts.filter(is_training_batch), latest_batch).alias(
                "forecast"
            ),
        )
        .filter("has_history")
        .drop("has_history")
    )
