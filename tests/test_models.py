"""Test the ML models for holdout accuracy, data leakage and persistence."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from shopsignals.models.recommender import Recommender
from shopsignals.plans import predictions
from shopsignals.plans.recommendations import recommendation_backtest
from tests.builders import EdgeCaseShop, make_log_rows, detail, write_shop
from tests.checking import assert_rows_equal, collect_rows, sql_rows


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def leading(pdf, num_columns):
    return [row[:num_columns] for row in pdf.itertuples(index=False)]


def history_and_targets(shop):
    holdout_batch = sql_rows(
        shop, "SELECT max(batch_no) FROM raw_lines WHERE feed <> 'search'"
    )[0][0]
    first_seen_sql = (
        "SELECT user_id, product_id, min(batch_no) FROM all_actions GROUP BY ALL"
    )
    history = defaultdict(set)
    targets = defaultdict(set)
    for user, product, batch_no in sql_rows(shop, first_seen_sql):
        (history if batch_no < holdout_batch else targets)[user].add(product)
    return dict(history), {
        user: products for user, products in targets.items() if user in history
    }


def best(scores, k):
    return sorted(scores, key=lambda product: (-scores[product], product))[:k]


def popular_lists(history):
    user_counts = Counter(
        product for products in history.values() for product in products
    )
    ranking = best(user_counts, len(user_counts))
    return {
        user: [p for p in ranking if p not in seen][:10]
        for user, seen in history.items()
    }


def neighbour_lists(history):
    pair_counts = defaultdict(Counter)
    for products in history.values():
        for product in products:
            pair_counts[product].update(products)
    neighbours = {}
    for item, counts in pair_counts.items():
        candidates = [
            product for product in counts if product != item and counts[product] > 1
        ]
        neighbours[item] = best(
            {p: Fraction(counts[p] ** 2, pair_counts[p][p]) for p in candidates}, 20
        )
    recs = {}
    for user, products in history.items():
        scores = Counter()
        for item in products:
            scores.update(
                {p: pair_counts[item][p] for p in neighbours[item] if p not in products}
            )
        recs[user] = best(scores, 10)
    return recs


def hit_users(recs, targets):
    return sum(bool(products & set(recs[user])) for user, products in targets.items())


@pytest.mark.parametrize("shop", ["sample_shop", "empty_shop"])
def test_backtest(spark, request, shop):
    shop = request.getfixturevalue(shop)
    history, targets = history_and_targets(shop)
    expected = []
    for method, recommend in [
        ("neighbours", neighbour_lists),
        ("popular", popular_lists),
    ]:
        recs = recommend(history)
        num_recs = sum(len(recs[user]) for user in targets)
        num_hits = sum(
            len(products & set(recs[user])) for user, products in targets.items()
        )
        num_hit_users = hit_users(recs, targets)
        hit_rate = num_hit_users / len(targets) if targets else None
        num_targets = sum(map(len, targets.values()))
        expected.append(
            (
                method,
                len(targets),
                num_targets,
                num_recs,
                num_hits,
                num_hit_users,
                hit_rate,
            )
        )
    assert_rows_equal(recommendation_backtest(spark, shop), expected)


def validate_recommendations(rows, history):
    """Assert that recommendations are complete, unseen and ranked, then return them by user."""
    catalogue = set().union(*history.values())
    recs = defaultdict(list)
    for user, rank, product, score in sorted(rows):
        recs[user].append((product, score))
        assert rank == len(recs[user]) and np.isfinite(score)
    for user, seen in history.items():
        products = [p for p, _ in recs[user]]
        scores = [score for _, score in recs[user]]
        assert len(set(products)) == len(products) == min(10, len(catalogue - seen))
        assert set(products) <= catalogue - seen and scores == sorted(
            scores, reverse=True
        )
    assert recs.keys() == history.keys()
    return {user: [product for product, _ in entries] for user, entries in recs.items()}


def test_recommender_beats_popularity_baseline_and_matches_after_reload(
    spark, sample_shop, tmp_path
):
    path = str(tmp_path / "model")
    history, targets = history_and_targets(sample_shop)
    rows = collect_rows(
        predictions.learned_recommendations(spark, sample_shop, model_path=path)
    )
    recs = validate_recommendations(rows, history)
    assert hit_users(recs, targets) >= 1.2 * hit_users(popular_lists(history), targets)

    rescored = predictions.learned_recommendations(
        spark, sample_shop, model_path=path, train=False
    )
    assert_rows_equal(rescored, rows)


def test_recommender_handles_users_with_few_unseen_products(spark, tmp_path):
    catalogue = [str(i) for i in range(40)] + [""]
    history = {
        "all": catalogue,
        "most": catalogue[:-3],
        "half": catalogue[::2],
        "": ["", None, ""],
    }
    lines = [detail(None, user, items) for user, items in history.items()]
    shop = write_shop(
        tmp_path, detail_log=make_log_rows(lines, [detail(0, "late", ["unheard of"])])
    )
    rows = collect_rows(predictions.learned_recommendations(spark, shop))
    validate_recommendations(rows, history_and_targets(shop)[0])


def test_cart_propensity_meets_min_auc_and_is_calibrated(spark, sample_shop):
    scored = predictions.cart_propensity(spark, sample_shop).toPandas()
    labels_sql = """
        SELECT user_id, product_id, bool_or(action = 'add') FROM all_actions
        WHERE batch_no = 9 GROUP BY ALL HAVING bool_or(action = 'view')
    """
    assert_rows_equal(leading(scored, 3), sql_rows(sample_shop, labels_sql))
    assert area_under_roc(scored.added, scored.probability) >= 0.58
    assert abs(scored.probability.mean() - scored.added.mean()) <= 0.1


def test_click_ranker_meets_min_auc_and_matches_after_reload(
    spark, sample_shop, tmp_path
):
    path = str(tmp_path / "model")
    scored = predictions.search_click_ranker(
        spark, sample_shop, model_path=path
    ).toPandas()
    labels_sql = """
        SELECT line_id, position, product_id, clicked FROM clicked_impressions WHERE batch_no = 9
    """
    assert_rows_equal(leading(scored, 4), sql_rows(sample_shop, labels_sql))
    assert area_under_roc(scored.clicked, scored.probability) >= 0.62

    rescored = predictions.search_click_ranker(
        spark, sample_shop, model_path=path, train=False
    )
    assert_rows_equal(rescored, leading(scored, 5))


@pytest.mark.parametrize(
    "job, outcome_table",
    [
        (predictions.cart_propensity, "cart_log"),
        (predictions.search_click_ranker, "detail_log"),
        (predictions.product_view_forecast, "detail_log"),
    ],
)
def test_predictions_do_not_depend_on_holdout_labels(
    spark, tmp_path, job, outcome_table
):
    tables = EdgeCaseShop(seed=3).tables(batches=5)
    holdout_batch = max(row[1] for row in tables[outcome_table])
    masked_log = [
        (*row[:3], "") if row[1] == holdout_batch else row
        for row in tables[outcome_table]
    ]
    baseline = collect_rows(job(spark, write_shop(tmp_path / "seeing", **tables)))
    tables[outcome_table] = masked_log
    masked = collect_rows(job(spark, write_shop(tmp_path / "blind", **tables)))
    assert any(row[-2] for row in baseline)
    assert_rows_equal(
        [(*row[:-2], row[-1]) for row in masked],
        [(*row[:-2], row[-1]) for row in baseline],
    )


@pytest.mark.parametrize("neighbours", [2, None])
def test_recommendations_do_not_depend_on_holdout_batch(spark, tmp_path, neighbours):
    def recommend(name):
        shop = write_shop(tmp_path / name, **tables)
        model_path = f"{tmp_path}/{name}-model"
        recs = predictions.learned_recommendations(
            spark, shop, model_path=model_path, neighbours=neighbours
        )
        return collect_rows(recs), Recommender.load(spark, model_path)

    tables = EdgeCaseShop(seed=3).tables(batches=5)
    baseline, model = recommend("seeing")
    max_degree = (
        model.walks.groupBy("product_id").count().groupBy().max("count").first()[0]
    )
    assert (
        baseline
        and model.neighbours == neighbours
        and (max_degree == 2) == (neighbours == 2)
    )
    holdout_batch = max(row[1] for row in tables["detail_log"] + tables["cart_log"])
    for name in ("detail_log", "cart_log"):
        tables[name] = [
            (*row[:3], "") if row[1] == holdout_batch else row for row in tables[name]
        ]
    assert_rows_equal(recommend("blind")[0], baseline)


def test_forecast_beats_naive_baseline(spark, sample_shop):
    result = predictions.product_view_forecast(spark, sample_shop).toPandas()
    counts_sql = """
        SELECT product_id, count(*) FILTER (batch_no = 8), count(*) FILTER (batch_no = 9)
        FROM product_views GROUP BY ALL HAVING min(batch_no) < 9
    """
    assert_rows_equal(leading(result, 3), sql_rows(sample_shop, counts_sql))
    error = np.linalg.norm(result.forecast - result.actual_views)
    naive_error = np.linalg.norm(result.previous_views - result.actual_views)
    assert (result.forecast >= 0).all() and error <= 0.95 * naive_error


def test_nearest_embeddings_share_product_type(spark, sample_shop):
    products = predictions.product_vectors(spark, sample_shop).toPandas()
    user_counts = sql_rows(
        sample_shop, "SELECT product_id, count(*) FROM user_products GROUP BY ALL"
    )
    assert dict(zip(products.product_id, products.users)) == dict(user_counts)
    assert np.allclose(np.linalg.norm(np.stack(products.embedding), axis=1), 1)

    eval_products = products[products.type_id.notna() & (products.users >= 5)]
    vectors = np.stack(eval_products.embedding)
    types = eval_products.type_id.to_numpy()
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    assert vectors.shape[1] == 32 and len(eval_products) >= 200
    assert (types[similarity.argmax(axis=1)] == types).mean() >= 0.6


def test_segments_are_compact_and_match_saved_summary(spark, sample_shop, tmp_path):
    path = str(tmp_path / "segments")
    users = predictions.user_segments(spark, sample_shop, model_path=path).toPandas()
    points = np.log1p(users[["searches", "views", "adds", "checks"]])
    centroids = points.groupby(users.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.35 * ((points - points.mean()) ** 2).to_numpy().sum()
    )

    summary = spark.read.parquet(path).toPandas().set_index("segment").sort_index()
    assert dict(summary.users) == dict(users.segment.value_counts())
    assert np.allclose(np.stack(summary.centre), centroids, atol=0.01)


def test_segmentation_with_fewer_points_than_clusters(spark, tmp_path):
    lines = [
        detail(0, "a", ["1"]),
        detail(None, "", ["2"]),
        detail(0, "c", ["1", "1", None]),
        "",
    ]
    segmented = predictions.user_segments(
        spark, write_shop(tmp_path, detail_log=make_log_rows(lines))
    )
    assert_rows_equal(
        segmented, [("a", 0, 1, 0, 0, 0), ("", 0, 1, 0, 0, 0), ("c", 0, 2, 0, 0, 1)]
    )
