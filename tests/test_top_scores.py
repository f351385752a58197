"""Test top-k product scoring from neighbour list prefixes against a full aggregation."""

import random
from collections import Counter

from shopsignals.operators.top_scores import get_top_k_by_neighbours
from shopsignals.streaming.recommender import OnlineRecommender
from tests.builders import make_df
from tests.checking import assert_rows_equal, task_metrics

OWNED_SCHEMA = "user_id string, product_id string"


def test_top_k_scores_and_tie_breaks_match_full_aggregation(spark, monkeypatch):
    monkeypatch.setattr("shopsignals.operators.top_scores.TASK_OFFERS", 5)
    rng = random.Random(1)
    products = [f"p{n}" for n in range(90)]
    neighbours = {
        product: {
            neighbour: rng.randint(2, 2 + n % 4 * 3)
            for neighbour in rng.sample(products, rng.choice([0, 2, 6, 7, 30, 80]))
        }
        for n, product in enumerate(products)
    }
    # For a user with both x and y, the top product overall ranks last in each neighbour list.
    neighbours |= {
        product: {f"{product}{n}": 9 for n in range(60)} | {"last": 8}
        for product in "xy"
    }
    histories = {
        f"u{n}": rng.sample(products, rng.choice([1, 2, 3, 9, 89, 90]))
        for n in range(200)
    }
    histories["both"] = ["x", "y"]
    expected = []
    for user, history in histories.items():
        scores = sum((Counter(neighbours[product]) for product in history), Counter())
        candidates = sorted(
            scores.keys() - set(history), key=lambda item: (-scores[item], item)
        )
        expected += [(user, product, scores[product]) for product in candidates[:2]]
    assert ("both", "last", 16) in expected

    edges = [
        (product, *entry)
        for product, weights in neighbours.items()
        for entry in weights.items()
    ]
    top_k_df = get_top_k_by_neighbours(
        make_df(
            spark,
            OWNED_SCHEMA,
            [(user, item) for user, history in histories.items() for item in history],
        ),
        make_df(spark, "product_id string, neighbour_id string, score bigint", edges),
        k=2,
    )
    assert_rows_equal(top_k_df, expected)


def test_hot_product_does_not_shuffle_all_user_product_pairs(spark):
    products = [f"p{n:04d}" for n in range(1500)]
    num_users = 3000
    signals = [
        (f"u{n}", item)
        for n in range(num_users)
        for item in ("best seller", products[n // 2])
    ]
    job = OnlineRecommender(spark)
    tasks = task_metrics(
        spark, lambda: job.apply(make_df(spark, OWNED_SCHEMA, signals), 0)
    )
    expected = [
        (f"u{n}", rank, product, 2, 0)
        for n in range(num_users)
        for rank, product in enumerate(
            sorted({*products[:11]} - {products[n // 2]})[:10], start=1
        )
    ]
    assert_rows_equal(job.result(), expected)
    shuffled_records = sum(
        task.shuffleWriteMetrics().recordsWritten() for task in tasks
    )
    assert shuffled_records < num_users * len(products) / 4
