"""Test streaming table correctness across micro-batch boundaries, failures and restarts."""

import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopsignals.functions.payloads import FEEDS
from shopsignals.plans.estimates import approx_rolling_viewers
from shopsignals.sources.feeds import open_feed
from shopsignals.sources.replay import Replay
from shopsignals.sources.shop import Shop
from shopsignals.streaming.archive import LineArchive
from shopsignals.streaming.browsing import LongestBrowsing
from shopsignals.streaming.consumers import MessageConsumer, RecentProducts
from shopsignals.streaming.first_seen import CleanedLog, NewCartPairs
from shopsignals.streaming.interest import InterestTable
from shopsignals.streaming.journeys import ViewSessions, ViewToCart
from shopsignals.streaming.popularity import ProductWindows, RollingViewers, TypeDemand
from shopsignals.streaming.recommender import OnlineRecommender, ProductPairs
from shopsignals.streaming.runner import IMMEDIATE_TRIGGER, stream_defaults
from tests.builders import at, cart, make_log_rows, detail, messages, write_shop
from tests.checking import (
    assert_matches_sql_definition,
    assert_rows_equal,
    collect_rows,
    sql_rows,
)


def run_with_outage(job, *replays):
    """Stop after one batch, fail after the writes of the second, then restart and finish."""
    job.fan_in = 2
    streams = [replay.stream for replay in replays]
    original_apply = job.apply

    def apply_and_fail(batch, batch_id):
        original_apply(batch, batch_id)
        raise RuntimeError("power cut")

    with job.start(*streams, trigger=IMMEDIATE_TRIGGER) as running_job:
        running_job.play(dict.fromkeys(replays, 1))
    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        with job.start(*streams, trigger=IMMEDIATE_TRIGGER) as running_job:
            running_job.play(dict.fromkeys(replays, 1))
    job.apply = original_apply
    with job.start(*streams, trigger=IMMEDIATE_TRIGGER) as running_job:
        running_job.play({replay: replay.waiting for replay in replays})
    return job


@pytest.fixture(scope="module")
def after_outage(spark, awkward_shop):
    """Run each job through an outage on out-of-order batches and return a lookup by job name."""
    shop = Shop(spark, awkward_shop)
    searches, details, carts = ((f"{feed}_log", "batch_no") for feed in FEEDS)
    signals = ("signal_messages", "msg_offset % 3")
    # Redelivered messages are at the end, so they arrive in a later batch than their originals.
    redelivered = ("signal_messages", "monotonically_increasing_id() div 120")
    # Each micro-batch has the second half of one source batch and the first half of the next.
    split_details = ("detail_log", "batch_no div 3 + line_id % 2")
    job_specs = {
        "stream_top_browsing_carried": (LongestBrowsing(spark), searches),
        "stream_new_cart_pairs": (NewCartPairs(spark), carts),
        "stream_view_sessions": (ViewSessions(spark), details),
        "stream_view_to_cart": (ViewToCart(spark), details, carts),
        "stream_interest_upsert": (InterestTable(spark), details, carts),
        "stream_recent_products": (RecentProducts(spark), signals),
        "stream_product_pairs": (ProductPairs(spark, small_basket=9), signals),
        "stream_product_windows": (ProductWindows(spark), details),
        "stream_type_demand": (TypeDemand(spark, shop.product_types()), split_details),
        "consume_signal_messages": (MessageConsumer(spark), redelivered),
        "cleaned_log": (CleanedLog(spark), details),
        "rolling_viewers": (RollingViewers(spark), details),
        "recommender": (OnlineRecommender(spark), signals),
    }

    def run_job(job, *inputs):
        replays = [
            Replay(shop.table(name), F.expr(batch_expr)) for name, batch_expr in inputs
        ]
        return run_with_outage(job, *replays)

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_job, *spec) for name, spec in job_specs.items()
        }
    return lambda name: futures[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "stream_top_browsing_carried",
        "stream_new_cart_pairs",
        "stream_view_sessions",
        "stream_view_to_cart",
        "stream_interest_upsert",
        "stream_recent_products",
        "stream_product_pairs",
        "stream_product_windows",
        "stream_type_demand",
        "consume_signal_messages",
    ],
)
def test_table_recovers_from_outage(after_outage, awkward_shop, name):
    assert_matches_sql_definition(after_outage(name).result(), awkward_shop, name)


def test_pair_counts_match_with_and_without_large_baskets(after_outage):
    with_large = after_outage("stream_product_pairs")
    without_large = after_outage("recommender").model
    assert 1 < with_large.large_baskets.read().select("basket").distinct().count() < 10
    assert without_large.large_baskets.read().isEmpty()
    assert_rows_equal(without_large.result(), collect_rows(with_large.result()))


def test_state_store_uses_rocksdb_without_changing_session_config(spark, after_outage):
    job_dir = Path(after_outage("stream_new_cart_pairs").folder)
    assert list(job_dir.glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplicated_log_preserves_raw_text(after_outage, awkward_shop):
    expected_sql = """
        SELECT kept.*, value FROM stream_drop_resent_lines AS kept JOIN detail_log USING (line_id)
    """
    assert_rows_equal(
        after_outage("cleaned_log").result(), sql_rows(awkward_shop, expected_sql)
    )


def test_deduplicated_log_state_excludes_raw_text(spark, after_outage, configure):
    checkpoint = f"{after_outage('cleaned_log').folder}/checkpoint"
    configure(stream_defaults(spark, checkpoint))
    state = spark.read.format("statestore").load(checkpoint)
    assert "string" not in state.schema.simpleString()
    assert_rows_equal(state.select(F.length("key.digest")).distinct(), [(32,)])


def test_merged_sketches_match_batch_result(spark, after_outage, awkward_shop):
    batch_rows = collect_rows(approx_rolling_viewers(spark, awkward_shop))
    assert_rows_equal(after_outage("rolling_viewers").result(), batch_rows)


def test_windows_quarantine_late_and_null_timestamp_lines(after_outage, awkward_shop):
    expected_sql = """
        SELECT line_id, batch_no, received_at, value, if(access_ts IS NULL, 'untimed', 'late')
        FROM live_lines
        WHERE feed = 'detail' AND (received_at <= access_ts + INTERVAL 10 MINUTE) IS NOT TRUE
    """
    job = after_outage("stream_product_windows")
    assert_rows_equal(job.set_aside.read(), sql_rows(awkward_shop, expected_sql))


def test_consumer_quarantines_bad_messages_byte_for_byte(after_outage, awkward_shop):
    expected_sql = """
        SELECT DISTINCT signal_messages.* FROM signal_messages
        JOIN decoded_messages USING (topic, msg_partition, msg_offset) WHERE kind = 'bad'
    """
    job = after_outage("consume_signal_messages")
    assert_rows_equal(job.quarantine.read(), sql_rows(awkward_shop, expected_sql))


def test_multi_file_table_is_streamed_in_multiple_batches(
    spark, awkward_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr("shopsignals.sources.shop._STREAM_BYTES_PER_CORE", 1)
    multi_file_shop = Shop(spark, str(tmp_path))
    lines = Shop(spark, awkward_shop).table("detail_log")
    lines.repartition(2).write.parquet(multi_file_shop.path("detail_log"))
    job = ProductWindows(spark)
    for _ in range(2):
        result = job.run(multi_file_shop.stream("detail_log"))
    assert {batch_dir.name for batch_dir in Path(job.set_aside.path).iterdir()} == {
        "batch-0",
        "batch-1",
    }
    assert_matches_sql_definition(result, awkward_shop, "stream_product_windows")
    assert_rows_equal(multi_file_shop.lines("detail"), collect_rows(lines))


def test_late_view_merges_two_sessions(spark, tmp_path):
    views = [detail(0, "7", ["1"]), detail(3600, "7", ["2"])]
    late_views = [detail(1800, "7", ["1"])]
    shop = Shop(
        spark, write_shop(tmp_path, detail_log=make_log_rows(views, late_views))
    )
    job = ViewSessions(spark)
    replay = Replay(shop.table("detail_log"))
    with job.start(replay.stream, trigger=IMMEDIATE_TRIGGER) as running_job:
        running_job.play({replay: 1})
        assert_rows_equal(
            job.result(), [("7", at(0), at(0), 1, 1), ("7", at(3600), at(3600), 1, 1)]
        )
        running_job.play({replay: 1})
        assert_rows_equal(job.result(), [("7", at(0), at(3600), 3, 2)])


def test_late_view_updates_match_only_if_closer_in_time(spark, tmp_path):
    views = make_log_rows(
        *([detail(seconds, "7", ["1"])] for seconds in (2001, 200, 1990, 1000))
    )
    adds = make_log_rows([cart(2000, "7", "1")])
    shop = Shop(spark, write_shop(tmp_path, detail_log=views, cart_log=adds))
    job = ViewToCart(spark)
    details = Replay(shop.table("detail_log"))
    with job.start(
        details.stream, shop.stream("cart_log"), trigger=IMMEDIATE_TRIGGER
    ) as running_job:
        for match in [(None, None), (1, 1_800_000), (2, 10_000), (2, 10_000)]:
            running_job.play({details: 1})
            assert_rows_equal(job.result(), [(0, "7", "1", *match)])


def test_online_recommender_matches_full_recomputation(after_outage, awkward_shop):
    def top_k(scores, k):
        return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]

    query = "SELECT DISTINCT msg_offset % 3, user_id, product_id FROM decoded_messages"
    signals = [row for row in sql_rows(awkward_shop, query) if row[1] is not None]
    history, expected_messages = defaultdict(set), {}
    for batch_no in range(3):
        batch_signals = [
            (user, product) for batch, user, product in signals if batch == batch_no
        ]
        for user, product in batch_signals:
            history[user] |= {product} - {None}
        popularity = Counter(
            product for basket in history.values() for product in basket
        )
        for user in {user for user, _ in batch_signals}:
            candidates = {
                product: popularity[product]
                for product in popularity.keys() - history[user]
            }
            scores = Counter({product: 0 for product, _ in top_k(candidates, 10)})
            for item in history[user]:
                pair_counts = Counter(
                    p
                    for basket in history.values()
                    if item in basket
                    for p in basket - {item}
                )
                scores.update(
                    {
                        product: count
                        for product, count in pair_counts.items()
                        if count > 1
                    }
                )
            unseen = {
                product: scores[product] for product in scores.keys() - history[user]
            }
            expected_messages[batch_no, user] = top_k(unseen, 10)

    job = after_outage("recommender")
    actual_messages = [
        (
            (batch_no, user),
            [tuple(entry.values()) for entry in json.loads(value)["products"]],
        )
        for _, batch_no, _, user, value in collect_rows(job.destination.read())
    ]
    assert sorted(actual_messages) == sorted(expected_messages.items())
    latest_batch_by_user = {
        user: batch_no for batch_no, user in sorted(expected_messages)
    }
    expected = [
        (user, rank, *entry, batch_no)
        for user, batch_no in latest_batch_by_user.items()
        for rank, entry in enumerate(expected_messages[batch_no, user], start=1)
    ]
    assert_rows_equal(job.result(), expected)


def test_recommendations_refill_until_no_unseen_products_remain(spark, tmp_path):
    top = [f"top {n}" for n in range(20)]
    rest = [f"rest {n:02d}" for n in range(13)]
    history = [(user, product) for user in "ab" for product in top] + [
        ("c", name) for name in rest
    ]
    message_rows = messages(
        *history, ("d", '{"items":["1"]}'), *(("a", product) for product in rest)
    )
    shop = Shop(spark, write_shop(tmp_path, signal_messages=message_rows))
    replay = Replay(
        shop.table("signal_messages"), F.expr("greatest(msg_offset - 44, 0) div 10")
    )
    job = OnlineRecommender(spark)
    with job.start(replay.stream, trigger=IMMEDIATE_TRIGGER) as running_job:
        for expected in (rest[:10], rest[10:], []):
            running_job.play({replay: 1})
            served = dict(
                collect_rows(
                    job.serving.read().select("user_id", "products.product_id")
                )
            )
            assert served["a"] == expected and served["d"] == sorted(top)[:10]


def test_recent_products_keep_only_latest_twenty(spark, tmp_path):
    message_rows = messages(
        *(("7", str(product)) for product in [*range(25), 0]), ("7", None)
    )
    shop = Shop(spark, write_shop(tmp_path, signal_messages=message_rows))
    reverse_replay = Replay(
        shop.table("signal_messages"), F.expr("-(msg_offset div 15)")
    )
    expected = ["0", *map(str, range(24, 5, -1))]
    assert_rows_equal(
        RecentProducts(spark).run_replay(reverse_replay), [("7", expected, at(25))]
    )


def test_archive_assigns_unique_ids_to_raw_lines_across_restarts(spark, tmp_path):
    job = LineArchive(spark)
    for name, text in [("a", "x\nx\n\n"), ("b", "y\n")]:
        (tmp_path / name).write_text(text)
        archived = sorted(
            collect_rows(job.run(open_feed(spark, f"text:{tmp_path}").lines))
        )
    assert [(row[1], row[3]) for row in archived] == [
        (0, "x"),
        (0, "x"),
        (0, ""),
        (1, "y"),
    ]
    assert len({row[0] for row in archived}) == 4 and archived[0][2] < archived[3][2]
