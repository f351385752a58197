"""Tests for running signal jobs: feeds, shutdown, recovery and broker settings."""

import os
from contextlib import nullcontext
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from shopsignals.functions.payloads import EVENT_COLUMNS, FEEDS
from shopsignals.sinks.topics import (
    PUBLISHED_SCHEMA,
    Broker,
    from_kafka_records,
    to_kafka_records,
)
from shopsignals.sources.feeds import DEFAULT_FEEDS, MESSAGE_SCHEMA, Feed, open_feed
from shopsignals.sources.folders import LATEST, ReadOptions
from shopsignals.streaming.archive import LineArchive
from shopsignals.streaming.consumers import TopicSubscriber
from shopsignals.streaming.recovery_drill import FaultyTopic
from shopsignals.streaming.runner import IMMEDIATE_TRIGGER, AVAILABLE_NOW_TRIGGER
from shopsignals.streaming.signals import SignalJob, SignalSettings, start_signal_jobs
from tests.builders import START, cart, detail, make_df, search
from tests.checking import assert_rows_equal, collect_rows


@pytest.fixture
def inbox(tmp_path):
    """Return a source directory's address and a function that atomically adds a log file to it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_log(*lines):
        staging_file = tmp_path / "draft"
        staging_file.write_text("".join(f"{line}\n" for line in lines))
        staging_file.rename(input_dir / f"{len(list(input_dir.iterdir()))}.log")

    return f"text:{input_dir}", write_log


def read_published(settings):
    return settings.destination.read().select("batch_no", "msg_key", "msg_value")


def test_time_gaps_and_cart_deduplication_reset_between_batches(spark, inbox):
    address, write_log = inbox
    settings = SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
    feeds = dict.fromkeys(["search", "cart"], open_feed(spark, address))
    for seconds in (0, 4):
        write_log(search(seconds, "7", ['é"\t']), cart(0, "8", "1"), cart(9, "8", "1"))
        start_signal_jobs(feeds, settings).stop()
    per_batch = [
        ("7", '{"items":["é\\"\\t"],"browsing_time":null}'),
        ("8", '{"items":null,"browsing_time":null}'),
        ("8", '{"items":null,"browsing_time":9}'),
        ("8", "1"),
    ]
    assert_rows_equal(
        read_published(settings),
        [(batch_no, *row) for batch_no in (0, 1) for row in per_batch],
    )


def test_job_progress_is_independent_of_other_jobs_on_same_feed(spark, inbox):
    address, write_log = inbox
    settings = SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
    feed = open_feed(spark, address)
    for product, jobs in enumerate([["detail", "cart"], ["cart"], ["detail", "cart"]]):
        write_log(detail(0, "viewer", [str(product)]), cart(0, "buyer", str(product)))
        start_signal_jobs(dict.fromkeys(jobs, feed), settings).stop()
    expected = [(user, product) for user in ("viewer", "buyer") for product in "012"]
    assert_rows_equal(read_published(settings).drop("batch_no"), expected)


def test_jobs_ignore_uncommitted_archive_writes(spark, inbox, crash_before_publishing):
    address, write_log = inbox
    write_log(detail(0, "7", ["1"]))
    archive = LineArchive(spark)
    settings = SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
    for attempt_context in (crash_before_publishing, nullcontext):
        with attempt_context():
            archive.run(open_feed(spark, address).lines)
        feed = open_feed(spark, f"parquet:{archive.lines.path}")
        start_signal_jobs({"detail": feed}, settings).stop()
    assert_rows_equal(read_published(settings), [(0, "7", "1")])


@pytest.mark.parametrize("schema", FEEDS)
def test_custom_rule_receives_full_batches_of_typed_events(spark, inbox, schema):
    def count_by_user(events_df):
        assert set(events_df.columns) == {"line_id", "batch_no", *EVENT_COLUMNS[schema]}
        return events_df.groupBy("user_id").count()

    address, write_log = inbox
    write_log(search(0, "7"), cart(0, "7", "1"), "junk")
    custom_job = SignalJob.from_rule("counter", schema, "counts", count_by_user)
    settings = SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
    for jobs in ([custom_job], ["cart", custom_job]):
        start_signal_jobs(
            dict.fromkeys(jobs, open_feed(spark, address)), settings
        ).stop()
    counts_df = settings.destination.read().filter("job = 'counter'").drop("job")
    assert_rows_equal(counts_df, [(0, "counts", "7", "2"), (0, "counts", None, "1")])


def test_failed_job_is_isolated_and_can_be_restarted(spark, inbox, tmp_path):
    address, write_log = inbox
    write_log(cart(0, "7", "1"))
    topic = FaultyTopic(spark, f"{tmp_path}/topic", doomed={"cart"})
    settings = SignalSettings(
        topic, f"{tmp_path}/checkpoint", trigger=IMMEDIATE_TRIGGER
    )
    feeds = dict.fromkeys(["cart", "detail"], open_feed(spark, address))
    consumer = TopicSubscriber(spark)
    with start_signal_jobs(feeds, settings, [consumer]) as running_jobs:
        for product in "23":
            write_log(detail(0, "7", [product]))
            with pytest.raises(StreamingQueryException, match="RehearsedFailure"):
                running_jobs.catch_up()
        assert consumer.result().count() == 3
        assert running_jobs.restart_failed() == 1
    assert_rows_equal(consumer.result().select("product_id"), [("1",), ("2",), ("3",)])

    topic.doomed.add("cart")
    write_log(cart(0, "7", "4"))
    with start_signal_jobs(
        feeds, replace(settings, trigger=AVAILABLE_NOW_TRIGGER)
    ) as running_jobs:
        running_jobs.wait(restarts=1)
    assert topic.read().count() == 4


@pytest.mark.parametrize("max_bytes, batches", [(None, 1), (1, 3)])
def test_backlog_is_split_into_batches_only_when_max_bytes_is_set(
    spark, inbox, max_bytes, batches
):
    address, write_log = inbox
    for _ in range(3):
        write_log(cart(0, "7", "1"))
    settings = SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
    feed = open_feed(spark, address, intake=ReadOptions(max_bytes=max_bytes))
    with start_signal_jobs({"cart": feed}, settings) as running_jobs:
        running_jobs.catch_up()
    assert_rows_equal(
        read_published(settings), [(batch_no, "7", "1") for batch_no in range(batches)]
    )


def test_read_options_map_to_source_options(spark, inbox):
    defaults = Broker().consumer_options("a,b", ReadOptions())
    assert (
        defaults["startingOffsets"] == "earliest"
        and "maxOffsetsPerTrigger" not in defaults
    )
    options = Broker().consumer_options(
        "a,b", ReadOptions(start=LATEST, max_records=500)
    )
    assert options == defaults | {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert ReadOptions(file_memory_days=7).folder_options()["maxFileAge"] == "7d"
    with pytest.raises(ValueError, match="has no offsets"):
        open_feed(spark, inbox[0], intake=ReadOptions(start=LATEST))


def test_stop_drains_lines_awaiting_next_trigger(spark, inbox):
    address, write_log = inbox
    settings = SignalSettings.in_folder(spark, None, "2 seconds")
    with start_signal_jobs(
        {"detail": open_feed(spark, address)}, settings
    ) as running_jobs:
        running_jobs.catch_up()
        write_log(detail(0, "7", ["1"]))
    assert_rows_equal(read_published(settings), [(0, "7", "1")])
    assert not spark.streams.active


def test_file_with_old_modification_time_is_ingested(spark, inbox, tmp_path):
    address, write_log = inbox
    settings = SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
    old_file = tmp_path / "old.log"
    old_file.write_text(detail(0, "7", ["2"]))
    os.utime(old_file, (START.timestamp(),) * 2)
    write_log(detail(0, "7", ["1"]))
    with start_signal_jobs(
        {"detail": open_feed(spark, address)}, settings
    ) as running_jobs:
        running_jobs.catch_up()
        old_file.rename(tmp_path / "inbox" / old_file.name)
    assert_rows_equal(read_published(settings), [(0, "7", "1"), (1, "7", "2")])


def test_stop_terminates_under_continuous_input(spark, inbox, tmp_path):
    address, write_log = inbox
    batch_ids = []

    class LoopbackSink:
        def publish(self, messages, publisher, batch_id):
            batch_ids.append(batch_id)
            write_log(detail(0, "7", ["1"]))

    write_log("junk")
    settings = SignalSettings(
        LoopbackSink(), str(tmp_path / "checkpoint"), trigger=IMMEDIATE_TRIGGER
    )
    start_signal_jobs({"detail": open_feed(spark, address)}, settings).stop()
    assert batch_ids and not spark.streams.active


def test_non_replayable_feed_resets_on_restart_without_dropping_new_batches(
    spark, tmp_path
):
    settings = SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
    for product in ("1", "2"):
        (tmp_path / product).mkdir()
        (tmp_path / product / "lines").write_text(detail(0, "7", [product]))
        feed = Feed(
            open_feed(spark, f"text:{tmp_path / product}").lines, replayable=False
        )
        start_signal_jobs({"detail": feed}, settings).stop()
    assert_rows_equal(read_published(settings), [(0, "7", "1"), (0, "7", "2")])


def test_batch_from_new_checkpoint_is_not_treated_as_retry(spark, inbox, tmp_path):
    address, write_log = inbox
    write_log(detail(0, "7", ["1"]))
    settings = SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
    for checkpoint in ("first", "second"):
        run_settings = replace(settings, checkpoint=str(tmp_path / checkpoint))
        start_signal_jobs({"detail": open_feed(spark, address)}, run_settings).stop()
    assert_rows_equal(read_published(settings), [(0, "7", "1")] * 2)


def test_stop_raises_on_publish_failure(spark, inbox, tmp_path):
    address, write_log = inbox
    write_log(detail(0, "7", ["1"]))

    class UnreachableSink:
        def publish(self, messages, publisher, batch_id):
            raise ConnectionError("no broker")

    settings = SignalSettings(
        UnreachableSink(), str(tmp_path / "checkpoint"), trigger=IMMEDIATE_TRIGGER
    )
    with pytest.raises(StreamingQueryException, match="no broker"):
        start_signal_jobs({"detail": open_feed(spark, address)}, settings).stop()


def test_startup_failure_leaves_no_active_streams(spark, inbox):
    feeds = {job: open_feed(spark, inbox[0]) for job in ("cart", "orders")}
    with pytest.raises(ValueError, match="unknown feed"):
        start_signal_jobs(
            feeds, SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
        )
    feeds = {
        "cart": feeds["cart"],
        "detail": Feed(feeds["cart"].lines.toDF("not_a_line")),
    }
    with pytest.raises(AnalysisException):
        start_signal_jobs(
            feeds, SignalSettings.in_folder(spark, None, IMMEDIATE_TRIGGER)
        )
    assert not spark.streams.active


def test_socket_feeds_are_defined_without_connecting(spark):
    feed = open_feed(spark, DEFAULT_FEEDS["search"])
    assert (
        feed.lines.isStreaming
        and feed.lines.columns == ["value"]
        and not feed.replayable
    )
    with pytest.raises(ValueError, match="must start with"):
        open_feed(spark, "/var/log")


def test_messages_round_trip_through_kafka_records(spark):
    rows = [("cart", 3, "t", "é", "1"), ("search", 3, "t", None, "{}")]
    records_df = to_kafka_records(make_df(spark, PUBLISHED_SCHEMA, rows), "cart", 3)
    assert dict(records_df.first().headers) == {"publisher": b"cart", "batch_id": b"3"}
    metadata_cols = {
        "partition": F.lit(1),
        "offset": F.lit(5).cast("long"),
        "timestamp": F.lit(START),
    }
    messages_df = from_kafka_records(records_df.withColumns(metadata_cols))
    assert messages_df.dtypes == make_df(spark, MESSAGE_SCHEMA, []).dtypes
    metadata = ("t", 1, 5, START)
    assert collect_rows(messages_df) == [
        (*metadata, "é".encode(), b"1"),
        (*metadata, None, b"{}"),
    ]


def test_broker_settings_map_to_kafka_options():
    # These are dummy credentials for this test.
    broker = Broker(
        servers="a:9093,b:9093",
        acks="1",
        security_protocol="SASL_SSL",
        sasl_mechanism="PLAIN",
        username="shop",
        password='not"real',
        client={"ssl.truststore.location": "trust.jks", "linger.ms": 5},
    )
    options = broker.producer_options()
    assert options["kafka.bootstrap.servers"] == "a:9093,b:9093"
    assert (options["kafka.acks"], options["kafka.linger.ms"]) == ("1", "5")
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="shop" password="not\\"real";'
    )
    assert "kafka.acks" not in broker.connection_options() and "real" not in repr(
        broker
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"security_protocol": "TLS"},
        {"security_protocol": "SASL_SSL"},
        {"username": "shop"},
    ],
)
def test_invalid_broker_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Broker(**settings)
