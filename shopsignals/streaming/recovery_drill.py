"""Fault-injection drills that demonstrate exactly-once publishing by the signal jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.payloads import FEEDS
from shopsignals.sinks.topics import TopicFolder
from shopsignals.sources.feeds import Feed
from shopsignals.sources.replay import Replay
from shopsignals.sources.shop import Shop
from shopsignals.streaming.consumers import TopicSubscriber
from shopsignals.streaming.runner import IMMEDIATE_TRIGGER
from shopsignals.streaming.signals import SignalSettings, start_signal_jobs
from shopsignals.workspace import new_folder


class RehearsedFailure(RuntimeError):
    """A failure injected by a recovery drill."""


@contextmanager
def rehearsed_failures() -> Iterator[None]:
    """Suppress streaming query errors caused by an injected failure and propagate all others."""
    try:
        yield
    except StreamingQueryException as exc:
        if RehearsedFailure.__name__ not in str(exc):
            raise


@dataclass(frozen=True)
class FaultyTopic(TopicFolder):
    """Fails each job in ``doomed`` once, after it publishes but before its batch is committed."""

    doomed: set[str] = field(default_factory=set)

    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        super().publish(messages, publisher, batch_id)
        if (job := publisher.partition("-")[0]) in self.doomed:
            self.doomed.remove(job)
            raise RehearsedFailure(
                f"{publisher} stopped after publishing batch {batch_id}"
            )


def _set_up_drill(
    shop: Shop,
) -> tuple[dict[str, Replay], dict[str, Feed], SignalSettings]:
    replays = {job: Replay(shop.table(f"{job}_log")) for job in FEEDS}
    feeds = {job: Feed(replay.stream) for job, replay in replays.items()}
    folder = new_folder(shop.spark, "drill")
    topic = FaultyTopic(shop.spark, f"{folder}/topic")
    return (
        replays,
        feeds,
        SignalSettings(topic, f"{folder}/checkpoint", trigger=IMMEDIATE_TRIGGER),
    )


def signal_jobs_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the three jobs after a graceful stop and a failure, then count their messages.

    The jobs stop halfway through the deliveries, fail on the next one, run to completion, and
    restart once more with no new input. The counts match those of an uninterrupted run.
    """
    replays, feeds, settings = _set_up_drill(Shop(spark, data_dir))
    with start_signal_jobs(feeds, settings) as running:
        running.play({replay: replay.waiting // 2 for replay in replays.values()})
    settings.destination.doomed.update(FEEDS)
    with rehearsed_failures(), start_signal_jobs(feeds, settings) as running:
        running.play({replay: min(replay.waiting, 1) for replay in replays.values()})
    with start_signal_jobs(feeds, settings) as running:
        running.play({replay: replay.waiting for replay in replays.values()})
    with start_signal_jobs(feeds, settings) as running:
        running.catch_up()
    return count_messages(settings.destination.read())


def stream_signals_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish from all three jobs to one topic and return a concurrent consumer's decoded output.

    The cart job fails in its last batch and restarts once the others have caught up. The consumer
    still receives each message exactly once.
    """
    replays, feeds, settings = _set_up_drill(Shop(spark, data_dir))
    consumer = TopicSubscriber(spark)
    with start_signal_jobs(feeds, settings, [consumer]) as running:
        while pending_replays := [
            replay for replay in replays.values() if replay.waiting
        ]:
            if replays["cart"].waiting == 1:
                settings.destination.doomed.add("cart")
            with rehearsed_failures():
                running.play(dict.fromkeys(pending_replays, 1))
        running.restart_failed()
        running.catch_up()
    return consumer.result()


def count_messages(messages: DataFrame) -> DataFrame:
    """Count total, null-key and distinct messages, and distinct users, per job and delivery."""
    has_key = F.col("msg_key").isNotNull()
    return (
        messages.groupBy("job", "batch_no", "msg_key", "msg_value")
        .agg(F.count("*").alias("messages"))
        .groupBy("job", "batch_no", "msg_key")
        .agg(F.sum("messages").alias("messages"), F.count("*").alias("values"))
        .groupBy("job", "batch_no")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_if(has_key).alias("users"),
            F.sum(F.when(has_key, 0).otherwise(F.col("messages"))).alias("keyless"),
            F.sum("values").alias("distinct_messages"),
        )
    )
