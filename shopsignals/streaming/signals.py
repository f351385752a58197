"""Streaming search, detail and cart jobs that transform log lines into messages keyed by user.

The jobs are stateless across micro-batches, and a late line is processed in the batch in which it
arrives.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.payloads import EVENT_COLUMNS, payload_schema
from shopsignals.operators.messages import DEFAULT_TOPIC
from shopsignals.operators.parsing import decode_payload, split_lines
from shopsignals.operators.signals import SIGNAL_FIELDS, SIGNAL_BUILDERS
from shopsignals.sinks.topics import Destination, TopicFolder
from shopsignals.sources.feeds import Feed
from shopsignals.sources.replay import Replay
from shopsignals.sources.shop import Shop
from shopsignals.streaming.runner import (
    IMMEDIATE_TRIGGER,
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    RunningJobs,
    TableJob,
    start_stream,
    stream_id,
)
from shopsignals.workspace import cached, new_folder

# Log line fields that each job reads. Spark cannot prune columns across foreachBatch.
_LINE_FIELDS = {
    "search": ("access_time", "access_ts"),
    "detail": ("log_level", "message"),
    "cart": ("request_path",),
}


@dataclass(frozen=True, eq=False)
class SignalJob:
    """Defines a job's ``payload`` schema, input event ``columns`` and ``messages`` builder.

    ``messages`` takes a batch of events and the default topic. ``name`` identifies the job's
    checkpoint.
    """

    name: str
    payload: Mapping[str, str]
    columns: Sequence[str]
    messages: Callable[[DataFrame, str], DataFrame]
    rereads_batch: bool = True

    @classmethod
    def built_in(cls, name: str) -> "SignalJob":
        def build_messages(events: DataFrame, topic: str) -> DataFrame:
            return SIGNAL_BUILDERS[name](events, ["batch_no"], topic)

        payload = payload_schema(name, SIGNAL_FIELDS.get(name, ()))
        return cls(
            name,
            payload,
            [*_LINE_FIELDS[name], *payload],
            build_messages,
            name == "search",
        )

    @classmethod
    def from_rule(
        cls, name: str, schema: str, topic: str, rule: Callable[[DataFrame], DataFrame]
    ) -> "SignalJob":
        """Create a job that publishes the key and value columns returned by ``rule`` to ``topic``.

        The rule receives each full micro-batch as the event table for ``schema`` ('search',
        'detail' or 'cart') with ``line_id`` and ``batch_no``. Messages are tagged with the highest
        ``batch_no`` in the micro-batch.
        """
        if not re.fullmatch(r"[A-Za-z][\w-]*", name) or name in SIGNAL_BUILDERS:
            raise ValueError(
                f"{name!r} must be a plain word that no built-in job has as its name"
            )

        def build_messages(events: DataFrame, _default_topic: str) -> DataFrame:
            max_batch_no = events.agg(F.max("batch_no")).first()[0]
            key_values = rule(events).toDF("msg_key", "msg_value")
            return key_values.select(
                F.lit(name).alias("job"),
                F.lit(max_batch_no).cast("int").alias("batch_no"),
                F.lit(topic).alias("topic"),
                *(F.col(column).cast("string") for column in key_values.columns),
            )

        return cls(name, payload_schema(schema), EVENT_COLUMNS[schema], build_messages)


@dataclass(frozen=True)
class SignalSettings:
    """Destination, checkpoint location, default topic and trigger for the signal jobs."""

    destination: Destination
    checkpoint: str
    topic: str = DEFAULT_TOPIC
    trigger: str = DEFAULT_TRIGGER

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str | None, trigger: str
    ) -> "SignalSettings":
        """Create settings with the topic and checkpoints in ``folder``, or a new folder if None."""
        folder = folder or new_folder(spark, "signals")
        return cls(
            TopicFolder(spark, f"{folder}/topic"),
            f"{folder}/checkpoint",
            trigger=trigger,
        )


def start_signal_jobs(
    feeds: Mapping[str | SignalJob, Feed],
    settings: SignalSettings,
    consumers: Sequence[TableJob] = (),
) -> RunningJobs:
    """Start each job ('search', 'detail', 'cart' or a ``SignalJob.from_rule`` job) on its feed.

    Each job runs as a separate query with its own checkpoint, regardless of which jobs start with
    it or share its feed. ``consumers`` subscribe to the configured topic while the jobs publish,
    and are stopped last.
    """
    jobs = [
        job if isinstance(job, SignalJob) else SignalJob.built_in(job) for job in feeds
    ]
    if len({job.name for job in jobs}) < len(jobs):
        raise ValueError("two jobs cannot have the same name")
    starters = [
        partial(_start, job, feed, settings) for job, feed in zip(jobs, feeds.values())
    ]
    for consumer in consumers:
        messages = settings.destination.subscribe(consumer.spark, settings.topic)
        starters.append(consumer.starter(messages, trigger=settings.trigger))
    return RunningJobs(starters)


def _start(job: SignalJob, feed: Feed, settings: SignalSettings) -> StreamingQuery:
    checkpoint = f"{settings.checkpoint}/{job.name}"
    if not feed.replayable:
        # A socket source cannot resume from a saved offset, so use a new checkpoint on each start.
        checkpoint += f"-{uuid.uuid4().hex}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch = _assign_line_ids(batch, batch_id)
        with cached(batch) if job.rereads_batch else nullcontext():
            publisher = f"{job.name}-{stream_id(batch)}"
            settings.destination.publish(
                job.messages(batch, settings.topic), publisher, batch_id
            )

    id_columns = [
        column for column in ("line_id", "batch_no") if column in feed.lines.columns
    ]
    events = decode_payload(split_lines(feed.lines), job.payload).select(
        *id_columns, *job.columns
    )
    return start_stream(events, publish_batch, checkpoint, settings.trigger)


def _assign_line_ids(batch: DataFrame, batch_id: int) -> DataFrame:
    """Add ``line_id`` (in arrival order) and ``batch_no`` (the micro-batch ID) if missing."""
    defaults = {"line_id": F.monotonically_increasing_id(), "batch_no": F.lit(batch_id)}
    return batch.withColumns(
        {name: defaults[name] for name in defaults if name not in batch.columns}
    )


def stream_search_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search log and emit result lists with the two longest gaps per user and batch."""
    return replay_jobs(["search"], Shop(spark, data_dir).table("search_log")).drop(
        "job"
    )


def stream_detail_signals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the detail log and emit one message per product on each successfully served page."""
    settings = SignalSettings.in_folder(spark, output, AVAILABLE_NOW_TRIGGER)
    feed = Feed(Shop(spark, data_dir).stream("detail_log"))
    with start_signal_jobs({"detail": feed}, settings) as running:
        running.wait()
    return settings.destination.read().drop("job")


def stream_cart_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cart log and emit the distinct products each user added or checked per batch."""
    return replay_jobs(["cart"], Shop(spark, data_dir).table("cart_log")).drop("job")


def stream_shared_feed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detail and cart logs as one unrouted feed, so both jobs receive every line.

    The detail job does not filter on request path, so it also publishes items from cart requests.
    """
    shop = Shop(spark, data_dir)
    lines = shop.table("detail_log").unionByName(shop.table("cart_log"))
    return replay_jobs(["detail", "cart"], lines)


def replay_jobs(jobs: Sequence[str | SignalJob], lines: DataFrame) -> DataFrame:
    """Replay a stored log, one delivery per micro-batch, and return the published messages."""
    settings = SignalSettings.in_folder(lines.sparkSession, None, IMMEDIATE_TRIGGER)
    replay = Replay(lines)
    with start_signal_jobs(
        dict.fromkeys(jobs, Feed(replay.stream)), settings
    ) as running:
        running.play({replay: replay.waiting})
    return settings.destination.read()
