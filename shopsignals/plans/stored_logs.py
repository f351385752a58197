"""Batch jobs over raw web server log files, which mix requests for all pages.

Both jobs take lines with ``file_name`` and ``line_no``, as returned by ``read_log_files``. Both
are idempotent: reprocessing a file does not duplicate its rows.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.lines import feed_from_path, first_validation_error
from shopsignals.functions.payloads import EVENT_COLUMNS, FEEDS, FIELD_TYPES
from shopsignals.functions.times import utc_day
from shopsignals.operators.joins import union_all
from shopsignals.operators.messages import DEFAULT_TOPIC
from shopsignals.operators.parsing import decode_payload, split_lines
from shopsignals.operators.signals import (
    SIGNAL_FIELDS,
    cart_signals,
    detail_signals,
    search_signals,
)
from shopsignals.sinks.tables import FileLoadStore
from shopsignals.sinks.topics import Destination
from shopsignals.sources.shop import Shop
from shopsignals.workspace import cached, materialize, new_folder

LINE_ID = ("file_name", "line_no")
QUARANTINE = "quarantine"
_SIGNAL_LINE_FIELDS = (
    "access_time",
    "access_ts",
    "log_level",
    "message",
    "request_path",
)


def backfill_signals(
    lines: DataFrame,
    output: str,
    topic: str = DEFAULT_TOPIC,
    forward_to: Destination | None = None,
) -> DataFrame:
    """Write the three signal jobs' messages to ``output`` and return all stored messages.

    Each file is one batch, and reprocessing it replaces its stored messages. Messages sent to a
    broker cannot be retracted, so ``forward_to`` receives only those not yet stored: everything
    for a new file, and the delta for an appended one. Messages are published before being stored,
    so a failure in between causes duplicates but no loss (at-least-once). ``lines`` is read once.
    """
    store = FileLoadStore(lines.sparkSession, output)
    batch_keys = ["file_name"]
    feed = feed_from_path()
    payload_types = {
        name: FIELD_TYPES[name] for fields in SIGNAL_FIELDS.values() for name in fields
    }
    events = decode_payload(split_lines(lines), payload_types).select(
        *LINE_ID,
        *_SIGNAL_LINE_FIELDS,
        *payload_types,
        feed.alias("feed"),
        F.when(feed == "search", F.col("value")).alias("value"),
    )
    events = materialize(events)
    searches, details, carts = (events.filter(F.col("feed") == name) for name in FEEDS)
    messages = union_all(
        [
            search_signals(searches, batch_keys, topic, tiebreak=["value", "line_no"]),
            detail_signals(details, batch_keys, topic),
            cart_signals(carts, batch_keys, topic),
        ]
    )
    schema = messages.schema.toDDL()
    if forward_to:
        messages = materialize(messages)
        unsent_messages = messages.exceptAll(
            store.read("messages", schema, only=events)
        )
        forward_to.publish(unsent_messages, f"backfill-{uuid.uuid4().hex}", batch_id=0)
    store.load(events, {"messages": messages})
    return store.read("messages", schema)


def load_events(lines: DataFrame, output: str) -> dict[str, DataFrame]:
    """Load lines into the three day-partitioned event tables and quarantine rejected lines.

    Returns the four tables by name, including rows previously loaded into ``output``.
    """
    store = FileLoadStore(lines.sparkSession, output)
    outcome = F.coalesce(
        first_validation_error(), feed_from_path(), F.lit("other_path")
    )
    event_columns = dict.fromkeys(
        name for feed in FEEDS for name in EVENT_COLUMNS[feed]
    )
    classified = decode_payload(split_lines(lines)).select(
        *LINE_ID,
        *event_columns,
        outcome.alias("reason"),
        F.when(~outcome.isin(*FEEDS), F.col("value")).alias("value"),
        utc_day("access_ts").alias("event_day"),
    )
    reason = F.col("reason")
    with cached(classified):
        tables = {
            feed: classified.filter(reason == feed).select(
                *LINE_ID, *EVENT_COLUMNS[feed], "event_day"
            )
            for feed in FEEDS
        }
        rejected = classified.filter(~reason.isin(*FEEDS))
        tables[QUARANTINE] = rejected.select(*LINE_ID, "reason", "value", "event_day")
        store.load(classified, tables, partition_by=["event_day"])
    return {name: store.read(name, df.schema.toDDL()) for name, df in tables.items()}


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the count and line number range of loaded lines by file, outcome and day."""
    outcomes = {name: F.lit(name) for name in FEEDS} | {QUARANTINE: F.col("reason")}
    lines = [
        tables[name].select(*LINE_ID, outcome.alias("outcome"), "event_day")
        for name, outcome in outcomes.items()
    ]
    return (
        union_all(lines)
        .groupBy("file_name", "outcome", "event_day")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )


def backfill_stored_signals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the three signal jobs over the stored log files and return the messages."""
    lines = Shop(spark, data_dir).stored_lines()
    return backfill_signals(lines, output or new_folder(spark, "backfill"))


def load_event_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the stored log files into event tables and return the load report."""
    lines = Shop(spark, data_dir).stored_lines()
    return load_report(load_events(lines, output or new_folder(spark, "events")))
