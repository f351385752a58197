"""Streaming sources for log lines and published messages."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.sinks.tables import publish_folder
from shopsignals.sinks.topics import Broker
from shopsignals.sources.folders import EARLIEST, ReadOptions, watch_folder
from shopsignals.workspace import HadoopFiles

LOG_SCHEMA = "line_id bigint, batch_no int, received_at timestamp, value string"
MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, "
    "msg_key binary, msg_value binary"
)

# Default log shipper address for each job. The detail and cart jobs share a port.
DEFAULT_FEEDS = {
    "search": "socket:127.0.0.1:9998",
    "detail": "socket:127.0.0.1:9999",
    "cart": "socket:127.0.0.1:9999",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A stream of log lines in the ``value`` column, and whether its source can replay a batch."""

    lines: DataFrame
    replayable: bool = True


def open_feed(
    spark: SparkSession,
    address: str,
    broker: Broker = Broker(),
    intake: ReadOptions = ReadOptions(),
) -> Feed:
    """Open ``socket:HOST:PORT``, ``kafka:TOPICS``, ``text:FOLDER`` or ``parquet:FOLDER``.

    Parquet sources provide the full ``LOG_SCHEMA``; the others provide only the raw text.
    """
    source_type, _, location = address.partition(":")
    if source_type == "socket":
        host, _, port = location.rpartition(":")
        lines = (
            spark.readStream.format("socket").options(host=host, port=int(port)).load()
        )
        return Feed(lines, replayable=False)
    if source_type == "kafka":
        records = broker.subscribe(spark, location, intake)
        return Feed(records.select(F.col("msg_value").cast("string").alias("value")))
    if source_type == "text":
        return Feed(watch_folder(spark, location, "value string", "text", intake))
    if source_type == "parquet":
        return Feed(watch_folder(spark, location, LOG_SCHEMA, intake=intake))
    raise ValueError(f"{address!r} must start with socket:, kafka:, text: or parquet:")


def open_messages(
    spark: SparkSession,
    address: str,
    broker: Broker = Broker(),
    intake: ReadOptions = ReadOptions(),
    progress: str | None = None,
) -> DataFrame:
    """Stream ``MESSAGE_SCHEMA`` records from ``kafka:TOPICS`` or ``parquet:FOLDER``.

    A consumer that starts from a folder's latest offsets saves them once in its own ``progress``
    folder, as Spark does in the checkpoint for Kafka, so a restart skips no further messages.
    """
    source_type, _, location = address.partition(":")
    if source_type == "kafka":
        return broker.subscribe(spark, location, intake)
    if source_type != "parquet":
        raise ValueError(f"{address!r} must start with kafka: or parquet:")
    messages = watch_folder(
        spark, location, MESSAGE_SCHEMA, intake=replace(intake, start=EARLIEST)
    )
    if intake.start == EARLIEST:
        return messages
    if not progress:
        raise ValueError(
            "starting at a folder's latest offsets needs a progress folder"
        )
    end_offsets = _get_backlog_end_offsets(spark, location, f"{progress}/backlog")
    joined = messages.join(end_offsets, ["topic", "msg_partition"], "left")
    return joined.filter("(msg_offset <= backlog_end) IS NOT TRUE").select(
        *messages.columns
    )


def _get_backlog_end_offsets(
    spark: SparkSession, location: str, offsets_path: str
) -> DataFrame:
    """Return each partition's last offset, as saved to ``offsets_path`` on the first call."""
    if not HadoopFiles(spark, offsets_path).exists(offsets_path):
        backlog = spark.read.schema(MESSAGE_SCHEMA).parquet(
            location, recursiveFileLookup=True
        )
        by_partition = backlog.groupBy("topic", "msg_partition")
        publish_folder(
            by_partition.agg(F.max("msg_offset").alias("backlog_end")), offsets_path
        )
    return spark.read.parquet(offsets_path)
