"""Sinks for signal messages: a Kafka cluster, or a file-based substitute for one."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.sinks.tables import BatchLog, read_recursive
from shopsignals.sources.folders import ReadOptions, watch_folder
from shopsignals.workspace import HadoopFiles

PUBLISHED_SCHEMA = (
    "job string, batch_no int, topic string, msg_key string, msg_value string"
)

SECURITY_PROTOCOLS = ("PLAINTEXT", "SSL", "SASL_PLAINTEXT", "SASL_SSL")
# JAAS login module for each SASL mechanism that uses a username and password.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


class Destination(Protocol):
    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        """Publish one micro-batch of messages, blocking until they are delivered."""

    def subscribe(
        self,
        spark: SparkSession,
        topics: str,
        read_options: ReadOptions = ReadOptions(),
    ) -> DataFrame:
        """Stream the comma-separated ``topics``, with ``msg_key`` and ``msg_value`` as binary."""


@dataclass(frozen=True)
class TopicFolder:
    """Stores messages as Parquet files. Publishing a batch is idempotent."""

    spark: SparkSession
    path: str

    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        log = BatchLog(self.spark, f"{self.path}/{publisher}", PUBLISHED_SCHEMA)
        log.append(messages, batch_id)

    def subscribe(
        self,
        spark: SparkSession,
        topics: str,
        read_options: ReadOptions = ReadOptions(),
    ) -> DataFrame:
        HadoopFiles(spark, self.path).make_folder(self.path)
        messages = watch_folder(spark, self.path, PUBLISHED_SCHEMA, intake=read_options)
        binary_columns = {
            name: F.col(name).cast("binary") for name in ("msg_key", "msg_value")
        }
        return messages.filter(F.col("topic").isin(topics.split(","))).withColumns(
            binary_columns
        )

    def read(self) -> DataFrame:
        """Return all messages published so far, with schema ``PUBLISHED_SCHEMA``."""
        return read_recursive(self.spark, PUBLISHED_SCHEMA, self.path)


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster with its producer and security settings. Requires Spark's Kafka connector.

    Executors send their own messages and wait for acknowledgements. A batch that is retried
    after a failure is sent again, with the same ``publisher`` and ``batch_id`` headers.

    ``client`` accepts any other Kafka client setting, such as ``ssl.truststore.location``.
    """

    servers: str = "localhost:9092"
    acks: str = "all"
    compression: str = "none"
    batch_bytes: int = 16_384
    linger_ms: int = 0
    buffer_bytes: int = 32 << 20
    security_protocol: str = "PLAINTEXT"
    sasl_mechanism: str | None = None
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.security_protocol not in SECURITY_PROTOCOLS:
            raise ValueError(
                f"security_protocol must be one of {', '.join(SECURITY_PROTOCOLS)}"
            )
        if self.security_protocol.startswith("SASL") != bool(self.sasl_mechanism):
            raise ValueError(
                "a SASL security_protocol and a sasl_mechanism go together"
            )
        if self.username and (
            self.sasl_mechanism not in _LOGIN_MODULES or self.password is None
        ):
            raise ValueError(
                f"a username needs a password and one of {', '.join(_LOGIN_MODULES)}"
            )

    def connection_options(self) -> dict[str, str]:
        """Return the options shared by Spark's Kafka reader and writer."""
        settings = {
            "bootstrap.servers": self.servers,
            "security.protocol": self.security_protocol,
        }
        if self.sasl_mechanism:
            settings["sasl.mechanism"] = self.sasl_mechanism
        if self.username:
            settings["sasl.jaas.config"] = (
                f"{_LOGIN_MODULES[self.sasl_mechanism]} required "
                f"username={_quote(self.username)} password={_quote(self.password)};"
            )
        return {
            f"kafka.{name}": str(value)
            for name, value in {**settings, **self.client}.items()
        }

    def consumer_options(
        self, topics: str, read_options: ReadOptions
    ) -> dict[str, str]:
        return {
            "subscribe": topics,
            **read_options.kafka_options(),
            **self.connection_options(),
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.acks": str(self.acks),
            "kafka.compression.type": self.compression,
            "kafka.batch.size": str(self.batch_bytes),
            "kafka.linger.ms": str(self.linger_ms),
            "kafka.buffer.memory": str(self.buffer_bytes),
            **self.connection_options(),
        }

    def publish(self, messages: DataFrame, publisher: str, batch_id: int) -> None:
        records = to_kafka_records(messages, publisher, batch_id)
        records.write.format("kafka").options(**self.producer_options()).mode(
            "append"
        ).save()

    def subscribe(
        self,
        spark: SparkSession,
        topics: str,
        read_options: ReadOptions = ReadOptions(),
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.consumer_options(topics, read_options)
        )
        return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Select the Kafka source columns and rename them to match the message schema."""
    column_mapping = {
        "topic": "topic",
        "partition": "msg_partition",
        "offset": "msg_offset",
        "timestamp": "msg_ts",
        "key": "msg_key",
        "value": "msg_value",
    }
    return records.select(
        *(F.col(source).alias(target) for source, target in column_mapping.items())
    )


def to_kafka_records(messages: DataFrame, publisher: str, batch_id: int) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka writer."""
    headers = [
        F.struct(
            F.lit(name).alias("key"), F.lit(str(value)).cast("binary").alias("value")
        )
        for name, value in {"publisher": publisher, "batch_id": batch_id}.items()
    ]
    return messages.select(
        "topic",
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
