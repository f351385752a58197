"""Streaming file source, and the read options shared by streaming sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EARLIEST, LATEST = "earliest", "latest"


@dataclass(frozen=True)
class ReadOptions:
    """Starting position and micro-batch size limits for a streaming reader.

    ``start`` applies only when there is no saved progress. ``max_records`` limits Kafka batches
    and ``max_bytes`` limits file batches. Both are off by default, because the search and cart
    signals depend on batch boundaries. The file source stops tracking, and ignores, files that
    are more than ``file_memory_days`` older than the newest file.
    """

    start: str = EARLIEST
    max_records: int | None = None
    max_bytes: int | None = None
    file_memory_days: int = 36500

    def __post_init__(self):
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(f"start must be {EARLIEST} or {LATEST}")

    def kafka_options(self) -> dict[str, str]:
        limit = (
            {"maxOffsetsPerTrigger": str(self.max_records)} if self.max_records else {}
        )
        return {"startingOffsets": self.start, **limit}

    def folder_options(self) -> dict[str, str]:
        limit = {"maxBytesPerTrigger": str(self.max_bytes)} if self.max_bytes else {}
        return {
            "recursiveFileLookup": "true",
            "maxFileAge": f"{self.file_memory_days}d",
            **limit,
        }


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    intake: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Stream files under ``folder`` recursively, skipping names that start with an underscore."""
    if intake.start == LATEST:
        raise ValueError(
            f"{folder} has no offsets, so it is read from the {EARLIEST} file"
        )
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(**intake.folder_options()).load(folder)
