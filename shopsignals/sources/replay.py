"""Replay a stored table as a stream, preserving its original batch boundaries."""

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.sources.folders import watch_folder
from shopsignals.workspace import HadoopFiles, new_folder


class Replay:
    """Replays a table through ``stream`` one batch at a time, in ascending order.

    Spark's file source can limit a micro-batch only by file count or bytes, and the original
    batches vary in both. The table is therefore written once, partitioned by batch number without
    a shuffle, and each partition folder is then moved into the stream's input folder.
    """

    def __init__(self, rows: DataFrame, batch_col: Column | None = None):
        """Stage ``rows`` by the integer column ``batch_col``, which defaults to ``batch_no``."""
        spark = rows.sparkSession
        folder = new_folder(spark, "replay")
        self._files = HadoopFiles(spark, folder)
        self._inbox = f"{folder}/inbox"
        batched = rows.withColumn(
            "delivery", F.col("batch_no") if batch_col is None else batch_col
        )
        batched.write.partitionBy("delivery").parquet(f"{folder}/waiting")
        self._waiting = deque(
            sorted(
                self._files.glob(f"{folder}/waiting/delivery=*"),
                key=_parse_batch_number,
            )
        )
        self._files.make_folder(self._inbox)
        self.stream = watch_folder(spark, self._inbox, rows.schema.toDDL())

    @property
    def waiting(self) -> int:
        """Number of batches not yet released."""
        return len(self._waiting)

    def release(self) -> None:
        """Move the next batch into the stream's input folder."""
        folder = self._waiting.popleft()
        self._files.move(folder, f"{self._inbox}/{_parse_batch_number(folder)}")


def _parse_batch_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
