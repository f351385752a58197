"""Archive a feed of raw text lines as a log table, the input format of the other jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.ranking import with_row_number_in_stored_order
from shopsignals.sinks.tables import BatchLog
from shopsignals.sources.feeds import LOG_SCHEMA
from shopsignals.streaming.runner import TableJob
from shopsignals.workspace import HadoopFiles

# Number of low bits of line_id that hold the position in the batch. The rest hold the batch ID.
_POSITION_BITS = 36


class LineArchive(TableJob):
    """Appends each line with a unique ``line_id``, its ``batch_no`` and its ingestion timestamp.

    Other jobs can stream the ``lines`` folder as a Parquet feed and receive each line once.
    """

    @property
    def lines(self) -> BatchLog:
        return self.batch_log("lines", LOG_SCHEMA)

    def prepare(self, lines: DataFrame) -> DataFrame:
        # Create the folder now so downstream jobs can start before the first line arrives.
        HadoopFiles(self.spark, self.folder).make_folder(self.lines.path)
        return lines.select(F.current_timestamp().alias("received_at"), "value")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with_partition_id = batch.withColumn("task", F.spark_partition_id())
        numbered = with_row_number_in_stored_order(
            with_partition_id, [], "task", "place"
        ).select(
            (F.col("place") + (batch_id << _POSITION_BITS)).alias("line_id"),
            F.lit(batch_id).alias("batch_no"),
            *batch.columns,
        )
        self.lines.append(numbered, batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()
