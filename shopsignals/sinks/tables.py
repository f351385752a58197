"""Parquet tables with atomic batch commits and immutable files."""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators.joins import semi_join, null_safe_lookup_join
from shopsignals.workspace import HadoopFiles, new_folder, run_concurrently

_SUCCESS_MARKER = "_SUCCESS"


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table, failing if ``path`` already exists."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).parquet(path)


def save_result(rows: DataFrame, path: str | None, label: str) -> DataFrame:
    """Write ``rows`` to ``path`` (by default a new shared folder) and read them back."""
    spark = rows.sparkSession
    path = path or new_folder(spark, label)
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def publish_folder(
    rows: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> None:
    """Write ``rows`` to a staging path that Spark readers ignore, then rename it to ``folder``.

    Batch and streaming readers never see partial or failed writes. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """
    staging_path = f"{folder.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    rows.write.options(**options or {}).parquet(staging_path)
    HadoopFiles(rows.sparkSession, folder).move(staging_path, folder)


def consume(rows: DataFrame) -> None:
    """Evaluate ``rows`` with a no-op write so that upstream stateful operators commit state."""
    rows.write.format("noop").mode("append").save()


def read_recursive(spark: SparkSession, schema: str, root: str) -> DataFrame:
    """Read all published data under ``root``, if any. Spark lists large trees in parallel."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.parquet(root)
        if HadoopFiles(spark, root).exists(root)
        else reader.parquet().limit(0)
    )


def read_folders(
    spark: SparkSession,
    schema: str,
    folders: Sequence[str],
    base_path: str | None = None,
) -> DataFrame:
    """Read ``folders``, discovering ``name=value`` partition columns below ``base_path``.

    If there are no folders, ``limit(0)`` marks the result as empty so the optimizer can prune joins.
    """
    reader = spark.read.schema(schema)
    if not folders:
        return reader.parquet().limit(0)
    return (reader.option("basePath", base_path) if base_path else reader).parquet(
        *folders
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with idempotent writes keyed by batch ID.

    Its folder can be read as a streaming source while batches are appended.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/batch-{batch_id}"
        if HadoopFiles(self.spark, folder).exists(folder):
            consume(rows)
        else:
            publish_folder(rows, folder)

    def read(self) -> DataFrame:
        return read_recursive(self.spark, self.schema, self.path)


@dataclass(frozen=True)
class FileLoadStore:
    """Tables loaded from log files, where reloading a file replaces all of its rows.

    A load writes its data to each table, then commits by writing a manifest of its source files.
    Reads return each file's rows from the latest committed load that lists it.
    """

    spark: SparkSession
    path: str

    def load(
        self,
        source_files: DataFrame,
        tables: Mapping[str, DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``tables``, then commit a manifest of the ``file_name`` values in ``source_files``."""
        load_partition = f"load={self._next_load():010d}-{uuid.uuid4().hex}"
        write_tasks = [
            partial(
                write_table, rows, f"{self.path}/{name}/{load_partition}", partition_by
            )
            for name, rows in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)
        write_table(
            source_files.select("file_name").distinct(),
            f"{self.path}/files/{load_partition}",
        )

    def files(self) -> DataFrame:
        """Return each loaded ``file_name`` with its latest committed ``load``."""
        schema = "file_name string, load string"
        manifests = read_folders(
            self.spark, schema, self._finished(), f"{self.path}/files"
        )
        return manifests.groupBy("file_name").agg(F.max("load").alias("load"))

    def read(self, name: str, schema: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to ``file_name`` values in ``only``."""
        latest_loads = self.files()
        if only is not None:
            latest_loads = semi_join(latest_loads, only.select("file_name"))
        folders = [f"{self.path}/{name}"] if self._finished() else []
        stored_rows = read_folders(self.spark, f"{schema}, load string", folders)
        return null_safe_lookup_join(
            stored_rows, latest_loads, ["file_name", "load"], "left_semi"
        ).drop("load")

    def _next_load(self) -> int:
        load_numbers = [
            int(re.findall(r"/load=(\d+)-", folder)[-1]) for folder in self._finished()
        ]
        return max(load_numbers, default=0) + 1

    def _finished(self) -> list[str]:
        markers = HadoopFiles(self.spark, self.path).glob(
            f"{self.path}/files/load=*/{_SUCCESS_MARKER}"
        )
        return [marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers]
