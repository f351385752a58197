"""Reader for the web servers' raw text log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.operators.ranking import with_row_number_in_stored_order
from shopsignals.workspace import HadoopFiles


def read_log_files(
    spark: SparkSession, path: str, root: str | None = None
) -> DataFrame:
    """Read the files under ``path`` into ``file_name``, 1-based ``line_no`` and ``value``.

    ``file_name`` is the full path, since different servers may use the same log file name. For
    files under ``root`` it is relative to ``root``, so it stays stable if all the logs move.
    Large files are still split across multiple tasks.
    """
    # Spark reports a URI: preserve plus signs when decoding, and normalize an empty host (":///").
    file_name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    file_name = F.regexp_replace(file_name, r"^(\w+:)///", "$1/")
    if root:
        prefix = HadoopFiles(spark, root).qualified(root).rstrip("/") + "/"
        file_name = F.substr(
            file_name,
            F.when(file_name.startswith(prefix), len(prefix) + 1).otherwise(1),
        )
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
    numbered = with_row_number_in_stored_order(lines, ["file_name"], "block", "line_no")
    return numbered.select("file_name", "line_no", "value")
