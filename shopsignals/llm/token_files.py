"""Per-document token counts for flat, unindexed token files delimited by a separator id."""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignals.llm.batches import lists
from shopsignals.workspace import materialize

# Maps Spark URI schemes to Arrow's, for the file systems that support byte-range reads.
RANGED_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_BLOCKS_PER_TASK = 16


def document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Find every document in the files under ``path``, which are raw arrays of ``dtype`` token ids.

    Returns ``file``, the zero-based ``doc_no`` in that file, the token offset ``start``,
    ``n_tokens`` excluding the separator, and whether the document is ``terminated`` by one. Blocks
    are scanned independently, so a file of any size is split across tasks and no tokens are
    shuffled. A prefix scan over one row per block then resolves the start offsets of documents
    that span block boundaries.

    Adjacent separators produce an empty document. Tokens after a file's last separator form an
    unterminated document. An empty file has no documents, and a trailing partial id is ignored.
    Outside ``RANGED_SCHEMES`` Spark reads each file in full, which limits a file to 2 GB.
    """
    token_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"block_tokens must be positive and the separator must fit in {dtype}"
        )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                start = block["first"]
                file_tokens = block["file_tokens"]
                count = min(block_tokens, file_tokens - start)
                byte_range = start * token_dtype.itemsize, count * token_dtype.itemsize
                tokens = np.frombuffer(
                    block["content"] or _read_byte_range(block["file"], *byte_range),
                    token_dtype,
                    count,
                )
                ends = start + np.flatnonzero(tokens == separator)
                if start + count == file_tokens and tokens[-1] != separator:
                    ends = np.append(ends, file_tokens)
                metadata = batch.slice(row_idx, 1).drop_columns(["content"])
                yield metadata.append_column(
                    "ends", lists(ends, np.array([0, len(ends)]))
                )

    blocks = _blocks(spark, path, token_dtype.itemsize, block_tokens)
    schema = "file string, file_tokens long, first long, ends array<long>"
    return _merge_block_boundaries(
        materialize(blocks.mapInArrow(find_document_ends, schema))
    )


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and the path within it."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{RANGED_SCHEMES[scheme]}:{quote(rest, safe='/:@')}")


def _read_byte_range(uri: str, offset: int, size: int) -> bytes:
    filesystem, path = open_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read_at(size, offset)


def _blocks(
    spark: SparkSession, path: str, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """Split files into blocks, each starting at token offset ``first``.

    ``content`` is populated only when byte-range reads are not supported.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = files.selectExpr(
        "path AS file", f"length DIV {bytes_per_token} AS file_tokens", "content"
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = files.filter("file_tokens > 0").withColumn(
        "first", F.explode(block_starts)
    )
    is_seekable = F.substring_index("file", ":", 1).isin(*RANGED_SCHEMES)
    num_blocks, num_seekable = blocks.agg(F.count("*"), F.count_if(is_seekable)).first()
    if num_seekable < num_blocks:
        content = F.substr(
            "content",
            F.col("first") * bytes_per_token + 1,
            F.lit(block_tokens * bytes_per_token),
        )
        return blocks.withColumn("content", content)
    num_partitions = max(
        num_blocks // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return blocks.withColumn("content", F.lit(None).cast("binary")).repartition(
        num_partitions
    )


def _merge_block_boundaries(blocks: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "file",
        "first",
        F.coalesce(F.sum(F.size("ends")).over(preceding_window), F.lit(0)).alias(
            "docs_before"
        ),
        F.coalesce(F.max(F.array_max("ends")).over(preceding_window), F.lit(-1)).alias(
            "last_end"
        ),
    )
    docs_expr = """
        inline(transform(ends, (end, i) -> (
            docs_before + i AS doc_no,
            coalesce(get(ends, i - 1), last_end) + 1 AS start,
            end AS end)))
    """
    docs = blocks.join(block_offsets, ["file", "first"]).selectExpr(
        "file", "file_tokens", docs_expr
    )
    return docs.selectExpr(
        "file",
        "doc_no",
        "start",
        "end - start AS n_tokens",
        "end < file_tokens AS terminated",
    )
