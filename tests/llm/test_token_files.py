"""Test the separator scan against token files generated with known document lengths."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignals.llm.token_files import document_lengths
from tests.checking import assert_rows_equal

SEPARATOR = 0x0101
# File name -> (document lengths, whether the last document ends with a separator).
FILES = {
    "plain.bin": ([3, 0, 0, 6, 7, 8, 1, 300, 0], True),
    "same/plain.bin": ([3, 0, 0, 6, 7, 8, 1, 300, 0], True),
    "cut é%+ short.bin": ([0, 13, 40], False),
    "no separator.bin": ([21], False),
    "only separators.bin": ([0] * 20, True),
    "empty.bin": ([], True),
}


def write_files(directory, dtype):
    """Write the token files and return the expected scan rows.

    The separator's bytes also span adjacent token IDs, so a byte search would give false matches.
    """
    expected = []
    for name, (lengths, last_terminated) in FILES.items():
        tokens = []
        for doc_no, length in enumerate(lengths):
            terminated = last_terminated or doc_no < len(lengths) - 1
            expected.append((name, doc_no, len(tokens), length, terminated))
            tokens += ([0x0100, 0x0001] * length)[:length] + [SEPARATOR] * terminated
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x01" * (not last_terminated)
        )
    return expected


def scan(spark, directory, **options):
    lengths_df = document_lengths(spark, str(directory), SEPARATOR, **options)
    return lengths_df.withColumn("file", F.substring_index("file", f"{directory}/", -1))


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 3), (">u4", 7), ("<u2", 1 << 22)]
)
def test_handles_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    expected = write_files(tmp_path, dtype)
    assert_rows_equal(
        scan(spark, tmp_path, dtype=dtype, block_tokens=block_tokens), expected
    )


def test_falls_back_to_spark_reader_without_range_read_support(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shopsignals.llm.token_files.RANGED_SCHEMES", {"hdfs": "hdfs"})
    expected = write_files(tmp_path, "<u2")
    assert_rows_equal(scan(spark, tmp_path, block_tokens=7), expected)


def test_handles_empty_directory_and_rejects_out_of_range_separator(spark, tmp_path):
    assert_rows_equal(scan(spark, tmp_path), [])
    with pytest.raises(ValueError, match="must fit"):
        scan(spark, tmp_path, dtype="u1")
