"""End-to-end tests for the corpus CLI."""

import numpy as np

from shopsignals.llm.__main__ import main
from tests.builders import make_df
from tests.checking import assert_rows_equal


def test_job_reads_input_table_and_writes_output(spark, tmp_path):
    # A synthetic conversation.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    schema = "conv_id bigint, turn bigint, role string, text string"
    make_df(spark, schema, turns).write.parquet(f"{tmp_path}/conversations.parquet")
    main(f"training_chats --data {tmp_path} --save {tmp_path}/out".split())
    expected_text = "### user:\nHi</turn>\n### assistant:\nHello</turn>\n"
    output_df = spark.read.parquet(f"{tmp_path}/out").select("text", "loss_spans")
    assert_rows_equal(output_df, [(expected_text, [{"start": 35, "end": 40}])])


def test_document_lengths_uses_separator_and_dtype_options(spark, tmp_path):
    (tmp_path / "in").mkdir()
    np.array([5, 6, 70_000, 70_000, 7], "<u4").tofile(tmp_path / "in" / "tokens.bin")
    options = (
        f"--data {tmp_path}/in --save {tmp_path}/out --separator 70000 --dtype <u4"
    )
    main(["document_lengths", *options.split()])
    output_df = spark.read.parquet(f"{tmp_path}/out").select(
        "doc_no", "n_tokens", "terminated"
    )
    assert_rows_equal(output_df, [(0, 2, True), (1, 0, True), (2, 1, False)])
