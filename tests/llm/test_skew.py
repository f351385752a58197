"""Test that no task is skewed when a third of all rows share a source, text or conversation."""

import pytest

from shopsignals.llm.boilerplate import drop_boilerplate
from shopsignals.llm.chat import format_chats
from shopsignals.llm.jaccard import jaccard_join
from shopsignals.llm.mixing import assign_cyclic_weights, mix_sources
from shopsignals.llm.quality import evaluate_quality
from tests.checking import max_task_shuffle_rows

NUM_ROWS = 30_000


def as_chats(docs, turn):
    return format_chats(
        docs.selectExpr("source AS conv_id", f"{turn} turn", "lang role", "text")
    )


OPERATORS = {
    "boilerplate": lambda docs: drop_boilerplate(docs, host="source"),
    "mixing": lambda docs: mix_sources(docs, assign_cyclic_weights(docs)),
    "quality": lambda docs: evaluate_quality(docs, min_words=1),
    "exact copies": jaccard_join,
    "one long conversation": lambda docs: as_chats(docs, turn="doc_id"),
    "one repeated turn": lambda docs: as_chats(docs, turn=0),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_hot_key_does_not_cause_shuffle_skew(
    spark, small_partitions, monkeypatch, operator
):
    monkeypatch.setattr("shopsignals.llm.joins.BROADCAST_BYTES", -1)
    docs = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS doc_id",
        "concat('text number ', if(id % 3 = 0, 0, id)) AS text",
        "'en' AS lang",
        "if(id % 3 = 0, 'hot', string(id % 100)) AS source",
    )
    assert (
        max_task_shuffle_rows(spark, lambda: OPERATORS[operator](docs)) < NUM_ROWS / 5
    )
