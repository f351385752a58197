"""Test that results are unchanged when executors lose all shuffle outputs and cached blocks."""

import pytest

from shopsignals.llm.boilerplate import drop_boilerplate
from shopsignals.llm.jaccard import jaccard_join
from shopsignals.llm.mixing import assign_cyclic_weights, mix_sources
from shopsignals.llm.quality import keep_quality
from tests.checking import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, replace_random_words, generate_prose

OPERATORS = {
    "quality": keep_quality,
    "boilerplate": lambda docs: drop_boilerplate(docs, host="source"),
    "near duplicates": jaccard_join,
    "mixing": lambda docs: mix_sources(docs, assign_cyclic_weights(docs)),
}


def simulate_executor_data_loss(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("operator", OPERATORS)
def test_recovers_from_executor_data_loss_before_each_checkpoint(
    spark, monkeypatch, operator
):
    texts = [
        f"Home\n{replace_random_words(generate_prose(i % 20, 90), i)}"
        for i in range(60)
    ] + [None, "too short"]
    docs = documents(spark, texts, source=lambda doc_id: f"site {doc_id % 3}")
    expected = collect_rows(OPERATORS[operator](docs))
    checkpoint = type(docs).checkpoint

    def checkpoint_after_data_loss(df):
        simulate_executor_data_loss(spark)
        return checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_after_data_loss)
    result = OPERATORS[operator](docs)
    for _ in range(2):
        simulate_executor_data_loss(spark)
        assert_rows_equal(result, expected)
