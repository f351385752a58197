"""Test source mixing against a reference water-filling algorithm that uses exact fractions."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shopsignals.llm.mixing import assign_cyclic_weights, mix_sources, explode_epochs
from shopsignals.llm.queries import read_table, source_mix
from tests.builders import make_df
from tests.checking import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, split_words

DOC_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"
WEIGHT_SCHEMA = "source string, weight double"


def exact_targets(sizes, weights, budget):
    targets, remaining = {}, set(sizes)
    while remaining:
        level = Fraction(
            budget - sum(targets.values()), sum(weights[name] for name in remaining)
        )
        capped = {name for name in remaining if level * weights[name] > 3 * sizes[name]}
        targets |= {
            name: min(3 * sizes[name], level * weights[name])
            for name in capped or remaining
        }
        remaining -= targets.keys()
    return targets


def assert_mixed_by_cycle(mixed_df):
    by_source = defaultdict(list)
    for row in mixed_df.collect():
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        by_source[row.source].append(row)
    sorted_sources = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    weights = {name: index % 3 + 1 for index, name in enumerate(sorted_sources)}
    for name, target in exact_targets(sizes, weights, sum(sizes.values())).items():
        rows = by_source[name]
        assert all(row.source_size == sizes[name] for row in rows)
        assert all(row.target == pytest.approx(float(target)) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


def test_redistributes_excess_until_no_source_exceeds_cap(spark, either_join):
    rng = random.Random(2)
    counts = {"a": 3000, "B": 1, "é": 40, "c": 130, "": 500, None: 190}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(i, name, rng.randrange(100)) for i, name in enumerate(sources)]
    docs = make_df(
        spark, DOC_SIZE_SCHEMA, [*rows, (-1, "wordless", 0), (None, "wordless", None)]
    )
    assert_mixed_by_cycle(
        mix_sources(docs, assign_cyclic_weights(docs), size=F.col("words"))
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "'a b' AS text"
    )

    def get_copy_counts(df, seed):
        mixed_df = mix_sources(df, assign_cyclic_weights(df), seed=seed)
        return sorted(collect_rows(mixed_df.select("doc_id", "copies")))

    assert (
        get_copy_counts(docs.repartition(7), 0)
        == get_copy_counts(docs, 0)
        != get_copy_counts(docs, 1)
    )


def test_oversized_budget_caps_every_weighted_source(spark):
    schema = (
        "doc_id bigint, source string, text string, copies string, draw int, weight int"
    )
    rows = [(1, "a", "x y", "old", 7, 8)] * 2 + [
        (2, "unlisted", "x " * 500_000, "old", 7, 8)
    ]
    weights_df = make_df(spark, WEIGHT_SCHEMA, [("a", 0.5), ("absent", 9.0)])
    mixed_df = mix_sources(make_df(spark, schema, rows), weights_df, max_epochs=2)
    expected = [(1, 7, 8, 4, 8.0, 2)] * 2 + [(2, 7, 8, 500_000, 0.0, 0)]
    assert_rows_equal(
        mixed_df.select("doc_id", "draw", "weight", "source_size", "target", "copies"),
        expected,
    )
    assert_rows_equal(
        explode_epochs(mixed_df).select("doc_id", "epoch"), [(1, 1), (1, 2)] * 2
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    docs = documents(spark, texts)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs)).select(
        "size", "target", "taken"
    )
    assert_rows_equal(mixed_df, [(0, 0.0, 0)] * len(texts))


def test_sample_corpus(spark, sample_corpus):
    mixed_df = source_mix(spark, sample_corpus)
    texts = collect_rows(
        read_table(spark, sample_corpus, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "size"),
        [(i, len(split_words(text))) for i, text in texts],
    )
    assert_mixed_by_cycle(mixed_df)
