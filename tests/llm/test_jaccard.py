"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopsignals.llm.jaccard import drop_near_duplicates, jaccard_join
from shopsignals.llm.queries import near_duplicate_groups
from shopsignals.llm.shingles import count_shared_shingles
from shopsignals.workspace import materialize
from tests.builders import make_df
from tests.checking import assert_rows_equal, collect_rows, task_metrics
from tests.llm.corpora import (
    run_sql_definition,
    documents,
    replace_random_words,
    split_lowercase_words,
    generate_prose,
)


def get_shingles(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_join(texts, threshold=0.75, width=5):
    shingle_sets = [get_shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    components = [{i} for i in range(len(shingle_sets))]
    degrees = [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= min_similarity * (len(a) + len(b) - overlap):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if j not in components[i]:
                components[i] |= components[j]
                for member in components[i]:
                    components[member] = components[i]
    return [
        (i, len(shingle_sets[i]), min(components[i]), degrees[i])
        for i in range(len(shingle_sets))
    ]


def make_edge_case_texts():
    words = generate_prose("stream", 900).split()
    shared_prefix = generate_prose("passage", 70)
    return [
        *(" ".join(words[start : start + 60]) for start in range(500, 0, -7)),
        *(" ".join(words[600 : 600 + size]) for size in range(1, 120, 2)),
        *(
            replace_random_words(generate_prose("crowd", 110), i, i % 4)
            for i in range(160)
        ),
        *(f"{shared_prefix}\n{generate_prose(i, i)}" for i in range(40)),
        *(generate_prose(i, 50) for i in range(100, 130)),
        *(
            None,
            None,
            "",
            " \n",
            "a b",
            "A\tb ",
            "b a",
            "É b",
            "é b",
            "a\xa0b",
            "x " * 5,
            "x " * 99,
        ),
    ]


def test_degrees_and_components_match_brute_force(spark, either_join):
    texts = make_edge_case_texts()
    assert_rows_equal(jaccard_join(documents(spark, texts)), brute_force_join(texts))


@pytest.mark.parametrize(
    "settings, task_edges", [((0.75, 5, 128), 10**6), ((0.6, 2, 4), 0)]
)
def test_deep_count_trees_find_all_similar_pairs(
    spark, monkeypatch, settings, task_edges
):
    monkeypatch.setattr("shopsignals.llm.count_tree.PAGE_SETS", 6)
    monkeypatch.setattr("shopsignals.llm.count_tree.FAN_OUT", 3)
    monkeypatch.setattr("shopsignals.llm.components.TASK_EDGES", task_edges)
    texts = make_edge_case_texts()
    result_df = jaccard_join(documents(spark, texts), *settings)
    assert_rows_equal(result_df, brute_force_join(texts, *settings[:2]))


def test_count_tree_split_across_tasks_finds_all_similar_pairs(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("shopsignals.llm.count_tree.PAGE_SETS", 6)
    texts = [
        replace_random_words(generate_prose("crowd", 110), i, 1 + i % 3)
        for i in range(120)
    ]
    assert_rows_equal(jaccard_join(documents(spark, texts)), brute_force_join(texts))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = generate_prose("long", 300_000)
    texts = [" ".join(part) for part in (words, words[:79], words[26:])]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 500),
        long_text[: len(long_text) // 2] + generate_prose("other end", 150_000),
    ]
    result_df = jaccard_join(documents(spark, texts)).select("doc_id", "component_id")
    assert_rows_equal(result_df, enumerate([0, 0, 2, 3, 3, 5]))


def test_counts_shared_shingles_within_and_across_partitions(spark):
    docs_df = documents(
        spark, [f"a b c d e f own{i} g" for i in range(30)] + ["on its own", None]
    )
    expected = [(i, 4, 2) for i in range(30)] + [(30, 1, 0), (31, 0, 0)]
    for n_partitions in (1, 20):
        counts_df = count_shared_shingles(docs_df.repartition(n_partitions), 5)
        assert_rows_equal(counts_df.select("doc_id", "size", "shared"), expected)


@pytest.mark.parametrize("receivers", [2, 3])
def test_multi_stage_shuffle_preserves_counts_and_bounds_map_output(
    spark, monkeypatch, receivers
):
    docs_df = materialize(documents(spark, make_edge_case_texts()).repartition(6))
    expected = collect_rows(count_shared_shingles(docs_df, 5))
    monkeypatch.setattr("shopsignals.llm.shingles.RECEIVERS", receivers)
    counts_df = count_shared_shingles(docs_df, 5)
    actual = []
    tasks = task_metrics(spark, lambda: actual.extend(collect_rows(counts_df)))
    assert_rows_equal(actual, expected)
    map_tasks = [task for task in tasks if not task.shuffleReadMetrics().recordsRead()]
    assert (
        max(task.shuffleWriteMetrics().recordsWritten() for task in map_tasks)
        == receivers
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    expected = [
        (-5, text),
        (8, other_text),
        (9, None),
        (10, None),
        (None, text),
        (None, text),
    ]
    duplicates = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1)),
        (8, other_text),
        (8, "short"),
        (9, None),
    ]
    colliding_columns = {
        name: F.lit(0) for name in ("component_id", "size", "row", "count")
    }
    docs_df = make_df(
        spark, "doc_id int, text string", duplicates + expected
    ).withColumns(colliding_columns)
    assert_rows_equal(
        drop_near_duplicates(docs_df), [(*row, 0, 0, 0, 0) for row in expected]
    )


@pytest.mark.parametrize("texts", [[], [None], ["one", "two"]])
def test_handles_input_without_similar_pairs(spark, texts):
    assert_rows_equal(jaccard_join(documents(spark, texts)), brute_force_join(texts))


def test_sample_corpus_matches_sql_definition(spark, sample_corpus):
    expected = run_sql_definition(sample_corpus, "near_duplicate_groups")
    assert_rows_equal(near_duplicate_groups(spark, sample_corpus), expected)
