"""Test the pipeline stages in sequence on a corpus that exercises each of them."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopsignals.sinks.tables import save_result
from tests.builders import make_df
from tests.checking import assert_rows_equal, get_executed_plan, collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    replace_random_words,
    generate_prose,
)

FOOTER = "Sign up for our letter."


def test_each_stage_processes_previous_stage_output(spark):
    def make_row(doc_id, text, source):
        return doc_id, text, None, source, text and len(text)

    big_source = [make_row(i, generate_prose(i, 100), "big") for i in range(60)]
    small_source = [make_row(i, generate_prose(i, 100), None) for i in (100, 101)] + [
        make_row(None, generate_prose(102, 100), None)
    ]
    with_footer = [
        make_row(i, f"{text}\n{FOOTER}", source) for i, text, _, source, _ in big_source
    ]
    duplicates = [
        make_row(200, big_source[0][1], "big"),
        make_row(201, replace_random_words(big_source[1][1], 1), "big"),
        small_source[0],
    ]
    # Synthetic low-quality documents.
    low_quality = [
        make_row(300, None, "big"),
        make_row(301, generate_prose(7, 99).replace(" ", "$$$ "), "big"),
    ]
    low_quality.append(make_row(302, "buy it now " * 100_000, "big"))
    conflicting_cols = {
        name: F.lit(0) for name in ("row", "host", "size", "copies", "epoch", "n_lines")
    }
    docs = make_df(
        spark, DOCUMENT_SCHEMA, with_footer + small_source + duplicates + low_quality
    ).withColumns(conflicting_cols)

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(save_result(stage(spark, results[-1], "unused"), None, name))
    _, filtered_df, cleaned_df, deduplicated_df, mixed_df, tokens_df = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert_rows_equal(
        mixed_df.select(*conflicting_cols).distinct(), [(0,) * len(conflicting_cols)]
    )
    assert_rows_equal(
        filtered_df.drop(*conflicting_cols), with_footer + small_source + duplicates
    )
    assert_rows_equal(
        cleaned_df.drop(*conflicting_cols), big_source + small_source + duplicates
    )
    assert_rows_equal(
        deduplicated_df.drop(*conflicting_cols), big_source + small_source
    )
    assert_rows_equal(
        mixed_df.where("source IS NULL").drop(*conflicting_cols), small_source * 3
    )
    sampled = set(
        collect_rows(mixed_df.where("source = 'big'").drop(*conflicting_cols))
    )
    assert len(sampled) == 54 and sampled < set(big_source)
    assert_rows_equal(
        tokens_df.where("lossless AND n_tokens > 100").select("doc_id"),
        collect_rows(mixed_df.select("doc_id")),
    )


def test_keeps_one_intact_document_per_large_duplicate_cluster(spark):
    """The near duplicates have uneven lines, so unedited lines hold either most words or few."""
    exact = generate_prose("exact", 100)
    near = generate_prose("near", 100, words_per_line=70)
    unique_texts = [generate_prose(i, 100) for i in range(30)]
    texts = (
        [exact] * 30
        + [near]
        + [replace_random_words(near, i) for i in range(29)]
        + unique_texts
    )
    docs = documents(spark, [f"{text}\n{FOOTER}" for text in texts])
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = save_result(stage(spark, docs, "unused"), None, name)
    assert_rows_equal(
        docs.select("doc_id", "text"),
        [(0, exact), (30, near), *enumerate(unique_texts, 60)],
    )


def test_boilerplate_removal_preserves_widely_quoted_document(spark):
    quoted = generate_prose("quoted", 50)
    unique_texts = [generate_prose(i, 100) for i in range(10)]
    docs = documents(spark, [quoted, *(f"{text}\n{quoted}" for text in unique_texts)])
    cleaned_df = corpus_pipeline.remove_boilerplate(spark, docs, "unused")
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), enumerate([quoted, *unique_texts])
    )


def test_line_deduplication_runs_no_python_on_executors(spark, monkeypatch):
    texts = [replace_random_words(generate_prose("near", 100), i) for i in range(8)] + [
        generate_prose(i, 100) for i in range(8)
    ]
    docs = documents(spark, [f"{text}\n{FOOTER}" for text in texts])
    plans = []
    checkpoint = type(docs).checkpoint
    write = type(docs).write.fget

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        type(docs), "checkpoint", lambda df: checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        type(docs), "write", property(lambda df: write(record_plan(df)))
    )
    cleaned_df = record_plan(corpus_pipeline.remove_boilerplate(spark, docs, "unused"))
    assert_rows_equal(cleaned_df.select("doc_id", "text"), enumerate(texts))
    assert not [plan for plan in plans if re.search("Python|Arrow|Pandas", plan)]


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])


@pytest.mark.parametrize(
    "stage, rows_left", list(zip(dict(corpus_pipeline.STAGES), [0, 2, 2, 0, 2]))
)
def test_stages_handle_null_rows_and_empty_texts(spark, stage, rows_left):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(None,) * 5, (1, "", "", "", 0)])
    assert (
        len(collect_rows(dict(corpus_pipeline.STAGES)[stage](spark, docs, "unused")))
        == rows_left
    )
