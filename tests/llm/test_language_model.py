"""Language model tests: exact unigram scores, normalised probabilities and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsignals.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from shopsignals.llm.queries import document_likelihoods, read_table
from tests.builders import make_df
from tests.checking import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, split_lowercase_words, generate_prose


def expected_unigram_rows(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def walk(seed, length=60):
    """Generate synthetic text from a Markov chain in which each word has two successors."""
    rng = random.Random(seed)
    state = seed % 40
    words = []
    for _ in range(length):
        state = (7 * state + rng.choice([1, 2])) % 40
        words.append(f"w{state}")
    return " ".join(words)


@pytest.fixture(scope="module")
def walk_model(spark):
    return train_language_model(documents(spark, list(map(walk, range(1500)))))


@pytest.mark.parametrize("frequent_words", [0, 30, 1 << 19])
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    spark, frequent_words
):
    train_texts = [generate_prose(i, 200) for i in range(40)] + [
        None,
        "",
        "É é\xa0e\x0bE",
        "again " * 100_000,
    ]
    rows = [
        *enumerate(train_texts),
        (0, train_texts[0]),
        (None, "never seen"),
        (None, generate_prose(99, 200_000)),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows).withColumns(
        {"row": F.lit(1), "score": F.lit(1)}
    )
    model = train_language_model(
        documents(spark, train_texts), frequent_words=frequent_words, table_bits=12
    )
    assert len(model.frequent) <= frequent_words
    scored_rows = collect_rows(score_texts(docs_df, model))
    assert_rows_equal(
        [row[:4] for row in scored_rows], expected_unigram_rows(train_texts, rows)
    )
    assert all(-math.inf < row[4] < 0 for row in scored_rows)


def test_model_learns_word_order(spark, walk_model):
    unseen_texts = [walk(seed) for seed in range(5000, 5020)]
    shuffled_texts = [
        " ".join(random.Random(1).sample(text.split(), 60)) for text in unseen_texts
    ]
    for row in score_texts(
        documents(spark, unseen_texts + shuffled_texts), walk_model
    ).collect():
        assert (
            row.score > 0.6 * row.base_score
            if row.doc_id < 20
            else row.score < row.base_score
        )


def test_text_probabilities_sum_to_one(spark):
    """With a one-word vocabulary, texts of up to ten words hold nearly all the probability mass."""
    model = train_language_model(
        documents(spark, ["", "a", "a a"] * 200), table_bits=10
    )
    texts = [""]
    for text in texts:
        texts += [f"{text} {word}" for word in "a?" if len(text) < 20]
    total = (
        score_texts(documents(spark, texts), model)
        .agg(F.sum(F.pow(10, "score")))
        .first()[0]
    )
    assert total == pytest.approx(1, abs=1e-3)


def test_save_and_load_preserves_scores(spark, walk_model, tmp_path):
    walk_model.save(str(tmp_path))
    docs_df = documents(spark, [walk(-1), "other words"])
    expected = collect_rows(score_texts(docs_df, walk_model))
    assert_rows_equal(
        score_texts(docs_df, LanguageModel.load(spark, str(tmp_path))), expected
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []), table_bits=6)
    assert_rows_equal(score_texts(documents(spark, []), model), [])
    assert_rows_equal(
        score_texts(documents(spark, ["a b"]), model), [(0, 3, 0, 0.0, 0.0)]
    )


def test_model_beats_unigram_baseline_on_sample_corpus(spark, sample_corpus):
    rows = collect_rows(
        read_table(spark, sample_corpus, "documents").select("doc_id", "text")
    )
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    result_pdf = document_likelihoods(spark, sample_corpus).toPandas()
    unigram_rows = result_pdf[
        ["doc_id", "n_tokens", "n_known", "base_score"]
    ].itertuples(index=False)
    assert_rows_equal(unigram_rows, expected_unigram_rows(train_texts, rows))
    assert (
        result_pdf.train_tokens == result_pdf.n_tokens[~result_pdf.held_out].sum()
    ).all()
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert len(held_out_pdf) == len(rows) - len(train_texts)
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() >= 0.8
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() >= 0.1
