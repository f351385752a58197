"""Test quality rules against reference SQL and labels, and the robust MCD fit against NumPy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignals.llm.quality import evaluate_quality, keep_quality
from shopsignals.llm.queries import document_quality, read_table
from shopsignals.llm.robust import chi_square_quantile, fit_mcd
from tests.builders import make_df
from tests.checking import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    run_sql_definition,
    documents,
    generate_prose,
)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_mcd_fit_is_robust_to_20_percent_outliers(spark, either_join):
    rng = np.random.default_rng(6)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, -0.3], [0, -0.3, 2]])
    rows = []
    for group, centre in {"a": 0, None: 50}.items():
        inliers = rng.multivariate_normal([centre] * 3, covariance, 4000)
        outliers = rng.normal([centre - 6, centre + 6, centre], 0.5, (1000, 3))
        rows += [
            (group, i >= 4000, *point)
            for i, point in enumerate(np.vstack([inliers, outliers]))
        ]
    points_df = make_df(
        spark, "key string, planted boolean, x double, y double, z double", rows
    )
    fit = fit_mcd(points_df, ["key"], dict.fromkeys("xyz", 0.01))
    scored_pdf = fit.with_distance(points_df).toPandas()
    for key, centre, precision, log_det in fit.groups.rows.collect():
        precision = np.reshape(precision, (3, 3))
        fitted_cov = np.linalg.inv(precision)
        assert np.allclose(centre, 0 if key else 50, atol=0.15)
        assert np.allclose(
            fitted_cov / fitted_cov.trace(), covariance / covariance.trace(), atol=0.04
        )
        assert log_det == pytest.approx(np.linalg.slogdet(fitted_cov)[1])
        group_pdf = scored_pdf[scored_pdf.key.notna() == bool(key)]
        deviations = group_pdf[["x", "y", "z"]].to_numpy() - centre
        assert np.allclose(
            group_pdf.distance, ((deviations @ precision) * deviations).sum(axis=1)
        )
    rejected = scored_pdf.distance > chi_square_quantile(0.999, 3)
    assert (
        rejected[scored_pdf.planted].all()
        and rejected[~scored_pdf.planted].mean() < 0.005
    )


def test_evaluates_quality_per_language_and_source(spark):
    # Synthetic tabular text is low quality in a prose source but normal in a tabular source.
    tables = [generate_prose(i, 120).replace(" ", " | ") for i in range(30)]
    clean_rows = [
        (i, generate_prose(i, 40 + 7 * i), "en", "news", 1) for i in range(60)
    ]
    clean_rows += [(100 + i, text, None, None, None) for i, text in enumerate(tables)]
    clean_rows += [
        clean_rows[0],
        (None, generate_prose("null", 90), "en", "news", 1),
        (200, tables[0], "xx", "new", 1),
    ]
    low_quality_texts = [
        tables[0],
        generate_prose(1, 99).upper(),
        "7 " * 9,
        "a b c d e " * 20,
        "",
        None,
    ]
    rows = clean_rows + [
        (doc_id, text, "en", "news", 1)
        for text in low_quality_texts
        for doc_id in (0, None)
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"kept": F.lit(0), "fingerprint": F.lit(0)}
    )
    assert_rows_equal(keep_quality(docs), [(*row, 0, 0) for row in clean_rows])


def test_base_counts_match_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A\n",
        "\n",
        " \t\n",
        "é🙂\xa0# ",
        "<|>\r\n",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    boundary_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [None, boundary_text, boundary_text.replace(" 7", "")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = document_quality(spark, str(tmp_path))
    assert_rows_equal(
        result.drop("kept", "distance"),
        run_sql_definition(tmp_path, "base_quality_counts"),
    )
    assert result.where("kept IS NULL OR kept AND base_failed").isEmpty()
    assert_rows_equal(
        result.where("doc_id IN (151, 152)").select("n_words", "base_failed"),
        [(50, False), (49, True)],
    )


def test_counts_very_long_texts_without_truncation(spark):
    numbers = " ".join(map(str, range(200_000)))
    docs = documents(spark, ["go\n" * 200_000, f"{numbers} 0 1 2 3 4 5"])
    counts_df = evaluate_quality(docs).select(
        "n_words", "n_repeat_words", "n_dup_lines"
    )
    assert_rows_equal(counts_df, [(200_000, 200_000, 199_999), (200_006, 12, 0)])


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert_rows_equal(
        evaluate_quality(documents(spark, texts)).select("kept"),
        [(False,)] * len(texts),
    )


def test_sample_corpus_quality_matches_labels(spark, sample_corpus):
    result = document_quality(spark, sample_corpus)
    assert_rows_equal(
        result.drop("kept", "distance"),
        run_sql_definition(sample_corpus, "base_quality_counts"),
    )
    labelled_df = result.where("NOT base_failed").join(
        read_table(spark, sample_corpus, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.15
