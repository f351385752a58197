"""Tests for line deduplication against a reference implementation, and HTML text extraction."""

import os
import random
from collections import Counter

from shopsignals.llm.boilerplate import drop_boilerplate
from shopsignals.llm.queries import page_main_text, read_table
from shopsignals.llm.web import extract_host, extract_visible_text
from tests.builders import make_df
from tests.checking import assert_rows_equal, get_executed_plan, collect_rows

PAGE_SCHEMA = "page_id bigint, host string, text string"


def reference_drop_boilerplate(pages, ratio, min_pages):
    def strip_line(line):
        return line.strip(" \t\x0b\x0c\r")

    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in set(map(strip_line, (text or "").split("\n")))
    )
    boilerplate = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if line and count >= min_pages and count / pages_per_host[host] > ratio
    }
    for page_id, host, text in pages:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line for line in lines if (host, strip_line(line)) not in boilerplate
        ]
        yield page_id, host, text and "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


def test_drops_lines_by_document_frequency_per_host(spark, either_join):
    rng = random.Random(1)
    lines = [f"line {n}" for n in range(60)] + ["", " ", " line 1\r", "Line 1"]
    weights = [1 / (n % 60 + 1) for n in range(len(lines))]
    pages = [
        (
            i,
            rng.choice(["a", "a", "b", "", None]),
            "\n".join(rng.choices(lines, weights, k=i % 19)),
        )
        for i in range(300)
    ]
    pages += [pages[5], (None, "a", None), (None, None, None), (301, "tiny", "line 1")]
    result_df = drop_boilerplate(
        make_df(spark, PAGE_SCHEMA, pages), ratio=0.1, min_pages=3
    )
    assert_rows_equal(result_df, reference_drop_boilerplate(pages, 0.1, 3))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_keeps_line_at_exact_ratio_threshold(spark):
    texts = ["menu\nhalf\nhalf\nhalf", "half\nmenu", "menu", "own"]
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(i, "a", text) for i, text in enumerate(texts)]
    )
    result_df = drop_boilerplate(pages_df, ratio=0.5, min_pages=2).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result_df, [(0, "half\nhalf\nhalf"), (1, "half"), (2, ""), (3, "own")]
    )


def test_handles_long_pages_and_column_name_collisions(spark):
    boilerplate = "\n".join(f"shared {n}" for n in range(50_000))
    schema = "site string, body string, host int, lines int, hashes int, row int, n_lines string"
    pages_df = make_df(
        spark,
        schema,
        [("a", f"{boilerplate}\nown {i}", 1, 2, 3, 4, "x") for i in range(5)],
    )
    result_df = drop_boilerplate(pages_df, host="site", text="body")
    assert result_df.columns == [*pages_df.columns, "n_dropped"]
    assert_rows_equal(
        result_df, [("a", f"own {i}", 1, 2, 3, 4, 50_001, 50_000) for i in range(5)]
    )


def test_handles_empty_input(spark):
    assert_rows_equal(drop_boilerplate(make_df(spark, PAGE_SCHEMA, [])), [])


def test_extracts_host_and_visible_text(spark):
    # The URLs and HTML are synthetic.
    cases = [
        (
            "HTTPS://user@WWW.Shop.example:80/a?b",
            "<P>a <b>b</b></p>c<br>1 < 2",
            "shop.example",
            "a b\nc\n1 < 2",
        ),
        (
            "//shop.example#top",
            '<script>t="</p>"</script><!-- <p>x -->&amp;lt; &copy;',
            "shop.example",
            "&lt; ©",
        ),
        ("no address", "a<style>never closed", None, "a"),
        (None, None, None, None),
    ]
    pages_df = make_df(spark, "url string, html string", cases)
    assert_rows_equal(
        pages_df.select(extract_host("url"), extract_visible_text("html")),
        [case[2:] for case in cases],
    )


def test_sample_pages_match_reference(spark):
    """Use sf0.1: smaller samples have about four pages per host, too few to detect boilerplate."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pages_df = read_table(spark, data_dir, "pages")
    pages = collect_rows(
        pages_df.select("page_id", extract_host("url"), extract_visible_text("html"))
    )
    expected = list(reference_drop_boilerplate(pages, 0.02, 5))
    assert any(row[-1] for row in expected)
    assert_rows_equal(page_main_text(spark, data_dir), expected)
