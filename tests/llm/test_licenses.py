"""Test licence scanning against a brute-force comparison of every passage with every template."""

import random
import re
from itertools import pairwise

import pytest

from shopsignals.llm.license_templates import TEMPLATES
from shopsignals.llm.licenses import scan_licenses
from shopsignals.llm.queries import document_licenses, read_table
from tests.builders import make_df
from tests.checking import assert_rows_equal, get_executed_plan, collect_rows
from tests.llm.corpora import documents, replace_random_words, generate_prose


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATE_BIGRAMS = [(name, bigrams(template)) for name, template in TEMPLATES]


def find_license_bodies(text):
    def tokenize(passage):
        return re.findall(r"[^\W_]+", passage.lower().replace("licenc", "licens"))

    normalized = " ".join(tokenize(text))
    for body in (tokenize(template) for _, template in TEMPLATES if "\n\n" in template):
        yield from re.findall(
            f"{' '.join(body[:5])}.{{{len(body)},}}?{' '.join(body[-5:])}", normalized
        )


def brute_force_scan(text, threshold):
    delimiters = (r"\n[^\w\n]*\n", "\n", r"\n|[.!?]\s+(?=[A-Z])")
    delimiters += (r"\n[^\w\n]*\n|[.!?]\s+(?=[A-Z])",)
    parts = (part for delimiter in delimiters for part in re.split(delimiter, text))
    passage_bigrams = map(bigrams, {text, *parts, *find_license_bodies(text)})
    nearest_templates = (
        min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in TEMPLATE_BIGRAMS
        )
        for passage in passage_bigrams
    )
    matches = sorted(match for match in nearest_templates if -match[0] >= threshold)
    best_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
    return *best_match, sorted({name for _, name in matches})


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(8)
    texts = [
        f"{generate_prose(i, 30)}{rng.choice([' ', chr(10)])}{replace_random_words(template, i, i % 4)}\n{generate_prose(-i, 9)}"
        for i, (_, template) in enumerate(TEMPLATES * 2)
    ]
    result = scan_licenses(documents(spark, texts), threshold=threshold)
    expected = [(i, *brute_force_scan(text, threshold)) for i, text in enumerate(texts)]
    assert 0.2 < sum(row[1] is not None for row in expected) / len(expected) < 1
    assert_rows_equal(result.select("doc_id", "license", "dice", "licenses"), expected)


def test_handles_edge_case_notices_and_rows(spark):
    wrapped = "# " + re.sub(r"(.{40,}?) ", "\\1\n# ", dict(TEMPLATES)["MIT"])
    cases = [
        (f"# A tool\n#\n{wrapped}\n#\nimport this", ["MIT"]),
        (
            "RELEASED  under the MIT Licence!\r\nLicensed under CC BY-SA 4.0",
            ["CC-BY-SA-4.0", "MIT"],
        ),
        (
            "Copyright 2020 Nobody. All rights reserved.",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (
            f"{generate_prose(1, 200_000)}\nLicensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        ("She lost her license under the bed at MIT.", []),
        ("", []),
        (None, []),
    ]
    rows = [(i % len(cases), text, 1, 2) for i, (text, _) in enumerate(cases * 2)]
    result = scan_licenses(
        make_df(spark, "id int, text string, matches int, license int", rows)
    )
    assert_rows_equal(
        result.select("id", "licenses"), [(row[0], cases[row[0]][1]) for row in rows]
    )


def test_detects_line_wrapped_notice_inside_paragraph(spark):
    notice = "This work is licensed under the GNU\nGeneral Public License, version 3."
    result = scan_licenses(
        documents(spark, [f"{generate_prose(1, 20)} {notice} {generate_prose(2, 20)}"])
    )
    assert_rows_equal(result.select("licenses", "dice"), [(["GPL-3.0"], 1.0)])


def test_detects_license_bodies_standalone_and_embedded_in_comments(spark):
    bodies = {name: template for name, template in TEMPLATES if "\n\n" in template}
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"} <= set(bodies)
    rows = list(bodies.items())
    for name, body in bodies.items():
        rows.append(
            (
                name,
                "\n# ".join(
                    [generate_prose(1, 50), *body.split("\n"), generate_prose(2, 9000)]
                ),
            )
        )
    result = scan_licenses(make_df(spark, "name string, text string", rows))
    assert_rows_equal(
        result.select("name", "license", "dice"),
        [(name, name, 1.0) for name, _ in rows],
    )


def test_handles_empty_input_and_rejects_single_word_templates(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [("MIT", "MIT")])


def test_sample_corpus(spark, sample_corpus):
    result = document_licenses(spark, sample_corpus)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = collect_rows(
        read_table(spark, sample_corpus, "documents").select("doc_id", "text")
    )
    expected = [
        (i, [name for name in notices if notices[name] in text]) for i, text in texts
    ]
    assert_rows_equal(result.select("doc_id", "licenses"), expected)
