"""License detection using the Dice coefficient over word bigrams, in one pass with no shuffle."""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.columns import bind_once, null_to_empty
from shopsignals.llm.license_templates import TEMPLATES

_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END_PATTERN = r"[.!?]\s+(?=\p{Lu})"
_SPELLINGS = {"licenc": "licens"}
_MATCHES_SCHEMA = "array<struct<license: string, dice: double, passage: string>>"
# Tolerance so that floating-point error does not reject a value exactly on a bound.
_EPSILON = 1e-9
# Number of words from each end of a license body used to locate it in a longer text.
_BOUNDARY_WORDS = 5


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Detect the licenses declared in each text, given (license, text) pairs as ``templates``.

    Candidate passages are the full text and each paragraph, line and sentence. Each is lowercased
    and converted to a set of alphanumeric word bigrams. A passage matches its most similar template
    if their Dice coefficient is at least ``threshold``, with ties broken by license name. Templates
    whose size rules out a match and passages with no anchor word are pruned before comparison.

    Sentences are extracted both within lines and across line breaks in a paragraph. Any span from
    the opening to the closing words of a multi-paragraph template is also a candidate passage.

    Adds or replaces ``matches`` (``license``, ``dice``, ``passage``; best first), the sorted
    distinct ``licenses``, and the best match's ``license`` and ``dice``. Texts with no match,
    including null or empty ones, get empty arrays and nulls. Rows are scanned independently.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_bigrams = [
        (name, set(pairwise(_tokenize_template(template_text))))
        for name, template_text in templates
    ]
    if not template_bigrams or not all(pairs for _, pairs in template_bigrams):
        raise ValueError("give at least one template, each of two words or more")
    anchors = _select_anchor_words([pairs for _, pairs in template_bigrams], threshold)
    template_records = [
        {"license": name, "bigrams": sorted(map(" ".join, pairs))}
        for name, pairs in template_bigrams
    ]
    template_array = F.from_json(
        F.lit(json.dumps(template_records)),
        "array<struct<license: string, bigrams: array<string>>>",
    )

    def has_anchor(passage: Column) -> Column:
        return F.exists(_words(passage), lambda word: word.isin(anchors))

    def find_best_match(passage: Column) -> Column:
        nearest = bind_once(
            bind_once(_words(passage), _bigrams),
            lambda bigrams: _nearest(bigrams, template_array, threshold),
        )
        return nearest.withField("passage", passage)

    def format_match(match: Column) -> Column:
        return F.struct(match["license"], -match["minus_dice"], match["passage"])

    full_text = null_to_empty(text_col)
    delimiters = (
        _PARAGRAPH_END_PATTERN,
        "\n",
        rf"\n|{_SENTENCE_END_PATTERN}",
        f"{_PARAGRAPH_END_PATTERN}|{_SENTENCE_END_PATTERN}",
    )
    span_patterns = sorted(
        {
            _span_pattern(template_text)
            for _, template_text in templates
            if "\n\n" in template_text
        }
    )
    segments = [F.split(full_text, delimiter) for delimiter in delimiters]
    segments += [
        F.regexp_extract_all(full_text, F.lit(pattern), 0) for pattern in span_patterns
    ]
    passages = F.filter(
        F.array_distinct(F.concat(F.array(full_text), *segments)), has_anchor
    )
    sorted_matches = F.transform(
        F.sort_array(F.array_compact(F.transform(passages, find_best_match))),
        format_match,
    )
    matches = F.when(
        has_anchor(full_text), sorted_matches.cast(_MATCHES_SCHEMA)
    ).otherwise(F.array().cast(_MATCHES_SCHEMA))
    best_match = F.get("matches", 0)
    summary_cols = {
        "licenses": F.sort_array(F.array_distinct("matches.license")),
        "license": best_match["license"],
        "dice": best_match["dice"],
    }
    # Exploding a single-element array prevents downstream filters from recomputing the matches.
    return docs.withColumn("matches", F.explode(F.array(matches))).withColumns(
        summary_cols
    )


def _words(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _tokenize_template(text: str) -> list[str]:
    text = text.lower()
    for variant, canonical in _SPELLINGS.items():
        text = text.replace(variant, canonical)
    return re.findall(r"[^\W_]+", text)


def _span_pattern(template_text: str) -> str:
    """Build a regex spanning a template's opening to closing words, ignoring line wrapping."""
    words = _tokenize_template(template_text)
    for variant, canonical in _SPELLINGS.items():
        words = [
            word.replace(canonical, f"(?:{canonical}|{variant})") for word in words
        ]
    opening, closing = map(
        r"[^\p{L}\p{N}]++".join, (words[:_BOUNDARY_WORDS], words[-_BOUNDARY_WORDS:])
    )
    return f"(?isu){opening}.{{{len(words)},{3 * len(template_text)}}}?{closing}"


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    pairs = F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))
    return F.array_distinct(pairs)


def _min_overlap_ratio(threshold: float) -> float:
    """Return the minimum fraction of either set that must overlap to reach a Dice ``threshold``."""
    return threshold / (2 - threshold) - _EPSILON


def _nearest(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Return the best template's ``minus_dice`` and ``license``, or null if below ``threshold``."""

    def passes_size_filter(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template["bigrams"])
        return F.least(*sizes) >= F.greatest(*sizes) * _min_overlap_ratio(threshold)

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
        return F.struct(
            (-dice).alias("minus_dice"), template["license"].alias("license")
        )

    scores = F.transform(F.filter(templates, passes_size_filter), score_template)
    return F.array_min(
        F.filter(scores, lambda match: -match["minus_dice"] >= threshold)
    )


def _select_anchor_words(
    templates: Sequence[set[tuple[str, str]]], threshold: float
) -> list[str]:
    """Select anchor words such that any text matching a template must contain at least one.

    Longer words are chosen first because they tend to be rarer.
    """
    anchors: set[str] = set()
    for bigrams in templates:
        words = sorted(
            {word for pair in bigrams for word in pair}, key=lambda w: (len(w), w)
        )
        while sum(map(anchors.isdisjoint, bigrams)) >= len(
            bigrams
        ) * _min_overlap_ratio(threshold):
            anchors.add(words.pop())
    return sorted(anchors)
