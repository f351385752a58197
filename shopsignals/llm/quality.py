"""Quality filtering: two fixed rules, then robust outlier detection per language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.columns import WORD_PATTERN, bind_once, null_to_empty, split_words
from shopsignals.llm.joins import SideTable, unwrap_rows, wrap_rows
from shopsignals.llm.robust import chi_square_quantile, fit_mcd
from shopsignals.workspace import materialize

_WINDOW_WORDS = 5
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_digits": r"[0-9]",
    "n_capitals": r"\p{Lu}",
}
# Each feature's SQL expression and the minimum standard deviation it has in any group's fit.
_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "digits": ("sqrt(n_digits / word_chars)", 0.10),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "dup_lines": ("n_dup_lines / (n_lines + 1)", 0.08),
    "repeats": ("n_repeat_words / n_words", 0.06),
}


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    confidence: float = 0.999,
    support: float = 0.7,
) -> DataFrame:
    """Evaluate the quality of each row of ``docs`` (``doc_id``, ``text`` and ``groups`` columns).

    ``base_failed`` flags a text with under ``min_words`` words or over ``max_repeat_percent`` of
    them in repeated 5-grams. A minimum covariance determinant (MCD) model is fitted to the features
    of each group's remaining texts. A text is ``kept`` if its squared Mahalanobis ``distance``
    from that fit is within the chi-square quantile at ``confidence``.

    Also returns the ``text_statistics`` counts and a ``fingerprint`` that distinguishes rows with
    the same id. A text that is null or has no words fails the base rules and has a null distance.
    Null is a valid group key, duplicate rows each count, and the only text in a group is never an
    outlier.
    """
    key_columns = [F.col("doc_id"), _fingerprint(groups).alias("fingerprint")]
    stats = docs.select(
        *key_columns, F.struct(*groups).alias("group"), text_statistics("text")
    )
    stats = materialize(stats)
    base_failed = F.expr(
        f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    features = {
        name: F.when(~base_failed, F.expr(sql)) for name, (sql, _) in _FEATURES.items()
    }
    points = stats.withColumns({"base_failed": base_failed, **features})
    min_stddevs = {name: stddev for name, (_, stddev) in _FEATURES.items()}
    valid_points = points.filter(~base_failed).select("doc_id", "group", *features)
    scored = fit_mcd(valid_points, ["group"], min_stddevs, support).with_distance(
        points
    )
    is_inlier = F.col("distance") <= chi_square_quantile(confidence, len(features))
    is_kept = (~F.col("base_failed") & is_inlier).alias("kept")
    return scored.select(
        *stats.drop("group").columns, "base_failed", "distance", is_kept
    )


def keep_quality(
    docs: DataFrame, groups: Sequence[str] = ("lang", "source"), **rules
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    join_keys = ["doc_id", "fingerprint"]
    rejected = (
        evaluate_quality(docs, groups, **rules).filter("NOT kept").select(*join_keys)
    )
    rows = wrap_rows(docs, doc_id=F.col("doc_id"), fingerprint=_fingerprint(groups))
    return unwrap_rows(
        SideTable.measure(rejected.distinct(), join_keys).join(rows, "left_anti"), {}
    )


def text_statistics(text: Column | str) -> Column:
    """Return an expression that expands to the count columns used by the quality rules.

    These are ``n_words`` and their total ``word_chars``; ``n_repeat_words`` covered by repeated
    5-grams; ``n_lines`` containing a word and the ``n_dup_lines`` among them that duplicate an
    earlier line; and ``n_symbols``, ``n_digits`` and ``n_capitals``.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_repeat_words": bind_once(_window_hashes(words), _count_words_in_repeats),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _CHARACTER_PATTERNS.items()
            },
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    return F.inline(F.transform(F.array(parts), compute_counts))


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    offsets = range(1, _WINDOW_WORDS)
    return F.transform(
        start_words,
        lambda word, idx: F.xxhash64(word, *(words[idx + i] for i in offsets)),
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate hashes adjacent, so a long text costs O(n log n) rather than O(n^2).
    """

    def count_covered(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["hash"].isin(
                *(F.get(ngrams, idx + step)["hash"] for step in (-1, 1))
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        covered = F.transform(
            starts, lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1))
        )
        return F.size(F.array_distinct(F.flatten(covered)))

    indexed = F.transform(
        hashes, lambda value, idx: F.struct(value.alias("hash"), idx.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_repeats, bind_once(F.sort_array(indexed), count_covered)
    ).otherwise(0)


def _fingerprint(groups: Sequence[str]) -> Column:
    return F.xxhash64("text", *groups, *(F.isnull(name) for name in groups))
