"""Normalization of free-text log fields: keywords, tokens, referrers and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalize_keyword(keyword: Column | str) -> Column:
    """Lowercase and trim a keyword, collapsing Unicode whitespace; null if the result is empty."""
    collapsed = F.regexp_replace(F.lower(keyword), r"\p{IsWhite_Space}+", " ")
    return F.nullif(F.trim(collapsed), F.lit(""))


def normalize_search_tokens(tokens: Column | str) -> Column:
    """Lowercase search tokens and drop empty ones, preserving duplicates."""
    return F.transform(
        F.filter(tokens, lambda token: token != ""), lambda token: F.lower(token)
    )


def referrer_host(referrer: Column | str) -> Column:
    """Extract the host of an http(s) URL, lowercasing ASCII letters; null if there is none."""
    host = F.regexp_extract(referrer, r"(?i)\Ahttps?://([^/?#:]*)", 1)
    return F.translate(F.nullif(host, F.lit("")), _ASCII_UPPER, _ASCII_UPPER.lower())


def plain_count(text: Column) -> Column:
    """Cast ``text`` to an integer if it consists of one to nine ASCII digits; otherwise null."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.cast("int"))
