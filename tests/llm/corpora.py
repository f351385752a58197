"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame

from shopsignals.definitions import get_definition_sql
from tests.builders import make_df
from tests.checking import collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_SYLLABLES = "ba de fi go hul ka le mi nor pu ra sen ti vo wul e o".split()


def generate_prose(seed, n_words: int, words_per_line: int = 25) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_random_words(text: str, seed, n_edits: int = 1) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def documents(spark, texts, source=lambda doc_id: "web") -> DataFrame:
    rows = [
        (i, text, "en", source(i), text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def run_sql_definition(data_dir: str, name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return collect_rows(connection.sql(get_definition_sql(name)).to_arrow_table())
