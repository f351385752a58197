"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. Results are checkpointed as Parquet in the
shared directory, so losing an executor never recomputes more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm.boilerplate import drop_boilerplate
from shopsignals.llm.bpe import encode, load_ranks
from shopsignals.llm.jaccard import drop_near_duplicates
from shopsignals.llm.joins import unwrap_rows, wrap_rows
from shopsignals.llm.mixing import assign_cyclic_weights, mix_sources, explode_epochs
from shopsignals.llm.quality import keep_quality
from shopsignals.llm.queries import read_table
from shopsignals.sinks.tables import save_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts."""
    return keep_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped.

    Duplicate documents count once, so duplication alone never strips their text.
    """
    wrapped_df = wrap_rows(docs, host=F.col("source"), text=F.col("text"))
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return unwrap_rows(drop_boilerplate(wrapped_df, spare_copies=True), updated_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates.

    Texts with no words are not clustered.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row unchanged zero to three times."""
    wrapped_df = wrap_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    return unwrap_rows(
        explode_epochs(mix_sources(wrapped_df, assign_cyclic_weights(docs))), {}
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its tokens, treating null as empty.

    ``lossless`` indicates whether the tokens decode back to the text.
    """
    return encode(docs, load_ranks(), verify=True).drop("token_offsets")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_result(stage(spark, docs, sf_dir), None, name)
    return docs
