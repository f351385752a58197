"""Queries that run each corpus operator with default settings on a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm import bpe
from shopsignals.llm.boilerplate import drop_boilerplate
from shopsignals.llm.chat import format_chats, parse_windows
from shopsignals.llm.columns import word_count
from shopsignals.llm.jaccard import jaccard_join
from shopsignals.llm.language_model import score_texts, train_language_model
from shopsignals.llm.licenses import scan_licenses
from shopsignals.llm.mixing import assign_cyclic_weights, mix_sources
from shopsignals.llm.neighbours import find_nearest_neighbours
from shopsignals.llm.quality import evaluate_quality
from shopsignals.llm.web import extract_host, extract_visible_text
from shopsignals.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and drop boilerplate lines repeated across its host."""
    pages = read_table(spark, data_dir, "pages")
    host = extract_host("url").alias("host")
    text = extract_visible_text("html").alias("text")
    return drop_boilerplate(pages.select("page_id", host, text))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in a corpus-sized mix, cycling source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", word_count("text").alias("size"), "source")
    )
    mixed = mix_sources(doc_sizes, assign_cyclic_weights(doc_sizes), size=F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded bytes."""
    ranks = bpe.load_ranks(ranks_path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, ranks, packed=True).drop("token_offsets")
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares, with the matching passages."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "licenses", "matches")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    held_out = (checksum % 10).eqNullSafe(0)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as text windows, with the spans that contribute to training loss."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and loss text.

    SHA-256 cannot be combined from partial hashes, so unlike formatting, this check collects each
    conversation into a single row.
    """

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    windows = parse_windows(format_chats(turns))
    lines = F.array_join(F.transform("turns", format_turn), "").alias("lines")
    chats = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("position", lines, "loss_text"))).alias(
            "windows"
        ),
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss_text = F.array_join("windows.loss_text", "")
    return chats.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
    )
