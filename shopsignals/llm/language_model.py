"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Tokens
are identified by a 64-bit hash. Only fixed-size tables are collected or broadcast: the
weights and the most frequent words. The counts of all other words stay in a DataFrame.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignals.llm.batches import (
    HashedWords,
    split_batches,
    hash_words,
    lists,
    lengths_to_offsets,
    pack,
    unpack_binary_array,
)
from shopsignals.llm.maxent import LEAVES, WIDTH, Softmax, Tokens, context_hashes
from shopsignals.sinks.tables import write_table
from shopsignals.workspace import materialize

SMOOTHING = 0.1
_END_OF_TEXT = np.uint64(0)
_SLICE_BYTES = 2 << 20
_BLOCK_ROWS = 64


@dataclass(frozen=True)
class LanguageModel:
    """Model state: word counts, token total, vocabulary size, frequent words and weights."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pd.DataFrame
    weights: np.ndarray

    @property
    def total_mass(self) -> float:
        """Sum of the smoothed counts of all known words plus one out-of-vocabulary entry."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        arrays = {
            "frequent_words": [len(self.frequent)],
            "weights": [self.weights.tobytes()],
        }
        write_table(self.counts, f"{path}/counts")
        write_table(
            self.counts.sparkSession.createDataFrame(pa.table(arrays)),
            f"{path}/weights",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        frequent_words, weights = spark.read.parquet(f"{path}/weights").first()
        weights = np.frombuffer(weights, np.float32).reshape(-1, WIDTH)
        return cls.from_counts(
            spark.read.parquet(f"{path}/counts"), frequent_words, weights
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, frequent_words: int, weights: np.ndarray
    ) -> "LanguageModel":
        n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        frequent = _get_most_frequent_words(counts, frequent_words)
        return cls(counts, n_tokens or 0, n_distinct, frequent, weights)


def train_language_model(
    docs: DataFrame,
    rounds: int = 2,
    learning_rate: float = 0.1,
    table_bits: int = 17,
    frequent_words: int = 1 << 19,
) -> LanguageModel:
    """Train for one epoch on ``text``. Null texts are treated as empty and duplicates are kept.

    Texts are hashed into ``rounds`` shards. In each round, every task trains its own copy of the
    weights and the deltas are averaged, weighted by token count (iterative parameter mixing). The
    result therefore depends slightly on partitioning. The weight table has ``2**table_bits`` rows.
    Up to ``frequent_words`` words are assigned to leaves by frequency; rarer words share one leaf.
    """
    if rounds < 1 or 1 << table_bits < _BLOCK_ROWS:
        raise ValueError(
            f"rounds must be positive, and the table needs {_BLOCK_ROWS} rows or more"
        )
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    weights = np.zeros((1 << table_bits, WIDTH), np.float32)
    model = LanguageModel.from_counts(counts, frequent_words, weights)
    for round_idx in range(rounds):
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx)
        model = replace(
            model,
            weights=model.weights
            + _compute_mean_weight_delta(shard, model, learning_rate),
        )
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``), including rows with null or duplicate ids.

    Returns ``doc_id``, ``n_tokens``, the in-vocabulary token count ``n_known``, and the text's
    log10 probability under the smoothed unigram model (``base_score``) and the full model
    (``score``). Null texts are treated as empty.
    """
    broadcast_model = _broadcast_model(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = _LocalModel(*broadcast_model.value)
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **local_model.score(batch["text"])}
            )

    score_fields = StructType.fromDDL(
        "n_tokens long, log_counts double, gain double, rare array<long>"
    )
    texts = docs.select("doc_id", "text")
    scored = texts.mapInArrow(
        score_partition, StructType([texts.schema[0], *score_fields])
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_counts = scored.select("row", F.explode("rare").alias("word")).join(
        model.counts, "word"
    )
    rare_stats = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("count") + SMOOTHING)).alias("log_found"),
    )
    n_unknown = F.col("n_rare") - F.coalesce("n_found", F.lit(0))
    log_counts = F.col("log_counts") + F.coalesce("log_found", F.lit(0.0))
    log_counts += n_unknown * np.log10(SMOOTHING)
    base_score = log_counts - F.col("n_tokens") * np.log10(model.total_mass)
    doc_stats = scored.withColumn("n_rare", F.size("rare")).drop("rare")
    return doc_stats.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pd.DataFrame:
    """Return up to ``limit`` words by descending count, dropping ties that straddle the limit.

    The count histogram is safe to collect: it has fewer than ``sqrt(2 * n_tokens)`` rows.
    """
    histogram = (
        counts.groupBy("count").agg(F.count("*").alias("words")).toArrow().to_pandas()
    )
    histogram = histogram.sort_values("count", ascending=False)
    cutoff = (
        histogram["count"][histogram["words"].cumsum() > limit]
        .to_numpy()
        .max(initial=0)
    )
    frequent = counts.where(F.col("count") > int(cutoff)).toArrow().to_pandas()
    return frequent.sort_values(["count", "word"], ascending=False, ignore_index=True)


def _broadcast_model(model: LanguageModel) -> Broadcast:
    sc = model.counts.sparkSession.sparkContext
    return sc.broadcast((model.frequent, model.total_mass, model.weights))


def _compute_mean_weight_delta(
    texts: DataFrame, model: LanguageModel, learning_rate: float
) -> np.ndarray:
    """Train on each partition and average the deltas by block, so no task receives all of them."""
    broadcast_model = _broadcast_model(model)
    n_blocks = len(model.weights) // _BLOCK_ROWS

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *vocabulary, weights = broadcast_model.value
        local_model = _LocalModel(*vocabulary, weights.copy())
        n_tokens = sum(
            local_model.learn(b["text"], learning_rate)
            for b in split_batches(batches, "text", _SLICE_BYTES)
        )
        deltas = (local_model.softmax.weights - weights).reshape(n_blocks, -1)
        yield _deltas_to_batch(deltas, n_tokens * deltas.any(axis=1))

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _deltas_to_batch(*_average_block_deltas(batches, n_blocks))

    schema = "block long, tokens long, change binary"
    block_means = (
        texts.mapInArrow(train_partition, schema)
        .repartition("block")
        .mapInArrow(average_deltas, schema)
    )
    mean_delta, _ = _average_block_deltas(block_means.toArrow().to_batches(), n_blocks)
    broadcast_model.unpersist()
    return mean_delta.astype(np.float32).reshape(model.weights.shape)


def _deltas_to_batch(deltas: np.ndarray, token_counts: np.ndarray) -> pa.RecordBatch:
    """Serialize the deltas as float16, with one row per block that has a nonzero token count."""
    blocks = np.flatnonzero(token_counts)
    offsets = np.arange(len(blocks) + 1) * deltas.shape[1]
    packed = pack(deltas[blocks].astype(np.float16).ravel(), offsets)
    return pa.record_batch(
        {"block": blocks, "tokens": token_counts[blocks], "change": packed}
    )


def _average_block_deltas(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token-weighted mean delta and the total token count for each block."""
    weighted_sums = np.zeros((n_blocks, _BLOCK_ROWS * WIDTH))
    token_totals = np.zeros(n_blocks, np.int64)
    for batch in batches:
        blocks = batch["block"].to_numpy()
        token_counts = batch["tokens"].to_numpy()
        deltas = (
            unpack_binary_array(batch["change"])[0]
            .view(np.float16)
            .reshape(-1, weighted_sums.shape[1])
        )
        for block, n_tokens, delta in zip(blocks, token_counts, deltas):
            weighted_sums[block] += n_tokens * delta.astype(np.float64)
            token_totals[block] += n_tokens
    return weighted_sums / np.maximum(token_totals, 1)[:, None], token_totals


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 4 * _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes)
        seen_codes = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "word": tokens.hashes[seen_codes].view(np.int64),
                "count": counts[seen_codes],
            }
        )


def _tokenize(texts: pa.Array) -> HashedWords:
    words = hash_words(texts)
    codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.hashes))
    return HashedWords(np.append(words.hashes, _END_OF_TEXT), codes, words.per_text + 1)


class _LocalModel:
    """Task-local model built from the broadcast vocabulary and weights."""

    def __init__(self, frequent: pd.DataFrame, total_mass: float, weights: np.ndarray):
        self._words = pd.Index(frequent["word"].to_numpy().view(np.uint64))
        masses = frequent["count"].to_numpy() + SMOOTHING
        # A lookup miss returns -1, so the last entry of each array represents all other words.
        self._log_counts = np.append(np.log10(masses), 0)
        self._leaves = np.append(_assign_leaves_by_frequency(masses), LEAVES - 1)
        masses = np.append(masses, max(total_mass - masses.sum(), SMOOTHING))
        self.softmax = Softmax(weights, np.bincount(self._leaves, masses) / total_mass)

    def learn(self, texts: pa.Array, learning_rate: float) -> int:
        """Train on the tokens in shuffled order and return the token count."""
        words = _tokenize(texts)
        leaves, contexts = self._tokens(words, self._words.get_indexer(words.hashes))
        order = np.random.default_rng(len(leaves)).permutation(len(leaves))
        self.softmax.learn(
            Tokens(leaves[order], contexts.take(order, axis=1)), learning_rate
        )
        return len(leaves)

    def score(self, texts: pa.Array) -> dict:
        words = _tokenize(texts)
        vocab_indices = self._words.get_indexer(words.hashes)
        offsets = lengths_to_offsets(words.per_text)
        gains = self.softmax.log10_gains(self._tokens(words, vocab_indices))
        is_rare = (vocab_indices < 0)[words.codes]
        rare_hashes = words.hashes[words.codes[is_rare]].view(np.int64)
        return {
            "n_tokens": words.per_text,
            "log_counts": np.add.reduceat(
                self._log_counts[vocab_indices][words.codes], offsets[:-1]
            ),
            "gain": np.add.reduceat(gains, offsets[:-1]),
            "rare": lists(rare_hashes, lengths_to_offsets(is_rare)[offsets]),
        }

    def _tokens(self, words: HashedWords, vocab_indices: np.ndarray) -> Tokens:
        contexts = context_hashes(words.hashes[words.codes], words.per_text)
        return Tokens(self._leaves[vocab_indices][words.codes], contexts)


def _assign_leaves_by_frequency(masses: np.ndarray) -> np.ndarray:
    """Give the top ``LEAVES // 2`` words one leaf each and group the rest into equal-mass bins."""
    n_head = min(len(masses), LEAVES // 2)
    tail_masses = masses[n_head:]
    bins = (np.cumsum(tail_masses) - tail_masses) * (
        (LEAVES - 1 - n_head) / max(tail_masses.sum(), 1)
    )
    return np.append(np.arange(n_head), n_head + bins.astype(np.int64))
