"""Approximate nearest neighbours by inner product: multiprobe hash tables and exact reranking."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from shopsignals.llm.batches import split_batches, lists, concat_ranges, run_start_mask
from shopsignals.llm.cross_polytope import CrossPolytopeHash
from shopsignals.llm.joins import SideTable
from shopsignals.operators.joins import union_all
from shopsignals.workspace import materialize

BLOCK_ROWS = 1024
_SLICE_VALUES = 1 << 17
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    bucket_rows: int = 512,
    tuning_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Every vector is indexed by its direction in
    ``tables`` cross-polytope LSH tables with about ``bucket_rows`` rows per bucket. The probe count
    is the smallest that achieves ``recall`` against brute force on a seeded sample of at most
    ``tuning_queries``. Queries with fewer than ``k`` matches are retried with more probes, up to
    all buckets.

    A query never matches its own id, and ties go to the smaller id. Rows with a null id, and
    vectors that are null, zero, or contain a null or non-finite value, are ignored. Duplicate rows
    count once, and shorter vectors are zero-padded.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    vectors = _filter_valid_vectors(vectors)
    pending = _filter_valid_vectors(queries)
    num_vectors, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    query_dimensions = pending.agg(F.max(F.size("vector"))).first()[0]
    if not num_vectors or not query_dimensions:
        return _rank_matches(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)
    dimensions = max(dimensions, query_dimensions)
    hasher = CrossPolytopeHash(dimensions, tables, num_vectors // bucket_rows, seed)
    sample = (
        pending.orderBy(F.xxhash64("id", F.lit(seed))).limit(tuning_queries).toArrow()
    )
    probes = _tune_probe_count(vectors, sample, hasher, k, recall)
    index = materialize(_with_cells(vectors, hasher, 1))

    results = []
    while True:
        query_cells = materialize(_with_cells(pending, hasher, probes))
        matches = materialize(
            _rank_matches(_rerank_cells(index, query_cells, k, hasher.width), k)
        )
        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        pending = query_cells.join(completed_ids.toDF("id"), "id", "left_anti").drop(
            "cells"
        )
        if probes >= hasher.buckets or not pending.count():
            return union_all([*results, matches])
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        probes = min(4 * probes, hasher.buckets)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    vectors = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return vectors.filter(F.col("id").isNotNull() & is_finite & is_nonzero)


def _with_cells(df: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, "vector", max(8 * _SLICE_VALUES // (probes + 7), 1)
        ):
            cells = hasher.cells(_to_matrix(batch["vector"], hasher.width), probes)
            offsets = np.arange(len(cells) + 1) * cells[0].size
            yield batch.append_column("cells", lists(cells.ravel(), offsets))

    return df.mapInArrow(
        add_cells, StructType([*df.schema]).add("cells", ArrayType(LongType()))
    )


def _tune_probe_count(
    vectors: DataFrame,
    sample: pa.Table,
    hasher: CrossPolytopeHash,
    k: int,
    recall: float,
) -> int:
    """Return the smallest probe count that achieves ``recall`` on the sample's exact neighbours."""
    queries = sample.combine_chunks().to_batches()[0]

    def find_exact_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "vector", _SLICE_VALUES):
            yield _top_k_matches(queries, batch, k, hasher.width)

    # Safe to broadcast: at most k rows per query in the bounded sample.
    ground_truth = F.broadcast(
        _rank_matches(vectors.mapInArrow(find_exact_matches, _MATCH_SCHEMA), k)
    )
    ground_truth = vectors.join(ground_truth, F.col("id") == F.col("vec_id")).select(
        "query_id", "id", "vector"
    )
    ground_truth = ground_truth.dropDuplicates(["query_id", "id"]).toArrow()
    if not len(ground_truth):
        return hasher.buckets
    neighbour_cells = hasher.cells(
        _to_matrix(ground_truth["vector"].combine_chunks(), hasher.width)
    )
    query_ids = ground_truth["query_id"].to_numpy()

    probes = 16
    while True:
        probe_counts = []
        for query_id, query in zip(
            queries["id"].to_numpy(), _to_matrix(queries["vector"], hasher.width)
        ):
            hits = (
                hasher.cells(query[None], probes)
                == neighbour_cells[query_ids == query_id]
            ).any(axis=1)
            probe_counts.append(
                np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, probes + 1)
            )
        required_probes = np.quantile(
            np.concatenate(probe_counts), recall, method="higher"
        )
        if required_probes <= probes:
            return int(required_probes)
        probes *= 4


def _rerank_cells(
    index: DataFrame, query_cells: DataFrame, k: int, width: int
) -> DataFrame:
    """Return the top ``k`` matches from each cell that a query probes.

    Skewed cells are split into a grid of blocks, each with about ``BLOCK_ROWS`` rows per side.
    """
    sides = {"row": index, "query": query_cells}
    entries = union_all(
        [df.withColumn("side", F.lit(side)) for side, df in sides.items()]
    )
    entries = entries.select("id", "vector", "side", F.explode("cells").alias("cell"))
    counts = (F.count_if(F.col("side") == side) for side in sides)
    grid_sizes = entries.groupBy("cell").agg(
        *(F.ceil(count / BLOCK_ROWS) for count in counts)
    )
    grid_sizes = grid_sizes.toDF("cell", "row_blocks", "query_blocks")
    skewed_cells = grid_sizes.filter("greatest(row_blocks, query_blocks) > 1")
    entries = SideTable.measure(skewed_cells, ["cell"]).attach(entries, spread_by="id")

    def assign_blocks(side: str) -> Column:
        num_blocks = F.greatest(f"{side}_blocks", F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("id"), num_blocks))
        return F.when(F.col("side") == side, salt).otherwise(
            F.sequence(F.lit(0), num_blocks - 1)
        )

    for side in sides:
        entries = entries.withColumn(f"{side}_block", F.explode(assign_blocks(side)))

    def rerank(block: pa.Table) -> pa.Table:
        rows = block.combine_chunks().to_batches()[0]
        queries, vectors = (
            rows.filter(pc.equal(rows["side"], side)) for side in ("query", "row")
        )
        return pa.table(_top_k_matches(queries, vectors, k, width))

    return entries.groupBy("cell", "row_block", "query_block").applyInArrow(
        rerank, _MATCH_SCHEMA
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank and deduplicate matches, keeping the top ``k`` per query.

    A match found in several tables has an identical score in each, so it takes a single rank.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(rank_window).alias("rank")
    return (
        matches.select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _top_k_matches(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, k: int, width: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches in ``vectors``.

    Floating-point rounding in a matrix product depends on the block, so the product only selects
    candidates. Their scores are then summed in dimension order to keep them deterministic.
    """
    ids, unique_idx = np.unique(vectors["id"].to_numpy(), return_index=True)
    query_ids = queries["id"].to_numpy()
    left = _to_matrix(queries["vector"], width)
    right = _to_matrix(vectors["vector"], width)[unique_idx]
    is_candidate = query_ids[:, None] != ids
    if len(ids) > k:
        products = np.where(is_candidate, left @ right.T, -np.inf)
        tolerance = 1e-12 * np.abs(left).sum(axis=1) * np.abs(right).max()
        is_candidate &= (
            products >= (np.partition(products, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    query_idx, vector_idx = np.nonzero(is_candidate)
    scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(left.T.copy(), right.T.copy()):
        scores += query_values[query_idx] * vector_values[vector_idx]
    ranks = np.arange(len(query_idx))
    ranks -= np.maximum.accumulate(np.where(run_start_mask(query_idx), ranks, 0))
    top_k = np.lexsort((-scores, query_idx))[ranks < k]
    columns = [query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    flat_idx = concat_ranges(
        np.arange(len(vectors)) * width, vectors.value_lengths().to_numpy()
    )
    matrix.ravel()[flat_idx] = vectors.flatten().to_numpy()
    return matrix
