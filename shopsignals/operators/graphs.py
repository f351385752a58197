"""Iterative graph algorithms on an edge list with ``source`` and ``target`` columns.

Every step uses a join and partial aggregation, so the neighbours of a high-degree node are never
collected into a list. Lineage is truncated by checkpointing to the shared directory.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.cooccurrence import symmetrize_pairs
from shopsignals.operators.joins import (
    null_safe_lookup_join,
    union_all,
    with_group_share,
)
from shopsignals.sinks.tables import save_result
from shopsignals.workspace import materialize

EDGE_COLUMNS = ("source", "target")
# Steps between checkpoints reuse one shuffle of the edges, but a long query plan is slow to optimise.
_STEPS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank ``(node, score)`` from edges with a ``weight``.

    Scores start uniform and always sum to 1. Dangling nodes distribute their score evenly across
    all nodes. To avoid a global sum at every step, a virtual null node receives a copy of all their
    incoming score and links to every node. ``edges`` is read several times.
    """
    nodes = materialize(_distinct_nodes(edges)).toDF("target")
    teleport_links = nodes.withColumn("share", F.lit(1 / max(nodes.count(), 1)))
    links = union_all(
        [with_group_share(edges, ["source"], "weight").drop("weight"), teleport_links]
    )
    non_dangling_nodes = edges.select(F.col("source").alias("target")).distinct()
    links_to_dangling = null_safe_lookup_join(
        links, non_dangling_nodes, ["target"], "left_anti"
    )
    links_to_virtual = links_to_dangling.groupBy("source").agg(
        F.sum("share").alias("share")
    )
    links = materialize(union_all([links, links_to_virtual]))

    is_virtual = F.col("source").isNull()
    contribution = F.col("share") * (
        F.col("score") * damping + is_virtual.cast("int") * (1 - damping)
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        new_scores = (
            null_safe_lookup_join(links, scores, ["source"])
            .groupBy("target")
            .agg(F.sum(contribution))
        )
        return new_scores.toDF(*scores.columns)

    initial_scores = (
        links.filter(is_virtual).select("target", "share").toDF("source", "score")
    )
    return (
        _iterate(update_scores, initial_scores, iterations)
        .filter(~is_virtual)
        .toDF("node", "score")
    )


def propagate_labels(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run synchronous label propagation and return ``(node, label)``.

    Each undirected edge must appear once. A node's initial label is its own ID. Neighbours vote
    for their label with the edge's ``weight``, and the node votes for its own with weight 1.
    Ties go to the smallest label.
    """
    self_loops = _distinct_nodes(edges).select("node", "node").toDF(*EDGE_COLUMNS)
    self_votes = self_loops.withColumn("weight", F.lit(1))
    links = materialize(
        union_all(
            [symmetrize_pairs(edges, *EDGE_COLUMNS, pair=EDGE_COLUMNS), self_votes]
        )
    )
    top_label = F.min(F.struct(-F.col("votes"), "label"))["label"]

    def update_labels(labels: DataFrame) -> DataFrame:
        votes = null_safe_lookup_join(links, labels, ["source"]).groupBy(
            "target", "label"
        )
        vote_totals = votes.agg(F.sum("weight").alias("votes"))
        return vote_totals.groupBy("target").agg(top_label).toDF(*labels.columns)

    return _iterate(update_labels, self_loops.toDF("source", "label"), iterations).toDF(
        "node", "label"
    )


def _iterate(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = materialize(state)
    return state


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, the connected component ID of ``node_col`` in the undirected ``edges``.

    Each node merges into the neighbour with the smallest hash, using a new seed at every step. The
    graph is expected to shrink by a constant factor per step, regardless of its diameter
    (randomised contraction: Bögeholz, Brand and Todor, 2020). The first step uses the smallest
    node ID instead, so star graphs centred on their smallest node contract in one step.
    """
    merges = []
    edges = _materialize_simple_graph(edges)
    while not edges.isEmpty():
        merges.append(materialize(_choose_merges(edges, seed=len(merges))))
        for endpoint in EDGE_COLUMNS:
            edges = _apply_merges(edges, endpoint, merges[-1])
        edges = _materialize_simple_graph(edges)

    df = df.withColumn("component", F.col(node_col))
    if not merges:
        return df
    # Compose the merges in reverse order (smallest table first) so the input is joined only once.
    component_mapping = reduce(
        lambda acc, mapping: _apply_merges(mapping, "into", acc), reversed(merges)
    )
    return _apply_merges(df, "component", component_mapping)


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        endpoint: F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)
        for endpoint in EDGE_COLUMNS
    }
    sort_keys = [
        F.struct(priorities[endpoint], F.col(endpoint).alias("id"))
        for endpoint in EDGE_COLUMNS
    ]
    candidates = edges.select(
        F.explode(F.array(*EDGE_COLUMNS)).alias("node"),
        F.least(*sort_keys).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min("draw")["id"].alias("into"))


def _apply_merges(df: DataFrame, node_col: str, merges: DataFrame) -> DataFrame:
    joined = df.join(
        merges.select("node", "into").toDF(node_col, "_into"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("_into", node_col)).drop("_into")


def _materialize_simple_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and write the result to a table.

    A checkpoint would retain Spark's size estimate, whose digit count triples with every step until
    query planning takes longer than execution.
    """
    canonical_edges = edges.select(
        F.least(*EDGE_COLUMNS), F.greatest(*EDGE_COLUMNS)
    ).toDF(*EDGE_COLUMNS)
    return save_result(
        canonical_edges.filter(F.col("source") != F.col("target")).distinct(),
        None,
        "edges",
    )


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(*EDGE_COLUMNS)).alias("node")).distinct()
