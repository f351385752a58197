"""Connected components of nodes linked through hubs, labelled by their minimum hub id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.joins import SideTable
from shopsignals.operators.graphs import EDGE_COLUMNS, with_connected_component
from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.workspace import materialize

TASK_EDGES = 1 << 20


def with_min_connected_hub(nodes: DataFrame, output_col: str) -> DataFrame:
    """Replace the ``hubs`` array with ``output_col``, the minimum hub in the row's component.

    Each node is first contracted into its own minimum hub, which resolves nearly all nodes. The
    connected components search then runs only on the remaining hub-to-hub edges.
    """
    nodes = materialize(nodes.withColumn("hub", F.array_min("hubs")))
    hub_edges = nodes.select(
        "hub", F.explode(F.array_remove("hubs", F.col("hub")))
    ).toDF(*EDGE_COLUMNS)
    roots = SideTable.measure(_find_roots(materialize(hub_edges.distinct())), ["hub"])
    with_roots = roots.attach(nodes, spread_by=F.struct(*nodes.columns))
    return with_roots.withColumn(output_col, F.coalesce("root", "hub")).drop(
        "hubs", "hub", "root"
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(hub, root)``, using one task for up to ``TASK_EDGES`` edges, else iterative joins."""
    if edges.count() <= TASK_EDGES:
        return edges.coalesce(1).mapInArrow(_hook_and_jump, "hub long, root long")
    hubs = edges.select(F.explode(F.array(*EDGE_COLUMNS)).alias("hub")).distinct()
    hubs = materialize(with_connected_component(hubs, "hub", edges))
    component_roots = hubs.groupBy("component").agg(F.min("hub").alias("root"))
    return null_safe_lookup_join(hubs, component_roots, ["component"]).drop("component")


def _hook_and_jump(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hook each root to its minimum adjacent root and apply pointer jumping until convergence."""
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    hubs, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(hubs))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"hub": hubs, "root": hubs[roots]})
