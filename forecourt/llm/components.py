"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from forecourt.llm.arrays import from_list_array
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import Lookup

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(adjacency_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Each row of ``adjacency_df`` holds a node and an array of its neighbours. Each task reduces its local
    edges to star graphs. Each iteration then applies pointer jumping, which halves long chains, and
    merges stars that share a node. A root's incoming edges never need to be shuffled to a single task.
    """
    while True:
        edges = workspace.store(adjacency_df.mapInArrow(_local_star_edges, EDGE_SCHEMA))
        endpoints = edges.unionByName(
            edges.select(col("root").alias("node")), allowMissingColumns=True
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("root").alias("above"), count("*").alias("n_edges")
        )
        unresolved = Lookup.measure(
            node_stats.filter("above IS NOT NULL AND n_edges > 1").selectExpr(
                "node AS root", "above"
            )
        )
        if not unresolved.n_bytes:
            return edges
        edges_with_parents = unresolved.attach_to(edges, ["root"], "left")
        # A node has at most one edge per batch from the previous pass, which bounds the collected set.
        adjacency_df = edges_with_parents.groupBy("node").agg(
            collect_set(coalesce("above", "root"))
        )


def _local_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours, counts = from_list_array(batch[1])
        nodes, edges = np.unique(
            np.stack([np.repeat(batch[0].to_numpy(), counts), neighbours]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
            edges = roots[edges]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}
        )
