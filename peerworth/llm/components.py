"""Connected components of a similarity graph, with edges contracted within each partition before any join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from peerworth.llm.blocks import Batches
from peerworth.operators.graphs import connected_components

EDGES_PER_TASK = 1_000_000


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into a union-find forest where each node points directly to its tree's smallest node."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_to_stars(batches: Batches) -> Batches:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_edges(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"a": nodes, "b": nodes[roots]})


def find_components(
    materialized_edges: DataFrame, key: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of a materialized edge list with columns ``a`` and ``b``.

    Returns each node as ``key`` with its ``component_id``, the smallest node in its component. These root
    nodes get no row of their own. Each task first contracts its partition of the edges into star graphs,
    which saves most iterations of the distributed algorithm.
    """
    n_partitions = materialized_edges.count() // edges_per_task + 1
    partitioned_edges = materialized_edges.select("a", "b").repartition(n_partitions)
    components = connected_components(
        partitioned_edges.mapInArrow(_contract_to_stars, "a long, b long")
    )
    return components.select(col("node").alias(key), col("root").alias("component_id"))
