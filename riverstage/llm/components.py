"""Compute connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riverstage.llm.frames import num_partitions_for
from riverstage.operators.graph import connected_components
from riverstage.scratch import materialize_as_parquet

EDGE_SCHEMA = "origin long, target long"
EDGES_PER_TASK = 1_000_000


def linked_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the materialized ``edges``.

    Each task first contracts its size-bounded partition into star graphs. This shortens chains and
    sparsifies cliques, so merging components across partitions takes fewer join iterations.
    """
    partitioned_edges = edges.repartition(
        num_partitions_for(edges.count(), links_per_task)
    )
    return materialize_as_parquet(
        connected_components(
            partitioned_edges.mapInArrow(_contract_to_stars, EDGE_SCHEMA)
        )
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each node to the smallest node of its component within this partition."""
    edge_arrays = [np.stack([batch["origin"], batch["target"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    yield pa.record_batch({"origin": nodes, "target": nodes[root]})
