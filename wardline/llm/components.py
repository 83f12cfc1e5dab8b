"""Distributed connected components using star contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.frames import salted_join, checkpoint_and_cleanup

# Number of edges a task contracts at a time, regardless of partition size.
_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node id. Those root nodes are omitted.

    ``edges`` has two integer columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.

    Each iteration contracts the edges in each partition into stars, then redirects every edge to the smallest
    neighbour of its lower endpoint. Both steps preserve connectivity, and together they shorten every path, so even
    a chain converges in a logarithmic number of iterations. Every iteration is checkpointed.
    """
    pointers = edges.select(
        F.greatest(*edges.columns).cast("long"), F.least(*edges.columns).cast("long")
    )
    # Contract before shuffling, so even a high-degree node has at most one edge to a smaller node per task.
    pointers = _contract_partitions(
        pointers.toDF("node", "component").where("node != component")
    )
    while True:
        stars = checkpoint_and_cleanup(
            _contract_partitions(pointers.repartition("node"))
        )
        endpoints = stars.selectExpr(
            "stack(2, node, component, component, bigint(NULL)) AS (component, lower)"
        )
        degrees = endpoints.groupBy("component").agg(
            F.min("lower").alias("lower"), F.count("*").alias("members")
        )
        # Convergence check: in a star forest, a node with a smaller neighbour has no other edge.
        internal_nodes = checkpoint_and_cleanup(
            degrees.where("lower IS NOT NULL AND members > 1")
        )
        if internal_nodes.isEmpty():
            return stars
        joined = salted_join(stars, internal_nodes, "component", "node", "left")
        pointers = joined.select(
            "node", F.coalesce("lower", "component").alias("component")
        )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = nodes[parent] != nodes
    return nodes[non_root], nodes[parent[non_root]]


def _contract_partitions(edges: DataFrame) -> DataFrame:
    # Sorting keeps each node's edges together and makes the result deterministic across task retries.
    return edges.sortWithinPartitions("node", "component").mapInArrow(
        _contract_batches, "node long, component long"
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered, n_rows = [first_batch], first_batch.num_rows
        while n_rows < _EDGES_PER_BATCH and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_rows += batch.num_rows
        columns = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        yield pa.record_batch(
            list(to_star_edges(*columns)), names=["node", "component"]
        )
