"""Distributed union-find for edge sets that do not fit in one task.

Each task runs union-find on its own edges and emits a local root for every node. A node with several local
roots produces edges between them, and this smaller edge set is the next iteration's input. A hub's edges reduce
to one row per task before the shuffle. Roots are chosen in a new random order each time, so even
a long chain loses a constant fraction of its nodes in every iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmill.graph.links import resolve_merged_labels, hubs
from riskmill.llm.batches import GOLDEN_RATIO_64, mix64
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace

_MAX_IN_MEMORY_EDGES = 1_000_000


def label_components(edges: DataFrame, scratch: ScratchSpace) -> MaterializedTable:
    """Label the connected components of a two-column edge list, returning one (node, label) row per node.

    The edges must be read from storage, so that a retried task sees them in the same order.
    """
    iterations = []
    while True:
        local_roots = _find_roots_per_partition(edges, seed=len(iterations))
        with_leader = local_roots.withColumn(
            "leader", F.min("root").over(Window.partitionBy("node"))
        ).distinct()
        materialized = scratch.save(
            with_leader, open=F.expr("count_if(root != leader)")
        )
        leaders = materialized.rows.filter("root = leader").select("node", "leader")
        iterations.append((leaders, hubs(leaders, "leader", materialized.count)))
        if not materialized.totals["open"]:
            return scratch.save(resolve_merged_labels(iterations))
        edges = materialized.rows.filter("root != leader").select("root", "leader")


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes`` - 1.

    Unions are vectorized, attaching the larger root to the smaller, and followed by full path compression.
    """
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _find_roots_per_partition(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_roots(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]
        )
        hashes = mix64(
            endpoints.view(np.uint64) + np.uint64(seed * GOLDEN_RATIO_64 % 2**64)
        )
        _, first_indices, dense_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes[find_roots(len(nodes), *dense_ids.reshape(2, -1))],
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _MAX_IN_MEMORY_EDGES:
                yield find_local_roots(buffer)
                buffer = []
        if buffer:
            yield find_local_roots(buffer)

    return edges.mapInArrow(process_partition, "node long, root long")
