"""Connected components for graphs that can mostly be contracted within individual partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import find_roots
from starmart.llm.tasks import prepare_workers
from starmart.operators.graphs import connected_components
from starmart.scratch import write_through


def components(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Return ``(node, component)``, labelling each component by its minimum node, whose own row is omitted.

    Each task first contracts its partition of the edges into star graphs. Only components that
    span partitions need the iterative joins of the general algorithm.
    """
    prepare_workers(edges.sparkSession)
    edges = write_through(edges.select("node", "peer"))
    num_tasks = math.ceil(edges.count() / edges_per_task)
    partitioned = (
        edges.repartitionByRange(num_tasks, "peer", "node")
        if num_tasks > 1
        else edges.coalesce(1)
    )
    stars = partitioned.mapInArrow(_contract_partition, "node long, peer long")
    return (
        connected_components(stars)
        if num_tasks > 1
        else write_through(stars).toDF("node", "component")
    )


def contract_to_stars(nodes: np.ndarray, peers: np.ndarray) -> pa.Table:
    """Contract each connected component into a star whose edges point to its minimum node."""
    ids, endpoints = np.unique(np.concatenate([nodes, peers]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(ids))
    while not np.array_equal(src, dst):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        parent = find_roots(parent)
        src, dst = parent[src], parent[dst]
    is_child = ids[parent] != ids
    return pa.table({"node": ids[is_child], "peer": ids[parent[is_child]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        yield from contract_to_stars(
            edges["node"].to_numpy(), edges["peer"].to_numpy()
        ).to_batches()
