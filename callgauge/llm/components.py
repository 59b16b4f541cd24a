"""Connected components for graphs too large to fit in a single task or on the driver."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.llm.frames import Materializer, skew_safe_join
from callgauge.llm.tasks import Batches, map_batches

# Number of edges a task contracts at a time, using about 100 MB of memory.
LINKS_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, materialize: Materializer, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Reduce ``edges`` (node, other) until ``other`` is the minimum node in ``node``'s component.

    Returns one row per connected node, excluding each component's root. In each iteration, every
    task first contracts its local edges into stars, like a map-side combiner. All edges are then
    redirected towards smaller nodes (Liu and Tarjan, 2019), which roughly halves path lengths and
    never increases the edge count.
    """
    while True:
        edges = materialize(edges.select("node", "other"))
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        edges = materialize(_contract(edges.coalesce(num_partitions), links_per_task))
        if _is_star_forest(edges):
            return edges
        edges = _shortcut_links(edges)


def with_components(nodes: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, given the result of ``connected_components``."""
    roots = star_edges.select("node", F.col("other").alias("component"))
    labelled = skew_safe_join(nodes, roots, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the minimum node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _contract(edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[i].to_numpy() for i in (0, 1) for batch in batches]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[label_local_components(*node_indices.reshape(2, -1), len(nodes))]
        return pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield contract_to_stars(buffer)

    return map_batches(edges, contract_partition, "node bigint, other bigint")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_greater", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_greater").alias("leaf"), F.count("*").alias("n")
    )
    return degrees.filter("leaf = 1 AND n > 1").count() == 0


def _shortcut_links(edges: DataFrame) -> DataFrame:
    """Point each node to its grandparent, and redirect other edges to their endpoints' parents.

    Edges point from the larger node to the smaller, and a node's parent is its smallest neighbour.
    """
    parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
    edges = skew_safe_join(
        skew_safe_join(edges, parents, "node"),
        parents.toDF("other", "above"),
        "other",
        "left",
    )
    src = F.when(F.col("other") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "other")
    new_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    return new_edges.filter("node != other").distinct()
