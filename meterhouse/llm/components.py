"""Distributed connected components for edge lists that need not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.batches import columns_to_numpy
from meterhouse.llm.steps import materialize, stores_result

Edges = tuple[np.ndarray, np.ndarray]

EDGE_SCHEMA = "node long, parent long"

_EDGES_PER_BATCH = 500_000


def rebatch_edges(links: Iterable[Edges]) -> Iterator[Edges]:
    """Coalesce many small edge batches into a few of bounded size."""
    buffer, num_edges = [], 0
    for edges in links:
        if len(edges[0]):
            buffer.append(edges)
            num_edges += len(edges[0])
        if num_edges >= _EDGES_PER_BATCH:
            yield tuple(np.concatenate(buffer, axis=1))
            buffer, num_edges = [], 0
    if buffer:
        yield tuple(np.concatenate(buffer, axis=1))


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the minimum node ID in its connected component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return root


def build_spanning_edges(links: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to a spanning forest pointing to lower node IDs, so output scales with nodes rather than pairs."""
    for edges in rebatch_edges(links):
        nodes, node_indices = np.unique(np.concatenate(edges), return_inverse=True)
        parents = nodes[label_components(*np.split(node_indices, 2), len(nodes))]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            parents != nodes
        )


@stores_result
def component_roots(links: DataFrame) -> DataFrame:
    """Return each linked non-root ``node`` with its ``root``, the minimum node ID in its component.

    Each iteration contracts edges within partitions, then compresses paths across them, until every edge
    points directly to a root. High-degree nodes only reach partial min aggregations and joins, which Spark splits.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_spanning_edges(
            columns_to_numpy(batch, "node", "parent") for batch in batches
        )

    while True:
        links = materialize(
            links.select("node", "parent").mapInArrow(contract_edges, EDGE_SCHEMA)
        )
        links = materialize(_compress_paths(links))
        if links.filter("moved").isEmpty():
            return links.selectExpr("node", "parent AS root")


def _compress_paths(links: DataFrame) -> DataFrame:
    """Attach a node's other parents to its minimum parent, then replace each parent with its own minimum parent."""
    min_parents = materialize(
        links.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    reparented_edges = links.join(min_parents, "node").selectExpr(
        "IF(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "parent != lowest AS moved",
    )
    return (
        reparented_edges.join(
            min_parents.withColumnRenamed("node", "parent"), "parent", "left"
        )
        .groupBy("node", F.coalesce("lowest", "parent").alias("parent"))
        .agg(F.expr("any(moved OR lowest IS NOT NULL) AS moved"))
    )


def with_component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum label in each node's component, to materialized rows of ``node`` and ``label``."""
    roots = component_roots(links)
    nodes_with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    components = nodes_with_roots.groupBy("root").agg(
        F.min("label").alias("leader"), F.count("*").alias("members")
    )
    multi_node_components = materialize(
        components.filter("members > 1").drop("members")
    )
    return nodes_with_roots.join(multi_node_components, "root", "left").select(
        *nodes.columns, F.coalesce("leader", "label").alias("leader")
    )
