"""Near-duplicate embedding detection using lattice LSH and cosine similarity verification.

Exact duplicates are first collapsed into a single *node*. In each hash table, a node is indexed in its
home cell (``is_host``) and probes both that cell and nearby ones. Only keys are shuffled until the cells
with collisions are known; the vectors are then joined back and compared. Pairs are never emitted: a task
counts an edge only at the first collision of its two nodes, and outputs a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.batches import columns_to_numpy
from meterhouse.llm.cell_sieve import prefilter_cell_entries
from meterhouse.llm.components import (
    EDGE_SCHEMA,
    Edges,
    rebatch_edges,
    build_spanning_edges,
    with_component_labels,
)
from meterhouse.llm.lattice import LatticeHash
from meterhouse.llm.steps import materialize, stores_result
from meterhouse.llm.tiles import iter_tiles, assign_tiles, map_tiles
from meterhouse.llm.vectors import is_valid_vector, to_unit_vectors
from meterhouse.operators.joins import salted_join
from meterhouse.sources.scratch import row_count_upper_bound

CellHasher = Callable[[np.ndarray, int], np.ndarray]

_VECTORS_PER_CHUNK = 1024


@stores_result
def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    lattice: LatticeHash = LatticeHash(),
    tile_side: int = 512,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    For each input row of ``vec_id`` and ``embedding``, returns ``vec_id``, ``n_links`` (the number of
    other rows directly linked to it), ``component_id`` (the smallest id in its component) and ``kept``
    (whether that id is its own).

    Two rows are linked if their hashes collide and their cosine similarity, in double precision, is at
    least ``threshold``. With the default lattice, recall exceeds 99% for pairs exactly at the threshold
    and is higher for more similar pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Duplicate rows are linked to each other. Rows with a null id
    are never kept. Other columns are ignored, and empty input produces empty output.
    """
    valid_embedding = F.when(is_valid_vector("embedding"), F.col("embedding"))
    # Two hashes form a 128-bit join key, so rows can be joined to their node without carrying the vector.
    vector_key = F.struct(
        F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")
    ).alias("name")
    rows = vectors.select("vec_id", valid_embedding.alias("vector"))
    nodes = materialize(
        rows.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("label"))
        .select("*", vector_key, F.monotonically_increasing_id().alias("node"))
    )

    cells = partial(lattice.cells, threshold=threshold)
    tiles = assign_tiles(
        _find_cell_collisions(nodes, cells, lattice), ["cell"], "node", tile_side
    ).drop("cell")
    matches = materialize(
        map_tiles(
            tiles.join(nodes.select("node", "copies", "vector"), "node"),
            partial(_verify_candidates, cells, threshold),
            f"{EDGE_SCHEMA}, links long",
        )
    )
    labelled_nodes = with_component_labels(
        nodes.drop("vector"), matches.filter("parent IS NOT NULL")
    )
    node_stats = labelled_nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).selectExpr("name", "leader", "copies - 1 + coalesce(links, 0) AS n_links")
    return (
        salted_join(
            materialize(rows.select("vec_id", vector_key)),
            node_stats,
            ["name"],
            "vec_id",
            "left",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


@stores_result
def _find_cell_collisions(
    nodes: DataFrame, cells: CellHasher, lattice: LatticeHash
) -> DataFrame:
    """Return the indexed and probe entries of cells that contain an indexed node and at least one other node."""
    key_fn = partial(_compute_cell_keys, cells, lattice.tables)
    entries_per_table = row_count_upper_bound(nodes) * (1 + lattice.probes)
    entries = materialize(
        prefilter_cell_entries(
            nodes.select("node", "vector"), key_fn, entries_per_table
        )
    )
    shared_cells = (
        entries.groupBy("cell")
        .agg(F.expr("any(is_home) AND count(*) > 1 AS is_shared"))
        .filter("is_shared")
    )
    return entries.join(materialize(shared_cells), "cell", "left_semi").selectExpr(
        "cell",
        "node",
        "table",
        "explode(IF(is_home, array(true, false), array(false))) AS is_host",
    )


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dimensions = batch["vector"].value_lengths().to_numpy()
    return (
        batch.filter(dimensions == dimension) for dimension in np.unique(dimensions)
    )


def _compute_cell_keys(
    cells: CellHasher, tables: int, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for nodes in _split_by_dimension(batch):
        chunks = np.array_split(
            to_unit_vectors(nodes["vector"]),
            math.ceil(nodes.num_rows / _VECTORS_PER_CHUNK),
        )
        for table_index in range(tables):
            yield table_index, nodes["node"].to_numpy(), np.concatenate(
                [cells(chunk, table_index) for chunk in chunks]
            )


def _verify_candidates(
    cells: CellHasher, threshold: float, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, yielding spanning edges (``node``, ``parent``) and partial ``links`` counts per node."""
    for tiles in _split_by_dimension(batch):
        node_ids, table_indices, copies = columns_to_numpy(
            tiles, "node", "table", "copies"
        )
        nodes, first_rows, row_to_node = np.unique(
            node_ids, return_index=True, return_inverse=True
        )
        unit_vectors = to_unit_vectors(tiles["vector"].take(first_rows))
        copies = copies[first_rows]
        for probe_rows, indexed_rows in rebatch_edges(
            _find_similar_pairs(tiles, unit_vectors, row_to_node, threshold)
        ):
            probe_nodes, indexed_nodes = _deduplicate_pairs(
                cells,
                unit_vectors,
                row_to_node[probe_rows],
                row_to_node[indexed_rows],
                table_indices[indexed_rows],
            )
            for forest in build_spanning_edges(
                [(nodes[probe_nodes], nodes[indexed_nodes])]
            ):
                yield forest.append_column(
                    "links", pa.nulls(forest.num_rows, pa.int64())
                )
            link_counts = np.bincount(
                np.r_[probe_nodes, indexed_nodes],
                copies[np.r_[indexed_nodes, probe_nodes]],
                len(nodes),
            ).astype(np.int64)
            columns = {
                "node": nodes,
                "parent": pa.nulls(len(nodes), pa.int64()),
                "links": link_counts,
            }
            yield pa.record_batch(columns).filter(link_counts > 0)


def _find_similar_pairs(
    tiles: pa.RecordBatch,
    unit_vectors: np.ndarray,
    row_to_node: np.ndarray,
    threshold: float,
) -> Iterator[Edges]:
    for probe_slice, indexed_slice in iter_tiles(tiles):
        probe_rows, indexed_rows = np.nonzero(
            unit_vectors[row_to_node[probe_slice]]
            @ unit_vectors[row_to_node[indexed_slice]].T
            >= threshold
        )
        yield probe_rows + probe_slice.start, indexed_rows + indexed_slice.start


def _deduplicate_pairs(
    cells: CellHasher,
    unit_vectors: np.ndarray,
    probe_nodes: np.ndarray,
    indexed_nodes: np.ndarray,
    table_indices: np.ndarray,
) -> Edges:
    """Keep only the pairs that did not collide in an earlier hash table.

    If both nodes probe each other's home cell in the same table, keep the pair whose indexed node is lower.
    """
    is_first_collision = np.zeros(len(probe_nodes), bool)
    pending = np.flatnonzero(probe_nodes != indexed_nodes)
    current_table = 0
    while len(pending):
        left = probe_nodes[pending]
        right = indexed_nodes[pending]
        is_active = np.zeros(len(unit_vectors), bool)
        is_active[left] = is_active[right] = True
        keys = cells(unit_vectors[is_active], current_table)
        node_to_row = np.cumsum(is_active) - 1
        probe_keys = keys[node_to_row[left]]
        indexed_keys = keys[node_to_row[right]]
        forward_hit = (probe_keys == indexed_keys[:, :1]).any(axis=1)
        reverse_hit = (indexed_keys == probe_keys[:, :1]).any(axis=1)

        in_current_table = table_indices[pending] == current_table
        is_first_collision[
            pending[in_current_table & forward_hit & ((right < left) | ~reverse_hit)]
        ] = True
        pending = pending[~(in_current_table | forward_hit | reverse_hit)]
        current_table = current_table + 1
    return probe_nodes[is_first_collision], indexed_nodes[is_first_collision]
