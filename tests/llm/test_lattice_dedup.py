import math
from collections import Counter

import numpy as np
import pytest

from meterhouse.llm.cell_sieve import prefilter_cell_entries
from meterhouse.llm.lattice import ROOTS, LatticeHash, nearest_e8_points
from meterhouse.llm.lattice_dedup import embedding_groups
from tests.llm.corpus import (
    vectors_at_cosine,
    embeddings,
    random_unit_vectors,
    transitive_closure,
    collect_tuples,
)


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8_points(points)
    assert (
        len(ROOTS) == 240
        and not (decoded.sum(axis=1) % 2).any()
        and not np.ptp(decoded % 1, axis=1).any()
    )
    assert ((points - decoded) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("dimension", [16, 64, 300])
def test_collision_rate_is_high_at_threshold_and_low_for_random_pairs(dimension):
    lattice = LatticeHash()
    vectors = random_unit_vectors(1000, dimension)

    def compute_collision_rate(other_vectors):
        collided = np.zeros(len(vectors), bool)
        for table in range(lattice.tables):
            left, right = (
                lattice.cells(side, table, 0.95) for side in (vectors, other_vectors)
            )
            collided |= (left == right[:, :1]).any(axis=1) | (right == left[:, :1]).any(
                axis=1
            )
        return collided.mean()

    assert compute_collision_rate(vectors_at_cosine(vectors, 0.95)) > 0.99
    assert compute_collision_rate(random_unit_vectors(1000, dimension, seed=2)) < 0.005


def test_prefilter_keeps_all_candidates_and_drops_singletons(spark):
    cells = np.random.default_rng(0).integers(-6000, 6000, (3000, 3))
    cells[::3, 0], cells[1::3, 1] = 7000, 7001
    stride = 1_000_003

    def generate_cell_keys(batch):
        nodes = batch["node"].to_numpy()
        yield 2, nodes, cells[nodes // stride * 500 + nodes % stride] << 40

    nodes_df = spark.range(len(cells), numPartitions=4).selectExpr(
        f"id DIV 500 * {stride} + id % 500 AS node"
    )
    filtered = collect_tuples(
        prefilter_cell_entries(nodes_df, generate_cell_keys, cells.size, shard_size=500)
    )

    actual = Counter(
        (cell >> 40, node // stride * 500 + node % stride, is_home)
        for cell, node, _, is_home in filtered
    )
    entries = [
        (cell, row, column == 0) for (row, column), cell in np.ndenumerate(cells)
    ]
    cell_sizes = Counter(cells.ravel())
    home_cells = set(cells[:, 0])
    collisions = [entry for entry in entries if cell_sizes[entry[0]] > 1]
    assert (
        Counter(entry for entry in collisions if entry[0] in home_cells)
        <= actual
        <= Counter(collisions)
    )
    assert {table for _, _, table, _ in filtered} == {2}


def test_edges_and_groups_match_brute_force_in_dense_cells(spark):
    base_vectors = random_unit_vectors(80)
    chain = [base_vectors[:1]]
    for step in range(6):
        chain.append(vectors_at_cosine(chain[-1], 0.96, step + 2))
    cluster = vectors_at_cosine(np.repeat(base_vectors[1:2], 60, axis=0), 0.98)
    borderline = [
        vectors_at_cosine(base_vectors[2:12], 0.950001),
        vectors_at_cosine(base_vectors[12:22], 0.949999),
    ]
    vectors = np.concatenate(
        [base_vectors, *chain, cluster, cluster[:9], cluster[:1], *borderline]
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    ids = np.arange(len(vectors))
    root_ids = transitive_closure(adjacency).argmax(axis=1)

    groups_df = embedding_groups(
        embeddings(spark, list(enumerate(vectors * (1 + ids[:, None] % 2)))),
        tile_side=16,
    )

    assert sorted(collect_tuples(groups_df)) == list(
        zip(ids, adjacency.sum(axis=1), root_ids, ids == root_ids)
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [math.inf, 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [3, 4]),
        (21, [3e200, 4e200]),
        (22, [3, 4, 0]),
    ]
    rows += [(30, [1, -1]), (30, [1, -1]), (None, [1, -1]), (None, [-1, 0])]

    actual = Counter(collect_tuples(embedding_groups(embeddings(spark, rows))))

    singletons = [(n, 0, n, True) for n in (*range(9), 22)]
    duplicates = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
    ]
    assert actual == Counter([*singletons, *duplicates, (None, 0, None, False)])


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(embeddings(spark, [])).isEmpty()
