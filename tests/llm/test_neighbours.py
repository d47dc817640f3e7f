import math

import numpy as np
import pytest

from meterhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    nearest_centroids,
)
from meterhouse.llm.neighbours import (
    IvfConfig,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tests.llm.corpus import (
    vectors_at_cosine,
    embeddings,
    random_unit_vectors,
    collect_tuples,
)


def vectors_with_near_duplicates(count):
    """Return random unit vectors, a third of which are near-duplicates of a single vector."""
    unit_vectors = random_unit_vectors(count)
    unit_vectors[::3] = vectors_at_cosine(
        np.repeat(unit_vectors[1:2], len(unit_vectors[::3]), axis=0), 0.995
    )
    return unit_vectors


def test_centroid_graph_search_has_high_recall():
    graph = CentroidGraph.over(random_unit_vectors(3000, 24))
    queries = random_unit_vectors(50, 24, seed=2)
    approx, distances = graph.search(queries, 40)
    exact = nearest_centroids(queries, graph.centroids, 40)
    assert (
        np.mean(
            [
                len(set(approx_ids) & set(exact_ids))
                for approx_ids, exact_ids in zip(approx, exact)
            ]
        )
        > 36
    )
    assert np.allclose(
        distances,
        np.sort(np.linalg.norm(graph.centroids[approx] - queries[:, None], axis=2)),
    )


def test_dense_cluster_keeps_posting_lists_balanced_and_probes_fewer_lists():
    unit_vectors = vectors_with_near_duplicates(3000)
    config = IvfConfig(breadth=100)
    graph = CentroidGraph.over(fit_balanced_centroids(unit_vectors, 125))
    vector_ids, list_ids = config.posted(graph, unit_vectors)
    assert (
        1
        <= np.bincount(vector_ids).min()
        < np.bincount(vector_ids).max()
        == config.replicas
    )
    assert np.bincount(list_ids).max() < 3 * np.bincount(list_ids).mean()
    dense_probes, sparse_probes = np.bincount(
        config.probed(graph, unit_vectors[[0, 2]])[0]
    )
    assert dense_probes < 50 < sparse_probes


def test_recall_against_brute_force(spark):
    unit_vectors = vectors_with_near_duplicates(6000)
    vectors = embeddings(spark, list(enumerate(unit_vectors)))
    queries = vectors.filter("vec_id % 50 = 0")
    cosines = unit_vectors[::50] @ unit_vectors.T
    cosines[np.arange(120), np.arange(0, 6000, 50)] = -2

    approx_df = nearest_neighbours(vectors, queries, 5, IvfConfig(tile_side=64))
    exact_df = exact_neighbours(vectors, queries, 5)

    assert collect_tuples(exact_df.orderBy("query_id", "rank"), "vec_id") == list(
        zip(np.argsort(-cosines)[:, :5].ravel())
    )
    assert approx_df.count() == 600 and recall(approx_df, exact_df) >= 0.93
    for query_id, _, neighbour_id, score in collect_tuples(approx_df):
        assert score == pytest.approx(cosines[query_id // 50, neighbour_id], abs=1e-12)


def test_results_are_independent_of_pass_count(spark):
    vectors = embeddings(spark, list(enumerate(vectors_with_near_duplicates(900))))
    queries = vectors.filter("vec_id % 50 = 0")
    single_pass, multi_pass = (
        sorted(
            collect_tuples(nearest_neighbours(vectors, queries, 5, IvfConfig(passes=n)))
        )
        for n in (1, 3)
    )
    assert len(single_pass) == 90 and single_pass == multi_pass


def test_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [(n, [1, 2, 3]) for n in range(10, 200)] + [
        (5, [2, 4, 6]),
        (5, [2, 4, 6]),
        (1, [1, 2, 2.9]),
    ]
    rows += [
        (None, [1, 2, 3]),
        (2, None),
        (3, [0, 0, 0]),
        (4, [1, 2, math.nan]),
        (6, [1, None, 3]),
        (7, [1, 2]),
    ]
    vectors = embeddings(spark, rows)

    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id IS NULL OR vec_id < 11 OR vec_id = 199"), 3
    )

    expected = {1: [5, 10, 11], 5: [10, 11, 12], 10: [5, 11, 12], 199: [5, 10, 11]}
    assert sorted(collect_tuples(result_df, "query_id", "rank", "vec_id")) == [
        (query_id, rank, vec_id)
        for query_id, vec_ids in expected.items()
        for rank, vec_id in enumerate(vec_ids, 1)
    ]


def test_returns_fewer_than_k_rows_with_few_or_no_candidates(spark):
    pair_df = embeddings(spark, [(0, [1, 0]), (1, [-1, 0])])
    empty_df = embeddings(spark, [])
    assert sorted(collect_tuples(nearest_neighbours(pair_df, pair_df, 5))) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]
    assert nearest_neighbours(empty_df, pair_df, 5).isEmpty()
