"""Approximate nearest neighbour search by cosine similarity over balanced posting lists (after Chen et al., 2021).

Centroids of equal-sized clusters are fitted on a bounded sample. Each vector is assigned to its
nearest centroid's posting list and, if it lies near a cluster boundary, replicated to other lists. A
query searches an in-memory centroid graph, prunes centroids that are much farther than its nearest, and
is scored exactly against the vectors in the remaining lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.batches import (
    unflatten_lists,
    offsets_to_row_indices,
    find_run_offsets,
)
from meterhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    nearest_centroids,
)
from meterhouse.llm.components import Edges, rebatch_edges
from meterhouse.llm.steps import bounded_sample, map_batches, materialize, stores_result
from meterhouse.llm.tiles import iter_tiles, assign_tiles, map_tiles
from meterhouse.llm.vectors import is_valid_vector, to_unit_vectors

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_VECTORS_PER_CHUNK = 128
_PAIRS_PER_CHUNK = 8192
_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IvfConfig:
    """Configuration for building and searching the inverted file (IVF) index.

    Each posting list is the primary list of about ``list_size`` vectors. At most ``sample_size`` vectors
    are collected to fit at most ``max_lists`` centroids, which bounds the data sent to each task. A vector
    is assigned to up to ``replicas`` lists whose centroids are within ``replica_ratio`` times the distance
    to its nearest centroid.

    A query retrieves ``breadth * sqrt(number of lists)`` lists, and keeps the first ``min_probes`` plus any
    within ``probe_ratio`` times the distance to its nearest centroid. The defaults work even for
    unclustered vectors; clustered data is pruned far more. The lists are searched in ``passes`` sequential
    passes, so executor disks hold only one pass's replicas at a time.
    """

    list_size: int = 24
    max_lists: int = 16_384
    sample_size: int = 65_536
    replicas: int = 6
    replica_ratio: float = 1.25
    breadth: float = 3.0
    min_probes: int = 16
    probe_ratio: float = 1.5
    tile_side: int = 1024
    passes: int = 4

    def posted(self, graph: CentroidGraph, unit_vectors: np.ndarray) -> Edges:
        """Assign vectors to posting lists, returning (vector index, list id) pairs.

        A centroid is skipped if it is closer to an already selected centroid than to the vector, because
        a query that probes one of the two also probes the other.
        """
        list_ids = nearest_centroids(unit_vectors, graph.centroids, 2 * self.replicas)
        distances = graph.distances(unit_vectors, list_ids)
        centroids = graph.centroids[list_ids]
        is_occluded = (
            2 - 2 * centroids @ centroids.transpose(0, 2, 1)
            < distances[:, :, None] ** 2
        )
        is_selected = distances <= self.replica_ratio * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            is_selected[:, rank] &= ~(
                is_occluded[:, rank, :rank] & is_selected[:, :rank]
            ).any(axis=1)
        is_selected &= is_selected.cumsum(axis=1) <= self.replicas
        return np.nonzero(is_selected)[0], list_ids[is_selected]

    def probed(self, graph: CentroidGraph, unit_vectors: np.ndarray) -> Edges:
        """Select the posting lists to probe, returning (query index, list id) pairs."""
        num_probes = max(
            math.ceil(self.breadth * math.sqrt(len(graph.centroids))), self.min_probes
        )
        list_ids, distances = graph.search(unit_vectors, num_probes)
        is_selected = distances <= self.probe_ratio * distances[:, :1]
        is_selected[:, : self.min_probes] = True
        return np.nonzero(is_selected)[0], list_ids[is_selected]


@stores_result
def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, plan: IvfConfig = IvfConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the cosine similarity of the input vectors
    in double precision. Ties go to the smaller id, and a query never matches its own id. Queries with
    fewer than ``k`` candidates return fewer rows.

    A row is excluded if its id is null, if its vector is null, empty or zero or contains a null or
    non-finite element, or if its dimension isn't the most common one in ``vectors``. Rows that share
    an id are deduplicated, keeping the best score. Other columns are ignored, and empty input produces
    empty output.
    """
    candidates = materialize(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k)
    )
    dimension_counts = candidates.groupBy(F.size("embedding").alias("length")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    candidates, queries = (
        df.filter(F.size("embedding") == dimension)
        for df in (candidates, _filter_valid_vectors(queries))
    )
    if not num_vectors:
        return exact_neighbours(candidates, queries, k)

    sample = (
        bounded_sample(candidates, "vec_id", plan.sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    num_lists = min(
        math.ceil(num_vectors / plan.list_size), plan.max_lists, len(sample)
    )
    centroids = fit_balanced_centroids(
        to_unit_vectors(sample).astype(np.float32), num_lists
    )
    graph = CentroidGraph.over(np.unique(centroids, axis=0))
    postings = _assign_posting_lists(candidates, partial(plan.posted, graph))
    return _top_k_in_lists(
        postings,
        _assign_posting_lists(queries, partial(plan.probed, graph)),
        k,
        plan.tile_side,
        plan.passes,
    )


@stores_result
def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, tile_side: int = 2048
) -> DataFrame:
    """Run the exact, tiled brute-force version of ``nearest_neighbours``. All vectors must have the same dimension."""
    postings, probes = (
        _filter_valid_vectors(df).withColumn("lists", F.lit([0]))
        for df in (vectors, queries)
    )
    return _top_k_in_lists(postings, probes, k, tile_side)


def recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that were retrieved, or None if ``exact`` is empty."""
    hits = exact.join(
        approximate.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("avg(coalesce(hit, 0))").first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_vectors = df.filter(
        F.col("vec_id").isNotNull() & is_valid_vector("embedding")
    )
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k + 1`` lowest ids for each distinct vector.

    Duplicates tie on score, so higher ids can never reach the top ``k``; the extra id allows for the
    query's own. Spark applies this limit in each task before the shuffle.
    """
    duplicate_window = Window.partitionBy("embedding").orderBy("vec_id")
    return (
        vectors.withColumn("place", F.dense_rank().over(duplicate_window))
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _assign_posting_lists(
    df: DataFrame, select_lists: Callable[[np.ndarray], Edges]
) -> DataFrame:
    def assign_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, batch.num_rows, _VECTORS_PER_CHUNK):
            chunk = batch[start : start + _VECTORS_PER_CHUNK]
            row_indices, list_ids = select_lists(
                to_unit_vectors(chunk["embedding"]).astype(np.float32)
            )
            offsets = np.searchsorted(row_indices, np.arange(chunk.num_rows + 1))
            yield chunk.append_column(
                "lists", unflatten_lists(list_ids.astype(np.int32), offsets)
            )

    return map_batches(df, assign_batch, f"{df.schema.toDDL()}, lists array<int>")


def _top_k_in_lists(
    postings: DataFrame, probes: DataFrame, k: int, tile_side: int, num_passes: int = 1
) -> DataFrame:
    """Return each query's top ``k`` matches from the posting lists it probes.

    Both inputs have one row per vector with a ``lists`` array, which is exploded only when shuffling to the lists.
    """
    combined = materialize(
        postings.withColumn("is_host", F.lit(True)).unionByName(
            probes.withColumn("is_host", F.lit(False))
        )
    )

    def run_search_pass(pass_index: int) -> DataFrame:
        list_col = F.explode(
            F.filter("lists", lambda list_id: list_id % num_passes == pass_index)
        ).alias("list")
        tiles = assign_tiles(
            combined.select("vec_id", "embedding", "is_host", list_col),
            ["list"],
            "vec_id",
            tile_side,
        )
        return materialize(
            map_tiles(tiles.drop("list"), partial(_top_k_in_tiles, k), _RESULT_SCHEMA)
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionByName, map(run_search_pass, range(num_passes)))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _top_k_in_tiles(k: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches within the batch.

    Candidates are selected by matrix multiplication and then rescored pairwise. The matrix product's
    summation order depends on row position, so its rounding errors would break ties arbitrarily.
    """
    ids = batch["vec_id"].to_numpy()
    unit_vectors = to_unit_vectors(batch["embedding"])
    for query_rows, vector_rows in rebatch_edges(
        _select_candidates(batch, ids, unit_vectors, k)
    ):
        chunks = (
            slice(start, start + _PAIRS_PER_CHUNK)
            for start in range(0, len(query_rows), _PAIRS_PER_CHUNK)
        )
        scores = np.concatenate(
            [
                (
                    unit_vectors[query_rows[chunk]] * unit_vectors[vector_rows[chunk]]
                ).sum(axis=1)
                for chunk in chunks
            ]
        )
        ranked = (
            pa.table(
                {
                    "query_id": ids[query_rows],
                    "vec_id": ids[vector_rows],
                    "score": scores,
                }
            )
            .group_by(["query_id", "vec_id"], use_threads=False)
            .aggregate([("score", "max")])
            .rename_columns({"score_max": "score"})
            .sort_by(
                [
                    ("query_id", "ascending"),
                    ("score", "descending"),
                    ("vec_id", "ascending"),
                ]
            )
        )
        offsets = find_run_offsets(ranked["query_id"].to_numpy())
        yield from ranked.filter(
            np.arange(ranked.num_rows) - offsets[offsets_to_row_indices(offsets)] < k
        ).to_batches()


def _select_candidates(
    batch: pa.RecordBatch, ids: np.ndarray, unit_vectors: np.ndarray, k: int
) -> Iterator[Edges]:
    for query_slice, vector_slice in iter_tiles(batch):
        scores = unit_vectors[query_slice] @ unit_vectors[vector_slice].T
        is_different_id = ids[query_slice, None] != ids[vector_slice]
        # Keep extra candidates, since self-matches and duplicate ids don't count towards the top k.
        cutoff_index = max(len(np.unique(ids[vector_slice])) - k - 1, 0)
        cutoff_scores = np.partition(scores, cutoff_index, axis=1)[
            :, cutoff_index, None
        ]
        query_rows, vector_rows = np.nonzero(
            is_different_id & (scores >= cutoff_scores - _SCORE_TOLERANCE)
        )
        yield query_rows + query_slice.start, vector_rows + vector_slice.start
