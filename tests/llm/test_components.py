import random

import numpy as np
from pyspark.sql import functions as F

from meterhouse.llm.components import component_roots, label_components
from meterhouse.llm.steps import bounded_sample, materialize
from meterhouse.llm.tiles import assign_tiles
from tests.llm.corpus import transitive_closure, collect_tuples


def test_local_components_match_transitive_closure():
    left, right = np.random.default_rng(0).integers(200, size=(2, 150))
    adjacency = np.zeros((200, 200), bool)
    adjacency[left, right] = adjacency[right, left] = True
    assert np.array_equal(
        label_components(left, right, 200), transitive_closure(adjacency).argmax(axis=1)
    )


def test_chain_and_star_components_merge_across_partitions(spark):
    chain = random.Random(0).sample(range(-50, 250), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (7000, 7000),
    ]
    roots = dict(
        collect_tuples(
            component_roots(
                spark.createDataFrame(edges, "node long, parent long").repartition(8)
            )
        )
    )
    assert roots == dict.fromkeys(range(-49, 250), -50) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    df = materialize(
        spark.range(300).selectExpr(
            "id", "IF(id < 290, 0, 1) AS bucket", "id % 3 = 0 AS is_host"
        )
    )
    tiles_df = assign_tiles(df, ["bucket"], "id", 20)
    probe_df = tiles_df.filter("NOT is_host").selectExpr("tile", "id AS guest")
    pairs = collect_tuples(
        tiles_df.filter("is_host").join(probe_df, "tile"), "id", "guest"
    )
    assert len(pairs) == len(set(pairs)) == 97 * 193 + 3 * 7
    assert tiles_df.groupBy("tile").count().agg(F.max("count")).first()[0] < 70


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        collect_tuples(bounded_sample(spark.range(0, 5000, 1, partitions), "id", 40))
        for partitions in (1, 7)
    )
    assert first == second and len(first) == 40
