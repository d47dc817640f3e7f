"""Test row numbering, joins and graph algorithms against brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.functions.columns import literal
from meterhouse.model import PICKUP_ZONE
from meterhouse.operators.graph import connected_components, page_rank, shortest_paths
from meterhouse.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    is_broadcastable,
    join_groups,
)
from meterhouse.operators.numbering import ROWS_PER_TASK_SETTING, number_rows
from meterhouse.sources.scratch import materialize
from meterhouse.star import StarSchema
from tests.support import fact, collect_map, collect_records, settings

FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def make_materialized_df(spark, rows):
    return materialize(spark.createDataFrame(pa.Table.from_pylist(rows)))


def max_partition_share(df):
    sizes = Counter(
        row["task"]
        for row in collect_records(df.selectExpr("*", "spark_partition_id() AS task"))
    )
    return max(sizes.values()) / sizes.total()


def test_rows_are_numbered_within_groups(spark, either_size):
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 2, 2**63 - 1, *rng.sample(range(-1000, 1000), 200)]
    rows = [
        {
            "id": n,
            "team": rng.choice(["hot", "hot", "cold", None]),
            "late": rng.randrange(2),
        }
        for n in ids
    ]
    expected, group_counts = {}, Counter()
    for row in sorted(rows, key=lambda row: (row["late"], row["id"])):
        group_counts[row["team"]] += 1
        expected[row["id"]] = group_counts[row["team"]]
    assert (
        collect_map(
            number_rows(
                make_materialized_df(spark, rows), "place", ["late", "id"], ["team"]
            ),
            "id",
            "place",
        )
        == expected
    )


def test_number_rows_spreads_skewed_group_across_partitions(spark):
    with settings(spark, {**FIXED_PARTITIONS, ROWS_PER_TASK_SETTING: "1000"}):
        numbered_df = number_rows(
            spark.range(20_000).selectExpr("id", "id < 0 AS team"),
            "place",
            ["id"],
            ["team"],
        )
        assert numbered_df.filter("place <> id + 1").isEmpty()
        assert max_partition_share(numbered_df) < 0.25


def test_join_spreads_skewed_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(20_000).selectExpr("id", "IF(id < 10000, NULL, id) AS key")
    with settings(spark, FIXED_PARTITIONS):
        joined_df = join_groups(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "id", nulls_match=True
        )
        assert collect_map(joined_df, "id", "count") == {
            n: 10_000 if n < 10_000 else 1 for n in range(20_000)
        }
        assert max_partition_share(joined_df) < 0.25


def test_large_dimension_lookup_spreads_skewed_key_across_partitions(
    spark, make_warehouse, as_if_huge
):
    origins = {n: 1 if n % 10 else 9 for n in range(2000)}
    star = StarSchema(
        spark,
        make_warehouse(
            fact_trips=[fact(n, origin=origin) for n, origin in origins.items()]
        ).folder,
    )
    with settings(spark, FIXED_PARTITIONS):
        trips_df = star.trips({PICKUP_ZONE: ["location_id"]}, keep_unknown=True)
        assert collect_map(trips_df, "viaje_id", "location_id") == {
            n: 1 if n % 10 else None for n in origins
        }
        assert max_partition_share(trips_df) < 0.25


@pytest.mark.parametrize("files", [0, 1, 40])
def test_broadcast_check_does_not_underestimate_compressible_data(spark, files):
    zeros_df = spark.range(100_000, numPartitions=files or 1).selectExpr("0 AS key")
    zeros_df = materialize(zeros_df) if files else zeros_df
    assert is_broadcastable(zeros_df)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        assert not is_broadcastable(zeros_df)


@pytest.mark.parametrize(
    "value", [None, -3, "", "it's", "back\\slash\\", "${env:HOME}", "a\nb", "%_"]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_page_rank_matches_exact_solution(spark, either_size):
    """Nodes 0 and 1 form a rank sink, 2 has a self-loop, 4 is a dangling node and 5 is isolated."""
    weights = {
        (0, 1): 5,
        (1, 0): 1,
        (1, 1): 2,
        (2, 2): 7,
        (2, 3): 1,
        (2, 0): 2,
        (3, 4): 1000,
        (3, 2): 1,
    }
    adjacency = np.zeros((6, 6))
    for (src, dst), weight in weights.items():
        adjacency[dst, src] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(6) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(6, 0.15 / 6)
    )

    edges = make_materialized_df(
        spark,
        [
            {"src": src, "dst": dst, "weight": weight}
            for (src, dst), weight in weights.items()
        ],
    )
    assert collect_map(
        page_rank(spark.range(6), edges), "id", "score"
    ) == pytest.approx(dict(enumerate(exact)), rel=1e-4)


def test_shortest_paths_match_floyd_warshall(spark, either_size):
    rng = random.Random(2)
    costs = {
        (rng.randrange(12), rng.randrange(12)): rng.randint(1, 4) for _ in range(30)
    }
    costs |= {(n, n + 1): 1 for n in range(11, 20)} | {(12, 14): 2, (12, 20): 50}
    best = {(src, dst): (cost, 1) for (src, dst), cost in costs.items() if src != dst}
    for via in range(21):
        for src in range(21):
            for dst in range(21):
                if src != dst and (src, via) in best and (via, dst) in best:
                    candidate = tuple(map(sum, zip(best[src, via], best[via, dst])))
                    best[src, dst] = min(best.get((src, dst), candidate), candidate)

    edges = make_materialized_df(
        spark,
        [{"src": src, "dst": dst, "cost": cost} for (src, dst), cost in costs.items()],
    )
    assert sorted(map(tuple, shortest_paths(edges).collect())) == sorted(
        (*pair, *path) for pair, path in best.items()
    )


def test_connected_components_handles_long_chains_and_cycles(spark, either_size):
    chain = {n: n + 1 for n in range(80)} | {80: 79}
    cycle = {n: n + 1 for n in range(100, 170)} | {170: 100, 90: 150}
    edges = make_materialized_df(
        spark,
        [
            {"id": n, "target": target}
            for n, target in (chain | cycle | {500: 500}).items()
        ],
    )
    expected = dict.fromkeys(chain, 79) | dict.fromkeys(cycle, 100) | {500: 500}
    assert collect_map(connected_components(edges), "id", "group") == expected
