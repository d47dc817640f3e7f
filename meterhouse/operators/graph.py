"""Graph algorithms implemented as iterative joins.

Nodes have an ``id`` and edges a ``src`` and a ``dst``. State is checkpointed to scratch space every
few iterations, which truncates the lineage and limits recomputation after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.columns import named, union_all
from meterhouse.operators.joins import broadcast_if_small, is_broadcastable
from meterhouse.sources.scratch import materialize

_RANK_CHECKPOINT_INTERVAL = 10
_MAX_RANK_CHECKPOINTS = 200
_PATH_CHECKPOINT_INTERVAL = 4
_COMPONENT_CHECKPOINT_INTERVAL = 7


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-5
) -> DataFrame:
    """Compute each node's weighted PageRank ``score``.

    With probability ``damping``, the random walk follows an edge chosen in proportion to its
    ``weight``. Otherwise, or from a dangling node, it teleports to a random node. The relative
    error of each score is at most twice ``tolerance``.

    Teleportation is uniform, so the scores are proportional to the solution of x = 1 + damping * Px.
    If an iteration changes no x by more than e, the relative error of every x is at most e.
    """
    transition_prob = f"{damping}D * weight / sum(weight) OVER (PARTITION BY src)"
    reset_prob = f"IF(count(weight) OVER (PARTITION BY src) > 0, {1 - damping}D, 1D)"
    # A self-loop with a null weight keeps each node in the state and carries its previous value forward.
    transitions = union_all(
        [
            edges.select("src", "dst", "weight"),
            nodes.selectExpr("id AS src", "id AS dst"),
        ]
    )
    transitions = materialize(
        transitions.select(
            "src", "dst", *named(chance=transition_prob, jump_chance=reset_prob)
        )
    )
    ranks = nodes.selectExpr("id AS src", "1D AS visits")
    can_broadcast = is_broadcastable(transitions)
    dst_key, visits, *convergence_cols = named(
        src="dst",
        visits="1 + coalesce(sum(visits * chance), 0)",
        before="max(visits) FILTER (WHERE chance IS NULL)",
        jump_chance="max(jump_chance) FILTER (WHERE chance IS NULL)",
    )
    stats_cols = named(
        change="max(abs(visits - before))",
        visits="sum(visits)",
        scale="1 / avg(visits * jump_chance)",
    )
    if can_broadcast:
        transitions = transitions.hint("broadcast")
    for _ in range(_MAX_RANK_CHECKPOINTS):
        # For a graph within the broadcast limit, a shuffle per iteration would cost more than the iteration itself.
        ranks = ranks.coalesce(1) if can_broadcast else ranks
        for _ in range(_RANK_CHECKPOINT_INTERVAL - 1):
            ranks = ranks.join(transitions, "src").groupBy(dst_key).agg(visits)
        ranks = materialize(
            ranks.join(transitions, "src")
            .groupBy(dst_key)
            .agg(visits, *convergence_cols)
        )
        stats = ranks.select(*stats_cols).first()
        if stats.change is None or stats.change <= tolerance:
            return ranks.selectExpr(
                "src AS id", f"visits / {stats.visits or 1.0}D AS score"
            )
        # At convergence, teleport outflow equals inflow. Rescaling to match removes the slowest-decaying error term.
        ranks = ranks.selectExpr("src", f"visits * {stats.scale}D AS visits")
    raise RuntimeError(
        f"the scores still change by {stats.change}; lower the damping or raise the tolerance"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, and the fewest ``hops`` at that cost, for each reachable pair of distinct nodes.

    Edges must have a positive ``cost``. Each iteration extends only the paths improved by the previous one.
    Paths stay partitioned by ``src``, so iterations need no shuffle as long as the edges can be broadcast.
    """
    edges = materialize(edges.filter("src <> dst").select("src", "dst", "cost"))
    out_edges = edges.selectExpr(
        "src AS via", "true AS improved", "dst", "cost AS added"
    )
    loops = (
        edges.select("dst")
        .distinct()
        .selectExpr("dst AS via", "explode(array(true, false)) AS improved", "dst")
    )
    transitions = broadcast_if_small(materialize(union_all([out_edges, loops])))
    candidate_aggs = named(
        cost="min(cost) FILTER (WHERE added IS NULL)",
        hops="min(hops) FILTER (WHERE added IS NULL)",
        new_cost="min(cost + added)",
        new_hops="max(hops) + 1",
    )
    is_improved = "coalesce(new_cost < cost, cost IS NULL)"
    best_cols = named(
        cost="least(cost, new_cost)",
        hops=f"IF({is_improved}, new_hops, hops)",
        improved=is_improved,
    )

    paths = edges.selectExpr("*", "1 AS hops", "true AS improved")
    while not paths.filter("improved").isEmpty():
        paths = paths.repartition(
            paths.sparkSession.sparkContext.defaultParallelism, "src"
        )
        for _ in range(_PATH_CHECKPOINT_INTERVAL):
            extended = (
                paths.withColumnRenamed("dst", "via")
                .join(transitions, ["via", "improved"])
                .filter("src <> dst")
            )
            paths = (
                extended.groupBy("src", "dst")
                .agg(*candidate_aggs)
                .select("src", "dst", *best_cols)
            )
        paths = materialize(paths)
    return paths.drop("improved")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with its connected component, ``group``. Each ``id`` links to one ``target``, possibly itself.

    Following links always ends in a cycle, and a component consists of all nodes that reach the same
    cycle. Pointer jumping multiplies the distance covered on each pass, so the number of passes is
    logarithmic in the node count. The component's label is the lowest id on its cycle.
    """

    def build_target_lookup(state: DataFrame) -> DataFrame:
        return broadcast_if_small(
            state.selectExpr(
                "id AS target", "target AS next_target", "lowest AS next_lowest"
            )
        )

    state = links.selectExpr("id", "target", "id AS lowest")
    hops, node_count = 1, links.count()
    while hops < node_count:
        target_lookup = build_target_lookup(state)
        for _ in range(_COMPONENT_CHECKPOINT_INTERVAL):
            state = state.join(target_lookup, "target").selectExpr(
                "id", "next_target AS target", "least(lowest, next_lowest) AS lowest"
            )
        state = materialize(state)
        hops *= _COMPONENT_CHECKPOINT_INTERVAL + 1
    return state.join(build_target_lookup(state), "target").selectExpr(
        "id", "next_lowest AS group"
    )
