"""Join-based graph algorithms with a fixed or logarithmic number of passes, each one staged."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.operators.lookups import lookup
from alertloom.sources.workspace import stage

# Joins per pass of `find_roots`; a pass multiplies the distance covered by one more than this.
_HOPS_PER_PASS = 3
# Iterations per pass of `page_rank`.
_STEPS_PER_PASS = 4
# Target number of edges per partition when `page_rank` splits a high-degree node.
EDGES_PER_PARTITION = 100_000


def find_reachable_nodes(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` in `starts` or reachable from them along `edges` (node, next).

    A node has at most one outgoing edge. Uses pointer jumping: each pass follows the edges and
    then doubles their span. It also drops nodes with no incoming edge, so the passes shrink as
    paths converge.
    """
    visited, edges = stage(starts), stage(edges)
    while True:
        frontier = (
            edges.join(visited, "node", "semi").selectExpr("next AS node").distinct()
        )
        frontier = stage(frontier.join(visited, "node", "anti"))
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
        next_hops = edges.selectExpr("node AS next", "next AS beyond")
        active = edges.join(
            edges.select("next").union(visited).toDF("node").distinct(), "node"
        )
        edges = stage(
            lookup(active, next_hops, "next").selectExpr("node", "beyond AS next")
        )


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each `node` of `forest` (node, parent) with its `root` and its `depth` below it.

    Roots must have a null parent, every other parent must be a node, and there must be no cycles.
    """
    pending = stage(
        forest.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "IF(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS done",
        )
    )
    resolved = pending.where("done")
    while not (pending := pending.where("NOT done")).isEmpty():
        ancestors = resolved.union(pending).selectExpr(
            "node AS root", "root AS higher", "depth AS further", "done AS arrived"
        )
        for _ in range(_HOPS_PER_PASS):
            pending = lookup(pending, ancestors, "root").selectExpr(
                "node", "higher AS root", "depth + further AS depth", "arrived AS done"
            )
        pending = stage(pending)
        resolved = resolved.union(pending.where("done"))
    return resolved.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of `edges` (a, b) with the minimum node of their `component`.

    A component's minimum node is omitted from the output. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    Both are an aggregation and a join, so no task collects all neighbours of a high-degree node.
    """
    edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return (
        lookup(edges, min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS lowest"))
    return (
        lookup(edges, min_neighbours, "high")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, looks_down)")
        .groupBy("node")
        .agg(F.expr("bool_or(looks_down) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    part_edges: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` over `edges` (node, target, weight).

    Mass that an iteration does not propagate along an edge is redistributed uniformly, so the
    scores are a weighted sum of *walks*: unit mass on every node, propagated k steps. The walks
    need no global sum between steps, so several steps fit in one pass, and they shrink as they
    reach dangling nodes. The weights are derived at the end from each step's total mass.

    The edges are partitioned once, splitting high-degree nodes into parts of about `part_edges`
    edges. Each step shuffles only the mass, which is replicated to every part of its node.
    """
    out_stats = stage(
        edges.groupBy("node").agg(
            F.expr("sum(weight) AS outgoing"),
            F.expr(f"ceil(count(*) / {part_edges}) AS parts"),
        )
    )
    initial = nodes.join(out_stats, "node", "left").selectExpr(
        "node", "parts", "1D AS mass", "0 AS step"
    )
    walks = frontier = stage(initial)
    with _cache_partitioned(
        _compute_transition_weights(edges, out_stats, damping), "node", "part"
    ) as transitions:
        for first_step in range(1, iterations + 1, _STEPS_PER_PASS):
            frontiers = []
            for step in range(
                first_step, min(first_step + _STEPS_PER_PASS, iterations + 1)
            ):
                frontier = (
                    frontier.selectExpr(
                        "node", "mass", "explode(sequence(0, parts - 1)) AS part"
                    )
                    .join(transitions, ["node", "part"])
                    .groupBy(F.expr("target AS node"), "parts")
                    .agg(F.expr("sum(mass * share) AS mass"), F.lit(step).alias("step"))
                )
                frontiers.append(frontier)
            staged = stage(reduce(DataFrame.union, frontiers))
            walks, frontier = walks.union(staged), staged.where(f"step = {step}")

    step_mass = dict(walks.groupBy("step").sum("mass").collect())
    # teleport[k] is the mass that iteration k adds to every node to bring the total back to 1.
    teleport: list[float] = []
    for iteration in range(iterations + 1):
        propagated = sum(
            teleport[iteration - k] * step_mass.get(k, 0)
            for k in range(1, iteration + 1)
        )
        teleport.append((1 - propagated) / step_mass.get(0, 1))
    weight = F.get(F.lit(teleport[::-1]), F.col("step"))
    return walks.groupBy("node").agg(F.sum(weight * F.col("mass")).alias("score"))


def _compute_transition_weights(
    edges: DataFrame, out_stats: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's damped `share` of its source's mass, its `part` and its target's `parts`."""
    transitions = lookup(edges, out_stats, "node").selectExpr(
        "node",
        "pmod(xxhash64(target), parts) AS part",
        "target",
        f"{damping}D * weight / outgoing AS share",
    )
    return lookup(
        transitions, out_stats.selectExpr("node AS target", "parts"), "target", "left"
    )


@contextmanager
def _cache_partitioned(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache `rows` partitioned and sorted by `keys`, so that joins shuffle only the other side.

    The cache is backed by a staged table, from which partitions are restored after executor loss.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = (
        stage(rows)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # Adaptive query execution only sees a cache's partitioning once it is materialised.
        cached.count()
        yield cached
    finally:
        cached.unpersist()
