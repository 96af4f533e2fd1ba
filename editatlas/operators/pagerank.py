"""Weighted PageRank on one graph per wiki, computed for all wikis at once.

In each iteration, some probability mass propagates along edges and the rest teleports uniformly.
A node's final score is therefore the sum, over k, of the teleport mass from k iterations ago times
the total weight of the k-step walks ending at that node. The walks are computed as a chain of joins
with no per-wiki aggregation in between. The teleport mass is derived afterwards from one small
array per wiki.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.operators.joins import skew_aware_join, prepare_lookup
from editatlas.operators.wikis import union_all
from editatlas.runtime import materialize, materialize_with_metrics

ITERATIONS_PER_JOB = 4
# If any node exceeds this out-degree, materialize every step so AQE can split the skewed join.
HUB_EDGES = 1_000_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(wiki, node, score)`` after exactly ``iterations`` synchronous updates from 1/N.

    ``edges`` must be distinct ``(wiki, source, target, weight)`` rows. Dangling nodes distribute
    their score uniformly across all nodes in their wiki, so each wiki's scores sum to 1.
    """
    out_stats = edges.groupBy("wiki", "source").agg(
        F.expr("sum(weight) AS total"), F.expr("count(*) AS degree")
    )
    transitions, metrics = materialize_with_metrics(
        skew_aware_join(edges, out_stats, ["wiki", "source"]).selectExpr(
            "wiki",
            "source AS node",
            "target",
            f"{damping}D * weight / total AS share",
            "degree",
        ),
        degree="coalesce(max(degree), 0)",
    )
    steps_per_job = 1 if metrics["degree"] > HUB_EDGES else ITERATIONS_PER_JOB

    walk_batches = [nodes.selectExpr("wiki", "node", "1D AS mass", "0 AS steps")]
    for start_step in range(0, iterations, steps_per_job):
        frontier = walk_batches[-1].filter(f"steps = {start_step}")
        frontiers = []
        for step in range(
            start_step + 1, min(start_step + steps_per_job, iterations) + 1
        ):
            frontier = (
                frontier.join(transitions, ["wiki", "node"])
                .groupBy("wiki", F.expr("target AS node"))
                .agg(F.expr("sum(mass * share) AS mass"))
                .filter("node IS NOT NULL")
            )
            frontiers.append(frontier.selectExpr("*", f"{step} AS steps"))
        walk_batches.append(materialize(union_all(frontiers)))

    walks = union_all(walk_batches)
    return (
        walks.join(
            prepare_lookup(
                _compute_teleport_mass(walks, iterations), "64 + 8 * size(spread)"
            ),
            "wiki",
        )
        .groupBy("wiki", "node")
        .agg(F.expr("sum(mass * spread[steps]) AS score"))
    )


def _compute_teleport_mass(walks: DataFrame, iterations: int) -> DataFrame:
    """Compute each wiki's ``spread[k]``: the per-node teleport mass k iterations before the last.

    Each iteration redistributes 1 minus the mass propagated along edges from earlier iterations.
    """
    propagated_mass = """aggregate(
        transform(spread, (amount, age) -> amount * coalesce(masses[age + 1], 0D)),
        0D, (total, part) -> total + part)"""
    teleport_mass = f"""aggregate(
        array_repeat(0, {iterations}), array(1D / masses[0]),
        (spread, unused) -> array_prepend(spread, (1D - {propagated_mass}) / masses[0]))"""
    return (
        walks.groupBy("wiki", "steps")
        .agg(F.expr("sum(mass) AS mass"))
        .groupBy("wiki")
        .agg(F.expr("map_from_entries(collect_list(struct(steps, mass))) AS masses"))
        .selectExpr("wiki", f"{teleport_mass} AS spread")
    )
