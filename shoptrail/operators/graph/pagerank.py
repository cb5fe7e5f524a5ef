"""Weighted PageRank with a bound on every node's relative error.

Each node's score is 1 plus the damped sum of its incoming contributions. Dangling nodes would
redistribute their scores uniformly. That scales all scores by the same factor, so it is skipped and
the scores are normalized to sum to 1 at the end.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join, repeated_lookup
from shoptrail.sources.scratch import materialize, materialize_with_metrics, release

_STEPS_PER_CHECK = 4


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each `node` with its `in_weight`, `out_weight` and a `score` accurate to a relative `tolerance`.

    `edges` has one row per `source` and `target` pair, with a `weight` and no self-loops.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) as (node, in_weight, out_weight)"
    )
    nodes, graph_metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        ),
        nodes=F.count("*"),
        weight=F.sum("in_weight"),
        givers=F.expr("count_if(out_weight > 0)"),
        weight_into_givers=F.expr("sum(if(out_weight > 0, in_weight, 0))"),
    )
    if not graph_metrics["nodes"]:
        return nodes.withColumn("score", F.lit(0.0))

    edges_with_out_weight = lookup_join(
        edges, nodes.selectExpr("node as source", "out_weight"), "source"
    )
    # Zero-weight self-loops keep every node in the result and carry its previous score forward.
    self_loops = nodes.selectExpr("node as source", "node as target", "0D as share")
    links = edges_with_out_weight.selectExpr(
        "source", "target", "weight / out_weight as share"
    ).union(self_loops)
    # Initialize scores to the steady state in which every unit of edge weight carries the same flow.
    flow_per_weight = (
        damping
        * graph_metrics["givers"]
        / (graph_metrics["weight"] - damping * graph_metrics["weight_into_givers"])
    )
    scores = nodes.withColumn("score", 1 + F.col("in_weight") * flow_per_weight)
    # A change propagates through later iterations, but its cumulative effect is bounded by this factor.
    error_factor = math.log((1 - damping) / graph_metrics["nodes"], damping) + 2 / (
        1 - damping
    )

    checkpoint = scores
    with repeated_lookup(links, "source") as join_links:
        while True:
            for _ in range(_STEPS_PER_CHECK):
                scores = _update_scores(scores, join_links, damping)
            scores, metrics = materialize_with_metrics(
                scores,
                total=F.sum("score"),
                before=F.sum("previous"),
                change=F.expr("max(abs(1 - previous / score))"),
            )
            release(checkpoint)
            checkpoint = scores
            if metrics["change"] * error_factor <= tolerance:
                return nodes.join(
                    scores.select(
                        "node", (F.col("score") / metrics["total"]).alias("score")
                    ),
                    "node",
                )
            # Rescale to the steady-state total, at which an iteration adds as much score as it loses.
            scale_factor = graph_metrics["nodes"] / (
                graph_metrics["nodes"] + metrics["before"] - metrics["total"]
            )
            scores = scores.withColumn("score", F.col("score") * scale_factor)


def _update_scores(
    scores: DataFrame, join_links: Callable[[DataFrame], DataFrame], damping: float
) -> DataFrame:
    return (
        join_links(scores.selectExpr("node as source", "score"))
        .groupBy(F.expr("target as node"))
        .agg(
            F.expr(f"1 + {damping}D * sum(score * share) as score"),
            F.expr("max(if(source = target, score, null)) as previous"),
        )
    )
