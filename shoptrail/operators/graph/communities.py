"""Community detection by parallel greedy modularity optimization.

In each iteration, every community picks the neighbour with the highest modularity gain and merges into
it only if that neighbour has the larger volume, which prevents label swaps. The graph is then contracted,
making each iteration cheaper than the last. All sums are exact, so the result is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import materialize, materialize_with_metrics, release


def detect_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each `node` with its `degree` and `community`, labelled by the community's smallest node.

    `edges` has `source`, `target` and an integer `weight`, with no self-loops; direction is ignored.
    Merging stops when an iteration would reduce modularity or its relative gain would be below `min_gain`.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) as (source, target)", "weight"
    )
    graph, graph_metrics = materialize_with_metrics(
        _sum_parallel_edges(symmetric_edges), weight=F.sum("weight")
    )
    total_weight = float(graph_metrics["weight"] or 1)
    volumes, modularity = _compute_volumes_and_modularity(graph, total_weight)
    assignments = volumes.selectExpr("node", "volume as degree", "node as community")

    while True:
        merges, expected_gain = _select_merges(graph, volumes, total_weight)
        if expected_gain <= min_gain * max(modularity, 0):
            break
        contracted = materialize(
            _sum_parallel_edges(
                _relabel_communities(
                    _relabel_communities(graph, merges, "source"), merges, "target"
                )
            )
        )
        release(graph)
        graph = contracted
        volumes, merged_modularity = _compute_volumes_and_modularity(
            graph, total_weight
        )
        if merged_modularity <= modularity:
            break
        assignments = _relabel_communities(assignments, merges, "community")
        modularity = merged_modularity

    release(graph)
    assignments = materialize(assignments)
    labels = assignments.groupBy("community").agg(F.min("node").alias("name"))
    return lookup_join(assignments, labels, "community").selectExpr(
        "node", "degree", "name as community"
    )


def _sum_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _compute_volumes_and_modularity(
    graph: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Return each community's volume (sum of degrees) and the overall modularity."""
    volumes, metrics = materialize_with_metrics(
        graph.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("volume"),
            F.expr("sum(if(source = target, weight, 0)) as inside"),
        ),
        modularity=F.sum(
            F.expr(
                f"cast(inside / {total_weight}D - pow(volume / {total_weight}D, 2) as decimal(20, 18))"
            )
        ),
    )
    return volumes, float(metrics["modularity"] or 0)


def _select_merges(
    graph: DataFrame, volumes: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Return the selected merges, as `node` and `into`, and their expected modularity gain."""
    cut_edges = graph.filter("source <> target")
    for endpoint in ("source", "target"):
        cut_edges = lookup_join(
            cut_edges,
            volumes.selectExpr(f"node as {endpoint}", f"volume as {endpoint}_volume"),
            endpoint,
        )
    merges, metrics = materialize_with_metrics(
        cut_edges.withColumn(
            "gain",
            F.expr(
                f"2 * (weight - source_volume * (target_volume / {total_weight}D)) / {total_weight}D"
            ),
        )
        .filter("gain > 0")
        .groupBy("source", "source_volume")
        .agg(F.expr("max(struct(gain, target, target_volume)) as best"))
        .filter(
            "best.target_volume > source_volume or (best.target_volume = source_volume and best.target > source)"
        )
        .selectExpr("source as node", "best.target as into", "best.gain"),
        gain=F.expr("sum(cast(gain as decimal(20, 18)))"),
    )
    # Follow one more hop if the target community also merges in this iteration.
    return _relabel_communities(merges, merges, "into"), float(metrics["gain"] or 0)


def _relabel_communities(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(
        df, merges.selectExpr(f"node as {column}", "into as _into"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")
