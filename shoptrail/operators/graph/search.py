"""Breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import materialize_with_metrics, release


def breadth_first_search(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `depth` from the nearest root and its smallest `parent` in the previous level.

    `nodes` has `node` and `is_root`; `edges` is a materialized table of `source` and `target`. Depth and
    parent are null for unreachable nodes.
    """
    tree = nodes.selectExpr(
        "node",
        "if(is_root, 0, null) as depth",
        "bigint(null) as parent",
        "is_root as is_new",
    )
    previous_tree = tree
    while True:
        tree, metrics = materialize_with_metrics(
            tree, found=F.count_if("is_new"), missing=F.count_if(F.isnull("depth"))
        )
        release(previous_tree)
        previous_tree = tree
        if not (metrics["found"] and metrics["missing"]):
            return tree.drop("is_new")
        frontier = tree.filter("is_new").selectExpr(
            "node as source", "depth + 1 as offered"
        )
        candidates = lookup_join(edges, frontier, "source").withColumnRenamed(
            "target", "node"
        )
        tree = (
            tree.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.expr("coalesce(min(depth), min(offered)) as depth"),
                F.expr("if(min(depth) is null, min(source), min(parent)) as parent"),
                F.expr("min(depth) is null and min(offered) is not null as is_new"),
            )
        )
