"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import materialize, release


def component_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its connected component as `root`.

    `edges` is undirected, with `source` and `target`. Root nodes have no row of their own in the result.
    """
    links = edges.selectExpr(
        "greatest(source, target) as node", "least(source, target) as root"
    )
    links = materialize(links.filter("node <> root").distinct())
    while not _is_star_forest(links):
        previous_links = links
        large_star_links = materialize(_large_star(links))
        links = materialize(_small_star(large_star_links))
        release(previous_links, large_star_links)
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a leaf linked to one smaller node or a root with no smaller neighbour."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) as (node, downward)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(downward) > 0 and count(*) > 1 as tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = lookup_join(links, min_neighbours, "root", "left")
    return joined.selectExpr("node", "coalesce(smallest, root) as root")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = lookup_join(links, min_neighbours, "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) as node", "smallest as root"
    ).distinct()
