"""Product embeddings derived from the click transition graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.joins import repeated_lookup
from shoptrail.plans.graphs.products import build_click_edges
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions


def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 32,
    steps: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute a unit-length embedding for each clicked product, so dot products give cosine similarity.

    Vectors are initialized randomly, then repeatedly replaced by the normalized weighted mean over the
    products clicked just before and after (iterated random projection, Chen et al., 2019). Each step
    is one join and one aggregation, so the model stays distributed. `neighbour_clicks` is the support
    for an embedding: at 0 the product keeps its random initial vector and is unrelated to the others.
    """
    actions = read_actions(spark, data_dir)
    products = actions.selectExpr("click_product_id as source").dropna().distinct()
    bidirectional_expr = "stack(2, source, target, target, source) as (source, target)"
    self_loops = products.selectExpr("source", "source as target", "1L as weight")
    edges = materialize(
        build_click_edges(actions)
        .selectExpr(bidirectional_expr, "weight")
        .union(self_loops)
    )

    axes = [f"axis_{i}" for i in range(dimensions)]
    random_signs = [
        f"if(xxhash64({seed:d}, source, '{axis}') < 0, -1D, 1D) as {axis}"
        for axis in axes
    ]
    vectors = _normalize_vectors(
        edges.filter("source = target").selectExpr(
            "source", "0L as neighbour_clicks", *random_signs
        ),
        axes,
    )
    with repeated_lookup(edges, "source") as join_edges:
        for _ in range(steps):
            weighted_sums = (
                join_edges(vectors)
                .groupBy(F.expr("target as source"))
                .agg(
                    F.expr("sum(weight) - 1 as neighbour_clicks"),
                    *[F.expr(f"sum(weight * {axis}) as {axis}") for axis in axes],
                )
            )
            vectors = _normalize_vectors(weighted_sums, axes)
        embedding = F.array(*axes).cast("array<float>").alias("embedding")
        return materialize(
            vectors.select(
                F.col("source").alias("product_id"), "neighbour_clicks", embedding
            )
        )


def _normalize_vectors(vectors: DataFrame, axes: list[str]) -> DataFrame:
    squared_norm = " + ".join(f"{axis} * {axis}" for axis in axes)
    with_norm = vectors.withColumn(
        "length", F.expr(f"greatest(sqrt({squared_norm}), 1e-30D)")
    )
    return with_norm.selectExpr(
        "source", "neighbour_clicks", *[f"{axis} / length as {axis}" for axis in axes]
    )
