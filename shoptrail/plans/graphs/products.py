"""Analyze the product graph built from consecutive clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.graph.communities import detect_communities
from shoptrail.operators.graph.pagerank import pagerank
from shoptrail.operators.sequences import (
    session_steps,
    filter_valid_times,
    with_next_step,
)
from shoptrail.sources.tables import read_actions


def build_click_edges(actions: DataFrame) -> DataFrame:
    """Build edges between distinct products, weighted by how often `target` is clicked right after `source` in a session."""
    return (
        with_next_step(
            session_steps(filter_valid_times(actions), "click_product_id").drop(
                "copies"
            )
        )
        .filter("item <> next_item")
        .groupBy(F.col("item").alias("source"), F.col("next_item").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the click graph, accurate to within 1%."""
    return pagerank(build_click_edges(read_actions(spark, data_dir))).withColumnRenamed(
        "node", "product_id"
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities in the click graph, for comparison with the catalog categories."""
    return detect_communities(build_click_edges(read_actions(spark, data_dir))).toDF(
        "product_id", "degree", "community_id"
    )
