"""Market basket analysis for categories and products."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import join_with_commas, list_ids
from shoptrail.operators.baskets import (
    build_click_baskets,
    deduplicate_baskets,
    count_cooccurrences,
)
from shoptrail.operators.categories import LEADERBOARD_SIZE
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.sources.scratch import materialize_with_metrics
from shoptrail.sources.tables import read_actions


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and lift for each pair of categories clicked in the same session.

    `lift` is 1 for categories that are clicked independently of each other.
    """
    baskets = deduplicate_baskets(build_click_baskets(read_actions(spark, data_dir)))
    total_sessions = baskets.agg(F.sum("weight")).first()[0] or 0
    item_counts = (
        baskets.select(F.explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight"))
    )
    pairs = (
        count_cooccurrences(baskets)
        .filter("item < partner")
        .toDF("category_a", "category_b", "sessions_both")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"category_{side}", f"sessions_{side}"),
            f"category_{side}",
        )
    return pairs.selectExpr(
        "category_a",
        "category_b",
        "sessions_a",
        "sessions_b",
        "sessions_both",
        f"double(sessions_both) * {total_sessions} / (double(sessions_a) * sessions_b) as lift",
    )


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products that most often appear in the same order as each product."""
    orders = read_actions(spark, data_dir).filter(
        F.col("order_product_ids").contains(",")
    )
    baskets = deduplicate_baskets(
        orders.select(list_ids(F.col("order_product_ids")).alias("items"))
    )
    cooccurrences = count_cooccurrences(baskets, best=LEADERBOARD_SIZE).toDF(
        "product_id", "partner_id", "basket_count"
    )
    return top_per_group(
        cooccurrences,
        ["product_id"],
        [F.desc("basket_count"), "partner_id"],
        LEADERBOARD_SIZE,
        "partner_rank",
    )


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sessions: int = 5,
    one_session_in: int = 500,
) -> DataFrame:
    """Mine frequent itemsets of any size from the categories clicked in each session.

    An itemset is frequent if it occurs in at least `min_sessions` sessions and has a support of at least
    1 / `one_session_in` among sessions with a click. Parallel FP-growth avoids enumerating each session's subsets.
    """
    baskets, metrics = materialize_with_metrics(
        build_click_baskets(read_actions(spark, data_dir)), sessions=F.count("*")
    )
    total_sessions = max(metrics["sessions"], 1)
    min_support_count = max(min_sessions, math.ceil(total_sessions / one_session_in))
    # FP-growth takes a fraction and rounds the resulting count up; subtract 0.5 to guard against floating-point error.
    model = FPGrowth(
        minSupport=min(1.0, (min_support_count - 0.5) / total_sessions),
        numPartitions=spark.sparkContext.defaultParallelism,
    ).fit(baskets)
    return model.freqItemsets.filter(F.col("freq") >= min_support_count).select(
        join_with_commas(F.sort_array("items")).alias("category_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("session_count"),
        (F.col("freq") / total_sessions).alias("support"),
    )
