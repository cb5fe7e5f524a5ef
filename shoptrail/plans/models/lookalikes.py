"""Approximate nearest-neighbour search for similar users, using sorted-neighbourhood blocking.

Each pass sorts users by a weighted MinHash signature of a few categories sampled from their clicks.
Users with similar preferences tend to get similar signatures and sort close together. The sorted
users are split into fixed-size blocks and compared only within each block.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click, is_signed_in
from shoptrail.operators.ranking import top_per_group, with_global_row_number
from shoptrail.sources.scratch import materialize_with_metrics
from shoptrail.sources.tables import read_actions

_SAMPLED_CATEGORY_COUNT = 4


def lookalike_users(
    spark: SparkSession,
    data_dir: str,
    *,
    slots: int = 10,
    passes: int = 4,
    block_users: int = 250,
) -> DataFrame:
    """Find each user's `slots` nearest neighbours by cosine similarity of per-category click counts.

    The search is approximate, but every `similarity` is exact. More passes or larger blocks improve recall.
    """
    clicks = read_actions(spark, data_dir).where(is_click() & is_signed_in())
    counts = clicks.groupBy(
        "user_id", F.col("click_category_id").alias("category")
    ).count()
    preferences, metrics = materialize_with_metrics(
        counts.groupBy("user_id").agg(
            F.collect_list(F.struct("category", "count")).alias("taste")
        ),
        users=F.count("*"),
    )
    # Weighted sampling: sort categories by an exponentially distributed key whose rate is the squared click count.
    sampling_key = "-ln((shiftrightunsigned(xxhash64(pass, t.category), 11) + 1) / pow(2, 53)) / pow(t.count, 2)"
    sorted_categories = F.expr(
        f"sort_array(transform(taste, t -> struct({sampling_key} as time, t.category))).category"
    )
    user_passes = preferences.withColumn("pass", F.explode(F.lit(list(range(passes)))))
    user_passes = user_passes.withColumn(
        "drawn", F.slice(sorted_categories, 1, _SAMPLED_CATEGORY_COUNT)
    )

    # Size blocks evenly so that no block leaves a user with fewer than `slots` candidates.
    num_users = max(metrics["users"], 1)
    num_blocks = max(num_users // max(block_users, slots + 1), 1)
    block_assignments = with_global_row_number(
        user_passes,
        ["pass", "drawn", F.xxhash64("pass", "user_id"), "user_id"],
        "place",
    ).selectExpr(
        f"(place - 1) * {num_blocks} div {num_users} as block",
        "user_id",
        "taste.category",
        "taste.count",
    )
    schema = "user_id bigint, neighbour_id bigint, similarity double"
    candidates = (
        block_assignments.groupBy("block")
        .applyInPandas(_make_nearest_neighbours_fn(slots), schema)
        .repartition("user_id")
    )
    unique_pairs = candidates.groupBy("user_id", "neighbour_id").agg(
        F.max("similarity").alias("similarity")
    )
    top_neighbours = top_per_group(
        unique_pairs, ["user_id"], [F.desc("similarity"), "neighbour_id"], slots, "slot"
    )
    return top_neighbours.select("user_id", "slot", "neighbour_id", "similarity")


def _make_nearest_neighbours_fn(slots: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    # A nested function is pickled by value, so executors do not need this package installed.
    def find_nearest_neighbours(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("user_id")
        categories, column_indices = np.unique(
            np.concatenate(block["category"].tolist()), return_inverse=True
        )
        click_matrix = np.zeros((len(block), len(categories)))
        row_indices = np.repeat(np.arange(len(block)), block["count"].map(len))
        click_matrix[row_indices, column_indices] = np.concatenate(
            block["count"].tolist()
        )
        dot_products = click_matrix @ click_matrix.T
        similarities = np.minimum(
            dot_products
            / np.sqrt(np.outer(dot_products.diagonal(), dot_products.diagonal())),
            1,
        )
        np.fill_diagonal(similarities, -1)
        neighbour_indices = np.argsort(-similarities, axis=1, kind="stable")[
            :, : min(slots, len(block) - 1)
        ]
        user_ids = block["user_id"].to_numpy()
        return pd.DataFrame(
            {
                "user_id": np.repeat(user_ids, neighbour_indices.shape[1]),
                "neighbour_id": user_ids[neighbour_indices].ravel(),
                "similarity": np.take_along_axis(
                    similarities, neighbour_indices, axis=1
                ).ravel(),
            }
        )

    return find_nearest_neighbours
