"""Approximate distinct counts of users, sessions and products."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import signed_in_user_id, is_click, is_signed_in
from shoptrail.operators.categories import (
    LEADERBOARD_SIZE,
    category_counts,
    leaderboard_order,
)
from shoptrail.plans.tasks.groups import TaskGroup, run_report_for_all_tasks
from shoptrail.sources.keyed import KeyedTable
from shoptrail.sources.progress import iter_incremental_loads
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.tables import read_actions

# Sketches keep 2^14 entries, for a standard error of about 0.8%.
_LG_NOMINAL_ENTRIES = 14


def approx_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate distinct sessions, users and clicked products per `date`."""
    # Hash the session id so that empty strings are counted; the sketch would otherwise ignore them.
    sketch_inputs = {
        "session_estimate": F.expr(
            "if(session_id is null, null, xxhash64(session_id))"
        ),
        "user_estimate": signed_in_user_id(),
        "product_estimate": F.col("click_product_id"),
    }
    sketches = (
        read_actions(spark, data_dir)
        .filter("date is not null")
        .groupBy("date")
        .agg(
            F.count("*").alias("action_rows"),
            *[
                F.theta_sketch_agg(column, _LG_NOMINAL_ENTRIES).alias(name)
                for name, column in sketch_inputs.items()
            ],
        )
    )
    # A self-union trims a sketch to its smallest hashes, making the estimate independent of row order.
    return sketches.withColumns(
        {
            name: F.theta_sketch_estimate(_union_sketches(name, name))
            for name in sketch_inputs
        }
    )


def approx_category_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return clicks and approximate distinct users per task and category within the task's date range.

    The `category_reach` table stores one HLL sketch per day and category, and each log file is merged
    into it once. Results for all tasks are then computed from the sketches without rescanning the log.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/category_reach"
    key_columns = ["date", "category_id"]
    table = KeyedTable(
        spark,
        path,
        key_columns,
        build_daily_reach_sketches(read_actions(spark, data_dir)).schema,
    )
    for load in iter_incremental_loads(spark, data_dir, table, f"{path}/_input"):
        sketches = build_daily_reach_sketches(load.actions)
        if not load.starts_over:
            grouped = sketches.unionByName(table.read()).groupBy(*key_columns)
            sketches = grouped.agg(
                F.sum("click_count").alias("click_count"),
                F.hll_union_agg("users").alias("users"),
            )
        table.replace(load.name, sketches)
    return run_report_for_all_tasks(
        spark, data_dir, lambda group: merge_reach_by_task_range(table.read(), group)
    )


def build_daily_reach_sketches(actions: DataFrame) -> DataFrame:
    """Aggregate signed-in clicks per `date` and category into a click count and an HLL sketch of `users`."""
    return (
        actions.filter(is_click() & is_signed_in())
        .groupBy("date", F.col("click_category_id").alias("category_id"))
        .agg(
            F.count("*").alias("click_count"),
            F.hll_sketch_agg("user_id", _LG_NOMINAL_ENTRIES).alias("users"),
        )
    )


def merge_reach_by_task_range(daily_sketches: DataFrame, group: TaskGroup) -> DataFrame:
    """Merge the stored daily sketches and click counts over each task's date range."""
    user_estimate = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return (
        group.per_task(group.in_range(daily_sketches))
        .groupBy("task_id", "category_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            user_estimate.alias("user_estimate"),
        )
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union size and Jaccard similarity for each pair of the top ten categories."""
    actions = read_actions(spark, data_dir)
    top_ids = [
        row.category_id
        for row in category_counts(actions)
        .orderBy(*leaderboard_order())
        .take(LEADERBOARD_SIZE)
    ]
    clicks = actions.filter(is_signed_in() & F.col("click_category_id").isin(top_ids))
    # Placeholder rows ensure that a top category with no signed-in clicks still gets an empty sketch.
    placeholders = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(top_ids).cast("array<bigint>")).alias("category_a")
    )
    audiences = (
        clicks.selectExpr("click_category_id as category_a", "user_id")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("category_a")
        .agg(F.theta_sketch_agg("user_id", _LG_NOMINAL_ENTRIES).alias("users_a"))
    )
    # This window is not partitioned, but it runs over only the top ten categories.
    following_rows = Window.orderBy("category_a").rowsBetween(1, LEADERBOARD_SIZE)
    other_audiences = F.collect_list(
        F.expr("named_struct('category_b', category_a, 'users_b', users_a)")
    ).over(following_rows)
    # Restricting the intersection to the union's sample keeps the Jaccard estimate between 0 and 1.
    overlap = F.theta_sketch_estimate(
        F.theta_intersection(F.theta_intersection("users_a", "users_b"), "either")
    )
    return (
        audiences.withColumn("others", other_audiences)
        .select("category_a", "users_a", F.inline("others"))
        .withColumn("either", _union_sketches("users_a", "users_b"))
        .withColumn("union_estimate", F.theta_sketch_estimate("either"))
        .withColumn(
            "jaccard_estimate",
            F.coalesce(F.try_divide(overlap, "union_estimate"), F.lit(0.0)),
        )
        .select("category_a", "category_b", "union_estimate", "jaccard_estimate")
    )


def _union_sketches(left_column: str, right_column: str) -> Column:
    return F.theta_union(left_column, right_column, _LG_NOMINAL_ENTRIES)
