"""Category lift of each task's audience relative to all other visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session
from shoptrail.plans.tasks.groups import TaskGroup, run_report_for_all_tasks
from shoptrail.plans.tasks.matching import get_matching_sessions
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions


def task_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-category click-rate lift of each task's sessions over the other sessions in its date range.

    `z_score` is the two-proportion z-test statistic for that difference. A task that matches none or
    all of the sessions in its range has no comparison group and produces no rows.
    """

    def compute_lift(group: TaskGroup) -> DataFrame:
        counts = materialize(_count_sessions_by_match_status(spark, data_dir, group))
        # One row per task in the group: n matching sessions and m non-matching sessions.
        totals = (
            counts.filter("category_id is null")
            .drop("category_id")
            .toDF("task_id", "n", "m")
        )
        return (
            counts.filter("category_id is not null")
            .join(F.broadcast(totals.filter("n > 0 and m > 0")), "task_id")
            .withColumn(
                "pooled", F.expr("(audience_sessions + rest_sessions) / (n + m)")
            )
            .selectExpr(
                *counts.columns,
                "try_divide(audience_sessions / n, rest_sessions / m) as lift",
                "try_divide(audience_sessions / n - rest_sessions / m, sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)))"
                " as z_score",
            )
        )

    return run_report_for_all_tasks(spark, data_dir, compute_lift)


def _count_sessions_by_match_status(
    spark: SparkSession, data_dir: str, group: TaskGroup
) -> DataFrame:
    """Count matching and non-matching sessions per task and clicked category. The null category holds the totals."""
    match_mask = F.bit_or("task_bit").alias("matches")
    audience = (
        get_matching_sessions(spark, data_dir, group)
        .groupBy("session_id")
        .agg(match_mask)
    )
    # Pre-aggregate so the join gets one row per session and category, regardless of click volume.
    session_categories = (
        group.in_range(read_actions(spark, data_dir).filter(has_session()))
        .withColumn(
            "category_id",
            F.expr("explode(array_distinct(array(null, click_category_id)))"),
        )
        .groupBy("session_id", "category_id")
        .agg(F.bit_or("tasks").alias("tasks"))
    )
    grouped = (
        session_categories.join(audience, "session_id", "left")
        .fillna(0, "matches")
        .groupBy("category_id", "tasks", "matches")
    )
    return (
        group.per_task(grouped.count())
        .groupBy("task_id", "category_id")
        .agg(
            F.expr("sum(if(matches & task_bit <> 0, count, 0)) as audience_sessions"),
            F.expr("sum(if(matches & task_bit = 0, count, 0)) as rest_sessions"),
        )
    )
