"""Matching sessions and actions against task filters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session
from shoptrail.functions.times import format_timestamp
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sessions import (
    action_aggregates,
    empty_aggregates,
    merge_aggregate_structs,
    session_actions,
    session_salting_spec,
    visit_length,
)
from shoptrail.plans.tasks.groups import (
    TaskGroup,
    find_task,
    run_report_for_all_tasks,
    read_task,
)
from shoptrail.plans.tasks.params import Task
from shoptrail.sources.schemas import ACTION_SCHEMA
from shoptrail.sources.tables import read_actions, read_table, register_tables

_USER_FILTERS = {
    "age": Task.age_filter,
    "professional": Task.professional_filter,
    "city": Task.city_filter,
    "sex": Task.sex_filter,
}
_ACTION_FILTERS = {"keywords": Task.keyword_filter, "categories": Task.category_filter}


def compute_session_partials(actions: DataFrame, group: TaskGroup) -> DataFrame:
    """Compute partial aggregates per session and date-range bitmask (`tasks`).

    Keyword and category filters are evaluated per action. Only the `passes_keywords` and `passes_categories`
    masks are kept, which avoids collecting each session's keywords. Also supports streaming DataFrames.
    """
    masks = [
        F.bit_or(group.mask(filter_fn)).alias(f"passes_{name}")
        for name, filter_fn in _ACTION_FILTERS.items()
    ]
    return (
        session_actions(group.in_range(actions))
        .groupBy("session_id", "tasks")
        .agg(*action_aggregates(), *masks)
    )


def aggregate_sessions_by_task_range(actions: DataFrame, group: TaskGroup) -> DataFrame:
    """Aggregate each session over each task's date range. The `tasks` that cover the same actions share one row.

    Join these rows before exploding them with `per_task`, to avoid sorting a copy of each session for every task.
    """
    partials = compute_session_partials(actions, group)
    if group.has_one_date_range:
        return partials
    # Range boundaries split a session into at most two partials per task, so they fit in one row.
    sessions = partials.groupBy("session_id").agg(
        F.bit_or("tasks").alias("tasks"),
        F.collect_list(F.struct(*partials.columns[1:])).alias("parts"),
    )
    merged = F.when(F.size("parts") == 1, F.col("parts")).otherwise(
        F.transform(_group_tasks_by_partials(), _merge_partials)
    )
    return sessions.select("session_id", F.inline(merged))


def filter_sessions(sessions: DataFrame) -> DataFrame:
    """Apply each task's keyword and category filters to sessions exploded by `per_task`."""
    matched = sessions.filter("passes_keywords & passes_categories & task_bit <> 0")
    return matched.withColumn("visit_length", visit_length()).drop(
        "passes_keywords", "passes_categories", "end_second"
    )


def filter_users(users: DataFrame, group: TaskGroup) -> DataFrame:
    """Return one row per user who passes any task's user filters, with those tasks' bitmask as `passes_user`."""
    user_mask = group.mask(
        lambda task: " and ".join(
            filter_fn(task) for filter_fn in _USER_FILTERS.values()
        )
    )
    return (
        users.select("user_id", user_mask.alias("passes_user"))
        .distinct()
        .filter("passes_user <> 0")
    )


def get_matching_sessions(
    spark: SparkSession, data_dir: str, group: TaskGroup
) -> DataFrame:
    """Return one row per task and session that passes all of the task's filters, for users in `user_info` only."""
    actions = read_actions(spark, data_dir)
    sessions = aggregate_sessions_by_task_range(actions, group).filter(
        "passes_keywords & passes_categories & tasks <> 0"
    )
    users = filter_users(read_table(spark, data_dir, "user_info"), group)
    joined = lookup_join(
        sessions, users, "user_id", spread=session_salting_spec(group.in_range(actions))
    )
    return (
        filter_sessions(group.per_task(joined))
        .filter("passes_user & task_bit <> 0")
        .drop("passes_user")
    )


def action_date_range(
    spark: SparkSession, data_dir: str, *, task_id: str | int | None = None
) -> DataFrame:
    """Return the unmodified actions whose `date` is within one task's date range.

    Both input tables remain registered by name for follow-up SQL queries. Returns no rows if the
    task is missing or not runnable.
    """
    register_tables(spark, data_dir, "analysis_task", "user_visit_action")
    return (
        find_task(spark.table("analysis_task"), task_id)
        .in_range(spark.table("user_visit_action"))
        .drop("tasks")
    )


def filtered_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that match each task's date range and user, keyword and category filters.

    Only actions within the task's date range are aggregated, so the same session may have different
    lengths, and even different users, across tasks.
    """
    sessions = run_report_for_all_tasks(
        spark, data_dir, lambda group: get_matching_sessions(spark, data_dir, group)
    )
    start_time = format_timestamp(F.col("start_second")).alias("start_time")
    return sessions.select(
        "task_id", "session_id", "user_id", start_time, "visit_length", "step_length"
    )


def filtered_actions(
    spark: SparkSession, data_dir: str, *, task_id: str | int | None = None
) -> DataFrame:
    """Return all actions within one task's date range for the sessions that match that task."""
    group = read_task(spark, data_dir, task_id)
    actions = group.in_range(read_actions(spark, data_dir)).filter(has_session())
    sessions = get_matching_sessions(spark, data_dir, group).select("session_id")
    return lookup_join(
        actions, sessions, "session_id", "left_semi", selective=True
    ).select(*ACTION_SCHEMA)


def task_filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions remaining per task after each successive filter.

    Helps analysts identify which filter caused a small or empty result.
    """
    filter_names = [*_USER_FILTERS, *_ACTION_FILTERS]
    mask_columns = [f"passes_{name}" for name in filter_names]
    remaining_counts = [
        F.expr(
            f"count_if(task_bit & {' & '.join(mask_columns[: index + 1])} <> 0) as after_{name}"
        )
        for index, name in enumerate(filter_names)
    ]

    def compute_attrition(group: TaskGroup) -> DataFrame:
        users = read_table(spark, data_dir, "user_info").select(
            "user_id",
            *[
                group.mask(filter_fn).alias(f"passes_{name}")
                for name, filter_fn in _USER_FILTERS.items()
            ],
        )
        actions = read_actions(spark, data_dir)
        sessions = aggregate_sessions_by_task_range(actions, group).select(
            "tasks", "session_id", "user_id", "passes_keywords", "passes_categories"
        )
        salting_spec = session_salting_spec(group.in_range(actions))
        counts = (
            group.per_task(
                lookup_join(
                    sessions, users.distinct(), "user_id", "left", spread=salting_spec
                )
            )
            .groupBy("task_id")
            .agg(
                F.count("*").alias("in_range"),
                F.count("passes_age").alias("with_user"),
                *remaining_counts,
            )
        )
        return (
            group.frame(spark)
            .select("task_id")
            .join(F.broadcast(counts), "task_id", "left")
            .fillna(0)
        )

    return run_report_for_all_tasks(spark, data_dir, compute_attrition)


def _group_tasks_by_partials() -> Column:
    """Split a session's `tasks` bitmask into one mask per set of tasks whose ranges cover the same `parts`."""

    def split_masks(masks: Column, partial: Column) -> Column:
        in_range = F.transform(masks, lambda mask: mask.bitwiseAND(partial["tasks"]))
        out_of_range = F.transform(
            masks, lambda mask: mask.bitwiseAND(F.bitwise_not(partial["tasks"]))
        )
        return F.array_remove(F.concat(in_range, out_of_range), 0)

    return F.aggregate("parts", F.array("tasks"), split_masks)


def _merge_partials(tasks: Column) -> Column:
    """Merge the partial aggregates in `parts` covered by `tasks`, a bitmask from `_group_tasks_by_partials`."""
    mask_columns = [f"passes_{name}" for name in _ACTION_FILTERS]
    zero_masks = [F.lit(0).cast("bigint").alias(name) for name in mask_columns]
    initial_value = F.struct(tasks.alias("tasks"), *empty_aggregates(), *zero_masks)

    def merge(acc: Column, partial: Column) -> Column:
        merged_masks = [
            acc[name].bitwiseOR(partial[name]).alias(name) for name in mask_columns
        ]
        in_range = partial["tasks"].bitwiseAND(tasks) != 0
        merged = F.struct(
            tasks.alias("tasks"), *merge_aggregate_structs(acc, partial), *merged_masks
        )
        return F.when(in_range, merged).otherwise(acc)

    return F.aggregate("parts", initial_value, merge)
