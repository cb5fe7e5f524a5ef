"""Session-level aggregation of actions.

A session's user is its smallest signed-in user id, or 0 for a guest. Start and end times
use valid timestamps only, while every row counts as a step.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    signed_in_user_id,
    action_epoch_seconds,
    has_session,
    keyword,
)
from shoptrail.functions.buckets import BUCKETS
from shoptrail.functions.numbers import join_with_commas
from shoptrail.functions.times import format_timestamp
from shoptrail.operators.joins import SaltingSpec


def session_actions(actions: DataFrame) -> DataFrame:
    """Return the actions that belong to a session, with `second` null for invalid timestamps."""
    return actions.filter(has_session()).withColumn("second", action_epoch_seconds())


def action_aggregates() -> list[Column]:
    """Return expressions that aggregate `session_actions` rows into a full or partial session."""
    return [
        F.coalesce(F.min(signed_in_user_id()), F.lit(0)).alias("user_id"),
        F.min("second").alias("start_second"),
        F.max("second").alias("end_second"),
        F.count("*").alias("step_length"),
    ]


def merge_aggregates() -> list[Column]:
    """Return expressions that merge partial `action_aggregates` results."""
    return [
        F.coalesce(F.min(signed_in_user_id()), F.lit(0)).alias("user_id"),
        F.min("start_second").alias("start_second"),
        F.max("end_second").alias("end_second"),
        F.sum("step_length").alias("step_length"),
    ]


def empty_aggregates() -> list[Column]:
    """Return the `action_aggregates` values for empty input."""
    defaults = {
        "user_id": 0,
        "start_second": None,
        "end_second": None,
        "step_length": 0,
    }
    return [F.lit(value).cast("bigint").alias(name) for name, value in defaults.items()]


def merge_aggregate_structs(left: Column, right: Column) -> list[Column]:
    """Merge two `action_aggregates` structs in the same row, using the same rules as `merge_aggregates`."""
    user_ids = [
        F.when(partial["user_id"] != 0, partial["user_id"]) for partial in (left, right)
    ]
    return [
        F.coalesce(F.least(*user_ids), F.lit(0)).alias("user_id"),
        F.least(left["start_second"], right["start_second"]).alias("start_second"),
        F.greatest(left["end_second"], right["end_second"]).alias("end_second"),
        (left["step_length"] + right["step_length"]).alias("step_length"),
    ]


def visit_length() -> Column:
    """Return the session duration in seconds, or 0 if it has no valid timestamp."""
    return F.expr("coalesce(end_second - start_second, 0)")


def summarize_sessions(actions: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one fixed-width row per session, with any extra aggregates. Map-side aggregation handles skew."""
    sessions = (
        session_actions(actions)
        .groupBy("session_id")
        .agg(*action_aggregates(), *extra_aggregates)
    )
    return sessions.withColumn("visit_length", visit_length())


def roll_up_sessions(
    actions: DataFrame,
    keys: Sequence[str] = ("session_id",),
    sets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per session with its aggregates and the `keywords` and `categories` arrays.

    Values are deduplicated in a separate shuffle that distributes a hot session across all tasks,
    so the final aggregation receives distinct values rather than raw rows. `sets` maps the names of
    additional arrays to the columns whose distinct values they collect.
    """
    sets = {"keywords": "keyword", "categories": "click_category_id", **(sets or {})}
    actions_with_keyword = session_actions(actions).withColumn("keyword", keyword())
    partial_aggregates = actions_with_keyword.groupBy(*keys, *sets.values()).agg(
        *action_aggregates()
    )
    set_aggregates = [
        F.collect_set(column).alias(name) for name, column in sets.items()
    ]
    # Repartition first so Spark does not build and shuffle a tiny set for every partial aggregate.
    return (
        partial_aggregates.repartition(*keys)
        .groupBy(*keys)
        .agg(*merge_aggregates(), *set_aggregates)
    )


def session_salting_spec(actions: DataFrame) -> SaltingSpec:
    """Return the salting spec for joining sessions on `user_id`. Users with many sessions also have many actions."""
    return SaltingSpec(
        "session_id", actions.selectExpr("coalesce(user_id, 0) as user_id")
    )


def session_report_columns() -> list[Column]:
    """Return a rolled-up session's report columns, with formatted timestamps and sorted comma-separated lists."""
    return [
        F.col("session_id"),
        F.col("user_id"),
        format_timestamp(F.col("start_second")).alias("start_time"),
        format_timestamp(F.col("end_second")).alias("end_time"),
        visit_length().alias("visit_length"),
        F.col("step_length"),
        join_with_commas(F.sort_array("keywords")).alias("search_keywords"),
        join_with_commas(F.sort_array("categories")).alias("click_category_ids"),
    ]


def length_bucket_counts(
    sessions: DataFrame, *keep_columns: str, weight: int = 1
) -> DataFrame:
    """Return one row per session, with `weight` in `session_count` and in each matching bucket's count column."""
    bucket_exprs = [
        f"if({bucket.condition}, {weight}, 0) as {bucket.count_column}"
        for bucket in BUCKETS
    ]
    return sessions.selectExpr(
        *keep_columns, f"{weight} as session_count", *bucket_exprs
    )


def sum_bucket_counts(bucket_counts: DataFrame, *keys: str) -> DataFrame:
    """Sum `length_bucket_counts` by the given keys."""
    count_columns = ["session_count", *[bucket.count_column for bucket in BUCKETS]]
    return bucket_counts.groupBy(*keys).agg(
        *[F.expr(f"coalesce(sum({name}), 0) as {name}") for name in count_columns]
    )
