"""Session-level rollups, optionally enriched with user attributes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session, is_click
from shoptrail.functions.times import to_decimal_seconds, format_timestamp
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import fill_as_of
from shoptrail.operators.sessions import (
    roll_up_sessions,
    session_report_columns,
    session_salting_spec,
    summarize_sessions,
)
from shoptrail.sources.schemas import DEMOGRAPHICS_SCHEMA
from shoptrail.sources.tables import read_actions, read_table, read_users


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its user, times, lengths, keywords and clicked categories."""
    return roll_up_sessions(read_actions(spark, data_dir)).select(
        *session_report_columns()
    )


def session_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its user's age, profession, city and sex, dropping sessions with no matching user."""
    sessions = session_rollup(spark, data_dir)
    users = read_users(spark, data_dir, *DEMOGRAPHICS_SCHEMA)
    salting_spec = session_salting_spec(read_actions(spark, data_dir))
    return lookup_join(sessions, users, "user_id", spread=salting_spec).select(
        *sessions.columns, *DEMOGRAPHICS_SCHEMA
    )


def session_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its user's attributes as of the session start time.

    Uses the user's latest change up to that time, falling back to the stored profile. Sessions are
    dropped if they have no valid timestamp or their user was deleted or unknown at the time.
    """
    actions = read_actions(spark, data_dir)
    sessions = summarize_sessions(actions).filter("start_second is not null")
    changes = (
        read_table(spark, data_dir, "user_info_change")
        .distinct()
        .select(
            "user_id",
            F.ceil(to_decimal_seconds(F.col("changed_at")))
            .cast("bigint")
            .alias("second"),
            F.struct("changed_at", "change_id", "op", *DEMOGRAPHICS_SCHEMA).alias(
                "change"
            ),
        )
    )
    session_starts = sessions.selectExpr(
        "session_id", "user_id", "start_second as second"
    )
    # Guests and other unknown users account for most sessions but have no profile, so drop them before the sort.
    known_users = (
        read_users(spark, data_dir).union(changes.select("user_id")).distinct()
    )
    session_starts = lookup_join(
        session_starts,
        known_users,
        "user_id",
        "left_semi",
        spread=session_salting_spec(actions),
    )
    events = session_starts.unionByName(changes, allowMissingColumns=True)
    sessions_as_of = fill_as_of(events, ["user_id"], "change").filter(has_session())
    profiles = read_users(spark, data_dir, *DEMOGRAPHICS_SCHEMA).withColumn(
        "listed", F.lit(True)
    )
    return (
        lookup_join(sessions_as_of, profiles, "user_id", "left")
        .filter("if(change is null, listed, change.op <> 'delete')")
        .select(
            "session_id",
            "user_id",
            format_timestamp(F.col("second")).alias("start_time"),
            *[
                F.expr(f"if(change is null, {name}, change.{name}) as {name}")
                for name in DEMOGRAPHICS_SCHEMA
            ],
            "change.change_id",
        )
    )


def session_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per session and category, with each category's share of the session's clicks."""
    clicks = (
        read_actions(spark, data_dir)
        .filter(has_session() & is_click())
        .groupBy("session_id", F.col("click_category_id").alias("category_id"))
        .agg(F.count("*").alias("click_count"))
    )
    # Each window partition has one row per category, regardless of the session's click volume.
    session_clicks = F.sum("click_count").over(Window.partitionBy("session_id"))
    return clicks.withColumn("click_share", F.col("click_count") / session_clicks)
