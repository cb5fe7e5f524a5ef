"""Group linked accounts using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session, is_signed_in
from shoptrail.operators.graph.components import component_roots
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared sessions, directly or transitively.

    The group ID is the group's minimum user ID. Each account in a session is linked only to the
    session's minimum user ID, which yields the same connected components as linking every pair.
    """
    signed_in_actions = read_actions(spark, data_dir).filter(is_signed_in())
    session_users = materialize(
        signed_in_actions.select("session_id", "user_id").distinct()
    )
    shared_sessions = (
        session_users.filter(has_session())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("target"), F.count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    roots = component_roots(
        lookup_join(session_users, shared_sessions, "session_id").withColumnRenamed(
            "user_id", "source"
        )
    )
    users = (
        session_users.select("user_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "user_id"), "user_id", "left")
        .selectExpr("user_id", "coalesce(root, user_id) as group_id")
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    users_with_counts = lookup_join(users, non_root_counts, "group_id", "left")
    return users_with_counts.selectExpr(
        "user_id", "group_id", "1 + coalesce(others, 0) as group_size"
    )
