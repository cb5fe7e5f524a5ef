"""Per-user activity summaries and gap-based sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_epoch_seconds, is_click, is_signed_in
from shoptrail.functions.times import DAY, MINUTE, floor_to, format_timestamp
from shoptrail.operators.sequences import filter_valid_times
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions, read_users


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity summary per user in the user table, including users with no actions."""
    actions = read_actions(spark, data_dir).filter("user_id is not null")
    additive_counts = {
        "action_count": F.lit(1),
        "order_rows": "order_category_ids",
        "pay_rows": "pay_category_ids",
    }
    # Two distinct counts expand their input threefold, so pre-aggregate by session and day first.
    activity = (
        actions.withColumn("second", action_epoch_seconds())
        .groupBy("user_id", "session_id", floor_to(F.col("second"), DAY).alias("day"))
        .agg(
            *[F.count(column).alias(name) for name, column in additive_counts.items()],
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            *[F.sum(name).alias(name) for name in additive_counts],
            F.count_distinct("session_id").alias("session_count"),
            F.count_distinct("day").alias("active_days"),
            format_timestamp(F.min("first")).alias("first_time"),
            format_timestamp(F.max("last")).alias("last_time"),
        )
    )
    top_categories = (
        actions.filter(is_click())
        .groupBy("user_id", "click_category_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.expr(
                "min_by(click_category_id, (-count, click_category_id)) as top_category_id"
            )
        )
    )
    count_columns = [
        "action_count",
        "session_count",
        "order_rows",
        "pay_rows",
        "active_days",
    ]
    return (
        read_users(spark, data_dir)
        .join(activity, "user_id", "left")
        .join(top_categories, "user_id", "left")
        .fillna(0, count_columns)
        .select("user_id", *count_columns, "first_time", "last_time", "top_category_id")
    )


def user_visits_by_gap(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each user's actions into visits, splitting on inactivity longer than `gap_seconds`.

    Useful when session IDs are missing or never expire. A time bucket as wide as the gap cannot contain
    a visit boundary, so actions are pre-aggregated per bucket and only the buckets are sorted.
    """
    session_buckets = materialize(
        filter_valid_times(read_actions(spark, data_dir).filter(is_signed_in()))
        .groupBy(
            "user_id",
            floor_to(F.col("second"), gap_seconds + 1).alias("span"),
            "session_id",
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("steps"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("span")
    is_same_visit = F.col("first") - F.lag("last").over(user_window) <= gap_seconds
    visit_numbers = (
        session_buckets.groupBy("user_id", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", F.when(is_same_visit, 0).otherwise(1))
        .select(
            "user_id", "span", F.sum("opens").over(user_window).alias("visit_number")
        )
    )
    return (
        session_buckets.join(visit_numbers, ["user_id", "span"])
        .groupBy("user_id", "visit_number")
        .agg(
            format_timestamp(F.min("first")).alias("start_time"),
            format_timestamp(F.max("last")).alias("end_time"),
            (F.max("last") - F.min("first")).alias("visit_length"),
            F.sum("steps").alias("step_length"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )
