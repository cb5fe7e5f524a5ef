"""Rule-based detection of bot sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session
from shoptrail.functions.times import DAY, MINUTE, floor_to
from shoptrail.operators.categories import (
    LEADERBOARD_SIZE,
    leaderboard_order,
    explode_mentions,
    sum_counts,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_overall
from shoptrail.operators.sequences import SLICE_SECONDS, filter_valid_times
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions


def compute_peak_minute_actions(actions: DataFrame) -> DataFrame:
    """Compute each session's `peak_minute_actions`: the maximum action count in any 60-second window.

    The sliding sum runs over per-second counts, partitioned by session and time slice. Each slice overlaps
    the first minute of the next, so every window is fully contained in at least one slice.
    """
    epoch_seconds = F.col("second")
    slices = F.array_distinct(
        F.array(
            floor_to(epoch_seconds, SLICE_SECONDS),
            floor_to(epoch_seconds - (MINUTE - 1), SLICE_SECONDS),
        )
    )
    minute_window = (
        Window.partitionBy("session_id", "slice")
        .orderBy("second")
        .rangeBetween(0, MINUTE - 1)
    )
    return (
        filter_valid_times(actions)
        .groupBy("session_id", "second")
        .count()
        .withColumn("slice", F.explode(slices))
        .withColumn("in_minute", F.sum("count").over(minute_window))
        .groupBy("session_id")
        .agg(F.max("in_minute").alias("peak_minute_actions"))
    )


def suspect_robot_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_steps: int = 1000,
    max_seconds: int = DAY,
    max_per_minute: int = 60
) -> DataFrame:
    """Return sessions that exceed the action count, duration or per-minute rate limit and so distort rankings.

    A session can only exceed the rate limit if its total action count exceeds `max_per_minute`, so
    prefiltering on totals eliminates nearly all sessions before the sliding window is computed.
    """
    actions = read_actions(spark, data_dir).filter(has_session())
    candidates = materialize(
        summarize_sessions(actions)
        .select("session_id", "step_length", "visit_length")
        .filter(
            (F.col("step_length") > min(max_steps, max_per_minute))
            | (F.col("visit_length") > max_seconds)
        )
    )
    candidate_actions = lookup_join(
        actions.select("session_id", "action_time"),
        candidates.select("session_id"),
        "session_id",
        "left_semi",
    )
    return (
        candidates.join(
            compute_peak_minute_actions(candidate_actions), "session_id", "left"
        )
        .fillna(0, "peak_minute_actions")
        .withColumns(
            {
                "too_many": F.col("step_length") > max_steps,
                "too_long": F.col("visit_length") > max_seconds,
                "too_fast": F.col("peak_minute_actions") > max_per_minute,
            }
        )
        .filter("too_many or too_long or too_fast")
    )


def robot_rank_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories excluding suspected bots, with each category's bot click count.

    `rank_with_robots` is the category's rank on the unfiltered leaderboard, or null if it is not listed there.
    """
    bot_sessions = suspect_robot_sessions(spark, data_dir).select(
        "session_id", F.lit(True).alias("robot")
    )
    category_mentions = explode_mentions(
        read_actions(spark, data_dir), "category", ["session_id"]
    )
    counts = materialize(
        sum_counts(
            lookup_join(category_mentions, bot_sessions, "session_id", "left"),
            "category_id",
            "robot",
        )
    )
    unfiltered_ranking = top_overall(
        sum_counts(counts, "category_id"),
        leaderboard_order(),
        LEADERBOARD_SIZE,
        "rank_with_robots",
    )
    human_ranking = top_overall(
        counts.filter("robot is null").drop("robot"),
        leaderboard_order(),
        LEADERBOARD_SIZE,
        "category_rank",
    )
    bot_clicks = counts.filter("robot").selectExpr(
        "category_id", "click_count as robot_clicks"
    )
    return (
        human_ranking.join(bot_clicks, "category_id", "left")
        .fillna(0, "robot_clicks")
        .join(
            unfiltered_ranking.select("category_id", "rank_with_robots"),
            "category_id",
            "left",
        )
    )
