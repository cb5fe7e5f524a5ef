"""Active user and retention metrics. Actions are deduplicated to one row per user and day before windowing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_signed_in
from shoptrail.functions.times import seconds_to_date
from shoptrail.operators.sequences import filter_valid_times
from shoptrail.sources.tables import read_actions

DAYS_PER_WEEK = 7


def get_user_active_days(actions: DataFrame) -> DataFrame:
    """Return one row per signed-in user and `day` on which the user has an action with a valid timestamp."""
    return (
        filter_valid_times(actions.filter(is_signed_in()))
        .select("user_id", seconds_to_date(F.col("second")).alias("day"))
        .distinct()
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by their first active day."""
    return (
        get_user_active_days(read_actions(spark, data_dir))
        .withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort", F.datediff("day", "cohort").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort"))
        )
        .selectExpr(
            "string(cohort) as cohort_day",
            "day_offset",
            "cohort_users",
            "active_users",
            "active_users / cohort_users as retention",
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and trailing seven-day active user counts (DAU and WAU).

    Each active day covers the interval until the user's next active day, capped at a week. This counts a
    user once per window without a distinct count, and intervals are exploded only after aggregation.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        get_user_active_days(read_actions(spark, data_dir))
        .withColumn(
            "lasts", F.least(F.datediff(next_active_day, "day"), F.lit(DAYS_PER_WEEK))
        )
        .groupBy("day", "lasts")
        .count()
        .withColumn("later", F.explode(F.expr("sequence(0, lasts - 1)")))
        .groupBy(F.expr("string(date_add(day, later)) as action_day"))
        .agg(
            F.expr("sum(if(later = 0, count, 0)) as day_users"),
            F.sum("count").alias("week_users"),
        )
        .filter("day_users > 0")
        .withColumn("stickiness", F.expr("day_users / week_users"))
    )
