"""Session traffic reports: length distribution, hourly counts, concurrency and user segments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session, is_order
from shoptrail.functions.buckets import BUCKETS
from shoptrail.functions.times import (
    HOUR,
    format_date_hour,
    format_date,
    floor_to,
    format_timestamp,
)
from shoptrail.operators.sequences import filter_valid_times
from shoptrail.operators.sessions import (
    length_bucket_counts,
    sum_bucket_counts,
    summarize_sessions,
)
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions, read_users


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sessions by visit-length and step-length bucket, including empty buckets."""
    stack_args = ", ".join(
        f"'{bucket.measure}', '{bucket.label}', {bucket.count_column}"
        for bucket in BUCKETS
    )
    return (
        sum_bucket_counts(
            length_bucket_counts(summarize_sessions(read_actions(spark, data_dir)))
        )
        .withColumnRenamed("session_count", "total_sessions")
        .selectExpr(
            f"stack({len(BUCKETS)}, {stack_args}) as (measure, bucket, session_count)",
            "total_sessions",
        )
    )


def hourly_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per start hour, with each hour's share of the daily total."""
    hourly_counts = (
        summarize_sessions(read_actions(spark, data_dir))
        .filter("start_second is not null")
        .groupBy(floor_to(F.col("start_second"), HOUR).alias("hour"))
        .agg(F.count("*").alias("hour_sessions"))
        .withColumns(
            {
                "date_hour": format_date_hour(F.col("hour")),
                "start_day": format_date(F.col("hour")),
            }
        )
        .select("date_hour", "start_day", "hour_sessions")
    )
    with_totals = hourly_counts.withColumn(
        "day_sessions", F.sum("hour_sessions").over(Window.partitionBy("start_day"))
    )
    return with_totals.withColumn("day_share", F.expr("hour_sessions / day_sessions"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak session concurrency, and when it was first reached, for each hour with activity.

    Each session emits +1 at its first second and -1 after its last. These deltas are summed per
    second, accumulated within each hour, and offset by the concurrency at the start of that hour.
    """
    session_hours = (
        filter_valid_times(read_actions(spark, data_dir).filter(has_session()))
        .groupBy("session_id", floor_to(F.col("second"), HOUR).alias("hour"))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    by_session = Window.partitionBy("session_id")
    deltas = materialize(
        session_hours.withColumns(
            {
                "start": F.min("first").over(by_session),
                "end": F.max("last").over(by_session),
            }
        )
        .selectExpr(
            "stack(3, hour, 0, true, first, int(first = start), false, last + 1, -int(last = end), false)"
            " as (second, change, active)"
        )
        .filter("active or change <> 0")
        .groupBy("second")
        .agg(F.sum("change").alias("change"), F.max("active").alias("active"))
        .withColumn("hour", floor_to(F.col("second"), HOUR))
    )
    hourly_stats = (
        deltas.withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
        )
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            F.max("active").alias("active"),
            F.max("rise").alias("rise"),
            F.expr("min_by(second, (-rise, second)) as peak_second"),
        )
    )
    # This window is not partitioned, but it runs over only one row per hour.
    initial_concurrency = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    return (
        hourly_stats.withColumn("peak_sessions", initial_concurrency + F.col("rise"))
        .filter("active")
        .withColumns(
            {
                "date_hour": format_date_hour(F.col("hour")),
                "peak_time": format_timestamp(F.col("peak_second")),
            }
        )
        .select("date_hour", "peak_sessions", "peak_time")
    )


def segment_session_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sessions, users, ordering sessions and mean lengths by sex, age decade and city.

    A null dimension marks a subtotal; missing attributes are reported as `unknown`. Sessions are pre-aggregated
    per user to avoid join skew. User counts are additive because each user belongs to exactly one segment.
    """
    measures = [
        "session_count",
        "user_count",
        "ordering_sessions",
        "visit_length",
        "step_length",
    ]
    dimensions = ["sex", "age_decade", "city"]
    sessions = summarize_sessions(
        read_actions(spark, data_dir), F.max(is_order()).alias("ordered")
    )
    user_totals = sessions.groupBy("user_id").agg(
        F.count("*").alias("session_count"),
        F.lit(1).alias("user_count"),
        F.count_if("ordered").alias("ordering_sessions"),
        F.sum("visit_length").alias("visit_length"),
        F.sum("step_length").alias("step_length"),
    )
    segments = read_users(spark, data_dir, "sex", "age", "city").selectExpr(
        "user_id",
        "coalesce(nullif(sex, ''), 'unknown') as sex",
        "if(age >= 0, string(age - age % 10), 'unknown') as age_decade",
        "coalesce(nullif(city, ''), 'unknown') as city",
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    segment_totals = (
        user_totals.join(segments, "user_id").groupBy(*dimensions).agg(*sum_exprs)
    )
    return (
        segment_totals.cube(*dimensions)
        .agg(*sum_exprs)
        .filter("session_count > 0")
        .selectExpr(
            *dimensions,
            "session_count",
            "user_count",
            "ordering_sessions",
            "visit_length / session_count as mean_visit_length",
            "step_length / session_count as mean_step_length",
        )
    )
