"""Data quality checks and cleansing for the action log."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_epoch_seconds, has_session
from shoptrail.functions.numbers import has_bad_entry
from shoptrail.functions.times import format_date, format_timestamp
from shoptrail.operators.sequences import filter_valid_times
from shoptrail.runtime import run_in_parallel
from shoptrail.sources.schemas import ACTION_SCHEMA, ID_LIST_COLUMNS
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.tables import read_actions, read_users, overwrite_table


def clean_actions(actions: DataFrame) -> DataFrame:
    """Deduplicate valid actions, normalize timestamps and set `date` to the event date.

    `copies` holds the number of occurrences of each action in the input.
    """
    content_columns = [
        name for name in ACTION_SCHEMA if name not in ("date", "action_time")
    ]
    return (
        filter_valid_times(actions.filter(has_session()))
        .groupBy("second", *content_columns)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "date": format_date(F.col("second")),
                "action_time": format_timestamp(F.col("second")),
            }
        )
        .select(*ACTION_SCHEMA, "copies")
    )


def unusable_actions(actions: DataFrame) -> DataFrame:
    """Return the original rows rejected by `clean_actions`, each with a rejection `reason`."""
    reason = F.when(~has_session(), "no_session").when(
        action_epoch_seconds().isNull(), "bad_time"
    )
    return actions.withColumn("reason", reason).filter("reason is not null")


def action_cleanse(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated action log to the `clean_action` table, partitioned by date.

    Rows missing a session or a valid timestamp go to `action_quarantine`. A rerun overwrites both tables.
    """
    actions = read_actions(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    cleaned_actions, _ = run_in_parallel(
        spark,
        lambda: overwrite_table(
            clean_actions(actions), f"{output_folder}/clean_action", "date"
        ),
        lambda: overwrite_table(
            unusable_actions(actions), f"{output_folder}/action_quarantine"
        ),
    )
    return cleaned_actions


def action_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per log date for each data quality issue that would distort session analysis."""
    defect_conditions = {
        "no_session_rows": ~has_session(),
        "bad_time_rows": F.col("second").isNull(),
        "misfiled_rows": F.col("second").isNotNull()
        & ~F.col("date").eqNullSafe(format_date(F.col("second"))),
        "bad_list_rows": reduce(
            or_, [has_bad_entry(F.col(name)) for name in ID_LIST_COLUMNS]
        ),
    }
    # Pre-aggregate by user and date to limit join skew: a hot user contributes only one row per day.
    daily_user_counts = (
        read_actions(spark, data_dir)
        .groupBy(*ACTION_SCHEMA)
        .agg(F.count("*").alias("copies"))
        .withColumn("second", action_epoch_seconds())
        .groupBy("date", F.expr("coalesce(user_id, 0) as user_id"))
        .agg(
            F.sum("copies").alias("action_rows"),
            F.expr("sum(copies - 1) as repeated_rows"),
            *[
                F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
                for name, condition in defect_conditions.items()
            ],
        )
    )
    return (
        daily_user_counts.join(
            read_users(spark, data_dir).withColumn("listed", F.lit(True)),
            "user_id",
            "left",
        )
        .groupBy("date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (
                    "action_rows",
                    "repeated_rows",
                    "no_session_rows",
                    "bad_time_rows",
                    "misfiled_rows",
                )
            ],
            F.expr("sum(if(user_id = 0, action_rows, 0)) as guest_rows"),
            F.expr(
                "sum(if(user_id <> 0 and listed is null, action_rows, 0)) as unknown_user_rows"
            ),
            F.sum("bad_list_rows").alias("bad_list_rows"),
        )
    )
