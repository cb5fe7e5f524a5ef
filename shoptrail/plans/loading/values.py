"""Normalization of timestamp strings and id lists in the action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_epoch_seconds, is_order
from shoptrail.functions.numbers import (
    join_with_commas,
    list_ids,
    numeric_entries,
    strip_end_commas,
)
from shoptrail.functions.times import (
    DAY,
    format_date_hour,
    format_date,
    format_timestamp,
)
from shoptrail.sources.schemas import ID_LIST_COLUMNS
from shoptrail.sources.tables import read_actions


def action_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each raw `action_time` to its normalized timestamp, date, hour key and previous date."""
    epoch_seconds = F.col("second")
    return (
        read_actions(spark, data_dir)
        .filter("action_time is not null")
        .groupBy("action_time")
        .agg(F.count("*").alias("action_rows"))
        .withColumn("second", action_epoch_seconds())
        .select(
            "action_time",
            "action_rows",
            epoch_seconds.isNotNull().alias("is_valid"),
            format_timestamp(epoch_seconds).alias("standard_time"),
            format_date(epoch_seconds).alias("action_day"),
            format_date_hour(epoch_seconds).alias("date_hour"),
            format_date(epoch_seconds - DAY).alias("previous_day"),
        )
    )


def id_list_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each raw order or payment id list to its trimmed string and cleaned ids."""
    return (
        read_actions(spark, data_dir)
        .filter(" or ".join(f"{name} is not null" for name in ID_LIST_COLUMNS))
        .unpivot([], list(ID_LIST_COLUMNS), "list_column", "raw_list")
        .filter("raw_list is not null")
        .groupBy("list_column", "raw_list")
        .agg(F.count("*").alias("action_rows"))
        .withColumn("ids", list_ids(F.col("raw_list")))
        .withColumns(
            {
                "trimmed_list": strip_end_commas(F.col("raw_list")),
                "clean_list": join_with_commas(F.col("ids")),
                "id_count": F.size("ids"),
            }
        )
        .drop("ids")
    )


def flatten_map_filter(
    spark: SparkSession, data_dir: str, *, factor: int = 3, threshold: int = 10
) -> DataFrame:
    """Explode order category ids, multiply by `factor`, and keep results above `threshold` that fit in 64 bits."""
    return (
        read_actions(spark, data_dir)
        .filter(is_order())
        .select(
            F.explode(numeric_entries(F.col("order_category_ids"))).alias(
                "element_value"
            )
        )
        .withColumn("scaled_value", F.try_multiply("element_value", F.lit(factor)))
        .filter(F.col("scaled_value") > threshold)
    )
