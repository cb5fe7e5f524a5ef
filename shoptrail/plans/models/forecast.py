"""Hourly click forecasts by category."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click
from shoptrail.functions.times import HOUR, format_date_hour, start_of_day
from shoptrail.operators.sequences import filter_valid_times
from shoptrail.plans.models import DEFAULT_TEST_FROM
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions


def category_click_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: str = DEFAULT_TEST_FROM,
    days: int = 4,
    history_days: int = 10,
) -> DataFrame:
    """Return forecast and actual hourly clicks per category for `days` days starting at `test_from`.

    The forecast is the product of the shop's median daily clicks, the category's share of clicks and
    the hour-of-day share. All three are estimated from the `history_days` before `test_from`. Using
    the median keeps a promotional spike from being mistaken for a trend.
    """
    hour_offset = F.floor((F.col("second") - start_of_day(test_from)) / HOUR).alias(
        "hour"
    )
    clicks = filter_valid_times(read_actions(spark, data_dir).filter(is_click()))
    hourly_clicks = materialize(
        clicks.groupBy(
            F.col("click_category_id").alias("category_id"), hour_offset
        ).count()
    )
    is_recent = F.col("hour").between(-24 * history_days, -1)
    factors = _compute_hourly_factors(
        dict(hourly_clicks.filter(is_recent).groupBy("hour").sum("count").collect()),
        history_days,
    )

    recent_clicks = F.sum(F.when(is_recent, F.col("count")).otherwise(0)).alias(
        "recent_clicks"
    )
    categories = (
        hourly_clicks.filter("hour < 0").groupBy("category_id").agg(recent_clicks)
    )
    forecast_grid = categories.withColumn(
        "hour", F.expr(f"explode(sequence(0L, {24 * days - 1}L))")
    )
    return forecast_grid.join(hourly_clicks, ["category_id", "hour"], "left").select(
        "category_id",
        format_date_hour(start_of_day(test_from) + F.col("hour") * HOUR).alias(
            "date_hour"
        ),
        F.expr("coalesce(count, 0) as actual_clicks"),
        (F.col("recent_clicks") * F.lit(factors)[F.col("hour") % 24]).alias(
            "forecast_clicks"
        ),
    )


def _compute_hourly_factors(
    clicks_by_hour: dict[int, int], history_days: int
) -> list[float]:
    """Return the expected clicks per historical click for each hour of the day."""
    history = np.array(
        [clicks_by_hour.get(hour, 0) for hour in range(-24 * history_days, 0)]
    ).reshape(-1, 24)
    if not history.any():
        return [0.0] * 24
    # Exclude days with no clicks, which are assumed to predate the log.
    median_daily_clicks = np.median(history.sum(axis=1)[history.any(axis=1)])
    return (
        median_daily_clicks / history.sum() * history.sum(axis=0) / history.sum()
    ).tolist()
