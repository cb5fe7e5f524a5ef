"""Category and product leaderboards, ranked by clicks, then orders, then payments."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session, is_click
from shoptrail.operators.categories import (
    LEADERBOARD_SIZE,
    COUNT_COLUMNS,
    category_counts,
    daily_category_counts,
    leaderboard_order,
    explode_mentions,
    sum_counts,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_per_group, with_global_row_number
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.sources.tables import read_actions, read_users


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and rank of every category with at least one click, order or payment."""
    return with_global_row_number(
        category_counts(read_actions(spark, data_dir)),
        leaderboard_order(),
        "category_rank",
    )


def daily_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories per day, with their ranks on the previous day."""
    category_window = Window.partitionBy("category_id").orderBy("action_day")
    has_previous_day = F.lag("action_day").over(category_window) == F.date_sub(
        "action_day", 1
    )
    return (
        daily_category_counts(read_actions(spark, data_dir))
        .withColumn(
            "category_rank",
            F.row_number().over(
                Window.partitionBy("action_day").orderBy(*leaderboard_order())
            ),
        )
        .withColumn(
            "previous_rank",
            F.when(has_previous_day, F.lag("category_rank").over(category_window)),
        )
        .filter(F.col("category_rank") <= LEADERBOARD_SIZE)
        .withColumn("action_day", F.col("action_day").cast("string"))
    )


def city_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories per city. All of a session's actions are attributed to its user's city."""
    actions = read_actions(spark, data_dir).filter(has_session())
    user_cities = read_users(spark, data_dir, "city").filter("city <> ''")
    session_cities = lookup_join(
        summarize_sessions(actions).select("session_id", "user_id"),
        user_cities,
        "user_id",
    )
    # Pre-aggregate to limit join skew: a hot session contributes only one row per category.
    counts_with_city = category_counts(actions, "session_id").join(
        session_cities, "session_id"
    )
    city_counts = sum_counts(counts_with_city, "city", "category_id")
    return top_per_group(
        city_counts, ["city"], leaderboard_order(), LEADERBOARD_SIZE, "category_rank"
    )


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category.

    A product belongs to every category under which it was clicked. An order's product and category lists
    may not align by position, so a product's orders and payments count toward each of its categories.
    """
    actions = read_actions(spark, data_dir)
    clicks = (
        actions.filter(is_click() & F.col("click_product_id").isNotNull())
        .groupBy(
            F.col("click_category_id").alias("category_id"),
            F.col("click_product_id").alias("product_id"),
        )
        .agg(F.count("*").alias("click_count"))
    )
    sales = sum_counts(
        explode_mentions(actions, "product", clicks=False), "product_id"
    ).drop("click_count")
    products = (
        clicks.join(sales, "product_id", "left")
        .fillna(0)
        .select("category_id", "product_id", *COUNT_COLUMNS)
    )
    return top_per_group(
        products,
        ["category_id"],
        leaderboard_order("product_id"),
        LEADERBOARD_SIZE,
        "product_rank",
    )


def category_today_vs_yesterday(
    spark: SparkSession, data_dir: str, *, day: str | None = None
) -> DataFrame:
    """Report the day-over-day change in clicks per category. `day` defaults to the current date."""
    return compare_clicks_with_previous_day(
        read_actions(spark, data_dir), datetime.date.fromisoformat(day) if day else None
    )


def compare_clicks_with_previous_day(
    actions: DataFrame, day: datetime.date | None = None
) -> DataFrame:
    """Compare clicks per category on `day` (default: today) and the previous day, using the `date` column."""
    day = day or datetime.date.today()
    today = day.isoformat()
    yesterday = (day - datetime.timedelta(days=1)).isoformat()
    return (
        actions.filter(is_click() & F.col("date").isin(today, yesterday))
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(
            F.lit(today).alias("today"),
            F.lit(yesterday).alias("yesterday"),
            F.count_if(F.col("date") == today).alias("clicks_today"),
            F.count_if(F.col("date") == yesterday).alias("clicks_yesterday"),
        )
        .withColumn("click_change", F.expr("clicks_today - clicks_yesterday"))
        .withColumn("change_ratio", F.try_divide("click_change", "clicks_yesterday"))
    )
