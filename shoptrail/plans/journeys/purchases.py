"""Purchase reports: funnels, conversion rates, payment delays and repeat orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import (
    has_session,
    is_click,
    is_order,
    is_payment,
    is_search,
    is_signed_in,
)
from shoptrail.functions.times import seconds_to_date, format_date, format_timestamp
from shoptrail.operators.categories import category_counts, explode_mentions, sum_counts
from shoptrail.operators.sequences import (
    fill_as_of,
    with_time_slice,
    filter_valid_times,
)
from shoptrail.sources.tables import read_actions


def extract_product_sales(actions: DataFrame) -> DataFrame:
    """Return one row per product in each order or payment that has a session and a valid `second`."""
    sales = actions.filter(
        has_session()
        & F.expr("order_product_ids is not null or pay_product_ids is not null")
    )
    return explode_mentions(
        filter_valid_times(sales), "product", ["session_id", "second"], clicks=False
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per start day at each stage of the ordered funnel: search, click, order, payment.

    Each time slice of a session is aggregated to the distinct seconds at which each stage's action occurs,
    so the data held per session scales with its duration rather than its row count.
    """
    stages = {
        "searched": is_search(),
        "clicked": is_click(),
        "ordered": is_order(),
        "paid": is_payment(),
    }
    slices = (
        with_time_slice(
            filter_valid_times(read_actions(spark, data_dir).filter(has_session()))
        )
        .groupBy("session_id", "slice")
        .agg(
            F.min("second").alias("started"),
            *[
                F.collect_set(F.when(condition, F.col("second"))).alias(stage)
                for stage, condition in stages.items()
            ],
        )
    )
    for stage, previous_stage in zip(stages, ["started", *stages]):
        earliest_second = F.expr(
            f"array_min(filter({stage}, second -> second >= {previous_stage}))"
        )
        slices = slices.withColumn(
            stage, F.min(earliest_second).over(Window.partitionBy("session_id"))
        )
    return (
        slices.groupBy("session_id")
        .agg(*[F.min(name).alias(name) for name in ["started", *stages]])
        .groupBy(format_date(F.col("started")).alias("start_day"))
        .agg(
            F.count("*").alias("session_count"),
            *[F.count(stage).alias(stage) for stage in stages],
        )
    )


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session-level click-to-order and order-to-payment conversion rates per category."""
    return (
        category_counts(
            read_actions(spark, data_dir).filter(has_session()), "session_id"
        )
        .filter("click_count > 0")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("click_sessions"),
            F.expr("count_if(order_count > 0) as order_sessions"),
            F.expr("count_if(order_count > 0 and pay_count > 0) as pay_sessions"),
        )
        .withColumn("order_rate", F.expr("order_sessions / click_sessions"))
        .withColumn("pay_rate", F.try_divide("pay_sessions", "order_sessions"))
    )


def order_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ordered product to its next payment in the session. Payment time and delay are null if unpaid."""
    counts_per_second = sum_counts(
        extract_product_sales(read_actions(spark, data_dir)),
        "session_id",
        "product_id",
        "second",
    )
    payments = counts_per_second.withColumn(
        "paid_second", F.expr("if(pay_count > 0, second, null)")
    )
    return (
        fill_as_of(
            payments, ["session_id", "product_id"], "paid_second", look_ahead=True
        )
        .filter("order_count > 0")
        .select(
            "session_id",
            format_timestamp(F.col("second")).alias("order_time"),
            "product_id",
            format_timestamp(F.col("paid_second")).alias("paid_time"),
            F.expr("paid_second - second as delay_seconds"),
        )
    )


def category_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each category's buyers reorder on a later day, and the mean days between order dates."""
    orders = filter_valid_times(
        read_actions(spark, data_dir).filter(is_order() & is_signed_in())
    )
    return (
        explode_mentions(orders, "category", ["user_id", "second"], clicks=False)
        .filter("order_count > 0")
        .select("category_id", "user_id", seconds_to_date(F.col("second")).alias("day"))
        .distinct()
        .groupBy("category_id", "user_id")
        .agg(
            F.expr("count(*) - 1 as repeats"),
            F.datediff(F.max("day"), F.min("day")).alias("days"),
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("buyers"),
            F.expr("count_if(repeats > 0) as repeat_buyers"),
            F.expr("count_if(repeats > 0) / count(*) as repeat_rate"),
            F.try_divide(F.sum("days"), F.sum("repeats")).alias("mean_days_between"),
        )
    )
