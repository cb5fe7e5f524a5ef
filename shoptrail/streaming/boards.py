"""Streaming jobs that maintain counts and leaderboards.

Counts never decrease, so an entry can only enter a leaderboard in a batch that updates its count.
Each leaderboard is therefore computed from just the previous one and the batch's updated counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.frames import cached
from shoptrail.functions.actions import is_search, action_type_counts
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    format_date_hour,
    floor_to,
    format_timestamp,
)
from shoptrail.operators.categories import (
    LEADERBOARD_SIZE,
    COUNT_COLUMNS,
    category_counts,
    leaderboard_order,
)
from shoptrail.operators.ranking import top_overall, top_per_group
from shoptrail.operators.sequences import filter_valid_times
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_actions, read_users
from shoptrail.streaming.runner import StreamJob

_TREND_STEP = 15 * MINUTE


def stream_top_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Maintain the top ten categories in `category_board`, ranked by clicks, then orders, then payments."""
    job = StreamJob(spark, "stream_top_categories", output_dir, every)
    counts = category_counts(job.read(data_dir, "user_visit_action"))
    leaderboard = job.table(
        "category_board", ["category_id"], counts.withColumn("category_rank", F.lit(0))
    )

    def write_batch(updates: DataFrame, batch_name: str) -> None:
        candidates = updates.unionByName(leaderboard.read().drop("category_rank"))
        latest_counts = candidates.groupBy("category_id").agg(
            *[F.max(column).alias(column) for column in COUNT_COLUMNS]
        )
        leaderboard.replace(
            batch_name,
            top_overall(
                latest_counts, leaderboard_order(), LEADERBOARD_SIZE, "category_rank"
            ),
        )

    job.run_batches(counts, write_batch)
    return leaderboard.read()


def stream_trending_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Maintain the top ten search keywords per one-hour window, sliding every 15 minutes, in `keyword_board`."""
    job = StreamJob(spark, "stream_trending_keywords", output_dir, every)
    latest_start = floor_to(F.col("second"), _TREND_STEP)
    counts = (
        filter_valid_times(job.read(data_dir, "user_visit_action").filter(is_search()))
        .withColumn(
            "start",
            F.explode(
                F.array(
                    *[latest_start - offset for offset in range(0, HOUR, _TREND_STEP)]
                )
            ),
        )
        .groupBy("start", "search_keyword")
        .agg(F.count("*").alias("search_count"))
    )
    leaderboard = job.table(
        "keyword_board",
        ["start", "keyword_rank"],
        counts.withColumn("keyword_rank", F.lit(0)),
    )

    def get_top_keywords(df: DataFrame) -> DataFrame:
        return top_per_group(
            df,
            ["start"],
            [F.desc("search_count"), "search_keyword"],
            LEADERBOARD_SIZE,
            "keyword_rank",
        )

    def write_batch(updates: DataFrame, batch_name: str) -> None:
        with cached(get_top_keywords(updates)) as top_updates:
            candidates = top_updates.unionByName(
                leaderboard.read(matching=top_updates.select("start"))
            )
            latest_counts = candidates.groupBy("start", "search_keyword").agg(
                F.max("search_count").alias("search_count")
            )
            leaderboard.upsert(batch_name, get_top_keywords(latest_counts))

    job.run_batches(counts, write_batch)
    window_start = format_timestamp(F.col("start")).alias("window_start")
    return leaderboard.read().select(
        window_start, "search_keyword", "search_count", "keyword_rank"
    )


def stream_hourly_city_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Maintain search, click, order and payment counts per hour and city in `city_traffic`.

    The output table is the job's only state: each batch's counts are added to it exactly once.
    """
    job = StreamJob(spark, "stream_hourly_city_traffic", output_dir, every)
    user_cities = materialize(read_users(spark, data_dir, "city").filter("city <> ''"))
    key_columns = ["date_hour", "city"]
    table = job.table(
        "city_traffic",
        key_columns,
        compute_hourly_city_traffic(read_actions(spark, data_dir), user_cities),
    )

    def write_batch(actions: DataFrame, batch_name: str) -> None:
        with cached(compute_hourly_city_traffic(actions, user_cities)) as deltas:
            table.upsert(
                batch_name,
                _sum_by(
                    deltas.unionByName(
                        table.read(matching=deltas.select(*key_columns))
                    ),
                    key_columns,
                ),
            )

    job.run_batches(job.read(data_dir, "user_visit_action"), write_batch)
    return table.read()


def compute_hourly_city_traffic(
    actions: DataFrame, user_cities: DataFrame
) -> DataFrame:
    """Count actions per hour and city, pre-aggregating by user and hour to limit join skew from hot users."""
    user_hourly_counts = (
        filter_valid_times(actions)
        .groupBy("user_id", floor_to(F.col("second"), HOUR).alias("hour"))
        .agg(F.count("*").alias("action_rows"), *action_type_counts())
    )
    counts_with_city = (
        user_hourly_counts.join(user_cities, "user_id", "left")
        .fillna("unknown", "city")
        .drop("user_id")
    )
    city_hourly_counts = _sum_by(counts_with_city, ["hour", "city"]).withColumnRenamed(
        "hour", "date_hour"
    )
    return city_hourly_counts.withColumn(
        "date_hour", format_date_hour(F.col("date_hour"))
    )


def _sum_by(counts: DataFrame, key_columns: list[str]) -> DataFrame:
    return counts.groupBy(*key_columns).agg(
        *[F.sum(name).alias(name) for name in counts.columns if name not in key_columns]
    )
