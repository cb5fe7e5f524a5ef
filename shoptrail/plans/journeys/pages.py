"""Page navigation reports. Within a session, views are ordered by time and then by page."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_overall
from shoptrail.operators.sequences import (
    session_steps,
    filter_valid_times,
    session_ngrams,
    with_next_step,
)
from shoptrail.sources.tables import read_actions


def count_page_transitions(steps: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate page-level `session_steps` into transition counts and total elapsed `seconds`.

    Every view produces one transition: to the next view's page, or to a null `to_page` if it is the
    session's last. Duplicate views within the same second count as self-transitions.
    """
    return (
        with_next_step(steps)
        .selectExpr(
            *group_keys,
            "item as from_page",
            "stack(2, next_item, 1L, next_second - second, item, copies - 1, 0L) as (to_page, moves, seconds)",
        )
        .filter("moves > 0")
        .groupBy(*group_keys, "from_page", "to_page")
        .agg(F.sum("moves").alias("move_count"), F.sum("seconds").alias("seconds"))
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, share per source page and mean duration of each page-to-page transition."""
    transitions = count_page_transitions(
        session_steps(filter_valid_times(read_actions(spark, data_dir)), "page_id")
    ).filter("to_page is not null")
    return transitions.select(
        "from_page",
        "to_page",
        "move_count",
        (
            F.col("move_count")
            / F.sum("move_count").over(Window.partitionBy("from_page"))
        ).alias("move_share"),
        F.expr("seconds / move_count as mean_seconds"),
    )


def page_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, sessions, entries, exits, bounces (single-view sessions) and bounce rate per page."""
    session_pages = (
        filter_valid_times(
            read_actions(spark, data_dir).filter(
                "session_id is not null and page_id is not null"
            )
        )
        .groupBy("session_id", "page_id")
        .agg(
            F.count("*").alias("views"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
    )
    # Each window partition holds one row per page, regardless of how many views the session has.
    session_window = Window.partitionBy("session_id")
    return (
        session_pages.withColumns(
            {
                "entry": F.min(F.struct("first", "page_id")).over(session_window),
                "exit": F.max(F.struct("last", "page_id")).over(session_window),
                "session_views": F.sum("views").over(session_window),
            }
        )
        .groupBy("page_id")
        .agg(
            F.sum("views").alias("view_count"),
            F.count("*").alias("session_count"),
            F.expr("count_if(entry.page_id = page_id) as entry_count"),
            F.expr("count_if(exit.page_id = page_id) as exit_count"),
            F.expr("count_if(session_views = 1) as bounce_count"),
        )
        .withColumn("bounce_rate", F.try_divide("bounce_count", "entry_count"))
    )


def top_page_paths(
    spark: SparkSession, data_dir: str, *, length: int = 3, limit: int = 100
) -> DataFrame:
    """Return the top paths of `length` pages by session count. Consecutive views of a page are collapsed."""
    page_columns = [f"page_{i + 1}" for i in range(length)]
    paths = (
        session_ngrams(
            session_steps(filter_valid_times(read_actions(spark, data_dir)), "page_id"),
            length,
        )
        .toDF("session_id", *page_columns)
        .groupBy(*page_columns)
        .agg(
            F.count_distinct("session_id").alias("session_count"),
            F.count("*").alias("walk_count"),
        )
    )
    return top_overall(
        paths,
        [F.desc("session_count"), F.desc("walk_count"), *page_columns],
        limit,
        "path_rank",
    )
