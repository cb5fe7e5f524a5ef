"""Jobs that compute one result table for every runnable task.

Each job overwrites those tasks' rows in the table under `output_dir` and preserves other tasks' rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.plans.tasks.analysis import Analysis
from shoptrail.plans.tasks.groups import TaskGroup, run_report_for_all_tasks
from shoptrail.plans.tasks.matching import get_matching_sessions
from shoptrail.plans.tasks.sampling import DEFAULT_SEED, hour_quotas
from shoptrail.sources.results import FolderResults
from shoptrail.sources.scratch import materialize, resolve_output_folder


def session_aggr_stat(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute each task's session count and the share of sessions in each visit-length and step-length bucket.

    Shares have two decimal places. Zero-length visits fall in no bucket, so visit shares may sum to less than 1.
    """
    return _publish(
        spark, data_dir, output_dir, "session_aggr_stat", Analysis.length_shares
    )


def top_categories(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute each task's top ten categories, ranked by clicks, then orders, then payments."""
    return _publish(
        spark, data_dir, output_dir, "top10_category", Analysis.top_categories
    )


def top_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the top ten sessions by click count for each of a task's top ten categories."""
    return _publish(spark, data_dir, output_dir, "top10_session", Analysis.top_sessions)


def top_session_detail(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the in-range actions of each task's top sessions, once even if a session ranks in several categories.

    Overwrites all of a task's rows in `session_detail`, including those of its sampled sessions. To keep
    both in one output directory, use `run_task` or `run_all_tasks`.
    """
    return _publish(
        spark, data_dir, output_dir, "session_detail", Analysis.top_session_detail
    )


def extract_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and sampling quota per task and start hour."""
    quotas = run_report_for_all_tasks(
        spark,
        data_dir,
        lambda group: hour_quotas(get_matching_sessions(spark, data_dir, group)),
    )
    return quotas.select(
        "task_id",
        "date_hour",
        "hour_sessions",
        "day_sessions",
        "days",
        "per_day",
        "quota",
    )


def session_random_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None
) -> DataFrame:
    """Randomly sample up to 100 sessions per task, stratified by hour in proportion to traffic.

    The sample is deterministic for a given seed. `slot` numbers the sampled sessions within each hour.
    """
    store = FolderResults(spark, resolve_output_folder(spark, output_dir))

    def publish_sample(group: TaskGroup) -> DataFrame:
        analysis = Analysis.of(spark, data_dir, group).stored()
        sample = materialize(analysis.describe(analysis.sample(seed)))
        store.replace("session_random_extract", group.ids, sample)
        return sample

    return run_report_for_all_tasks(spark, data_dir, publish_sample)


def session_detail_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None
) -> DataFrame:
    """Write every action of each task's sampled sessions for replay, and return the stored row counts.

    Overwrites all of a task's rows in `session_detail`, including those of its top sessions. To keep
    both in one output directory, use `run_task` or `run_all_tasks`.
    """
    store = FolderResults(spark, resolve_output_folder(spark, output_dir))

    def publish_detail(group: TaskGroup) -> DataFrame:
        analysis = Analysis.of(spark, data_dir, group).stored()
        sample = materialize(analysis.sample(seed))
        store.replace("session_detail", group.ids, analysis.detail(sample))
        return (
            analysis.stored_actions(store, sample)
            .groupBy(*sample.columns)
            .agg(
                F.count("*").alias("detail_rows"),
                F.count("click_category_id").alias("click_rows"),
            )
        )

    return run_report_for_all_tasks(spark, data_dir, publish_detail)


def _publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    report_fn: Callable[[Analysis], DataFrame],
) -> DataFrame:
    store = FolderResults(spark, resolve_output_folder(spark, output_dir))

    def publish_group(group: TaskGroup) -> DataFrame:
        store.replace(table, group.ids, report_fn(Analysis.of(spark, data_dir, group)))
        return store.read(table, group.ids)

    return run_report_for_all_tasks(spark, data_dir, publish_group)
