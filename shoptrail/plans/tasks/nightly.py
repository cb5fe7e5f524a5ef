"""Nightly pipeline from raw inputs through clean tables to results for every task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.frames import ObservedCount
from shoptrail.operators.uploads import accepted_rows, rejected_rows, unpack_uploads
from shoptrail.plans.loading.merges import (
    get_latest_user_changes,
    read_user_snapshot_as_changes,
)
from shoptrail.plans.loading.quality import clean_actions, unusable_actions
from shoptrail.plans.loading.uploads import read_payloads
from shoptrail.plans.tasks.analysis import Analysis
from shoptrail.plans.tasks.groups import TaskGroup, run_report_for_all_tasks
from shoptrail.plans.tasks.params import parse_tasks
from shoptrail.plans.tasks.runs import result_digest
from shoptrail.plans.tasks.sampling import DEFAULT_SEED
from shoptrail.runtime import run_in_parallel
from shoptrail.sources.results import FolderResults
from shoptrail.sources.schemas import ACTION_SCHEMA, PROFILE_SCHEMA
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.sources.tables import (
    read_actions,
    read_table,
    overwrite_table,
    table_path,
)


def raw_to_task_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the action log, uploads and user data, run every task on them, and return a digest of the results.

    Actions (partitioned by date) and current users are written to `clean`, which other jobs can use
    as their data directory. Invalid rows go to `quarantine` and non-runnable tasks to `rejected_task`,
    each with a rejection reason. Every table is overwritten, so a restart or a rerun with additional
    input produces the same result as a fresh run.
    """
    output_root = resolve_output_folder(spark, output_dir)
    clean_dir = f"{output_root}/clean"
    store = FolderResults(spark, output_root)
    rejected_tasks = parse_tasks(read_table(spark, data_dir, "analysis_task")).filter(
        "not runnable"
    )
    run_in_parallel(
        spark,
        lambda: _store_actions(
            spark,
            data_dir,
            table_path(clean_dir, "user_visit_action"),
            f"{output_root}/quarantine",
        ),
        lambda: overwrite_table(
            _read_current_users(spark, data_dir), table_path(clean_dir, "user_info")
        ),
        lambda: overwrite_table(
            rejected_tasks.select("task_id", "reason"), f"{output_root}/rejected_task"
        ),
    )

    def publish_reports(group: TaskGroup) -> DataFrame:
        if group.tasks:
            Analysis.of(spark, clean_dir, group).stored().publish(store, seed)
        return result_digest(spark, store, group)

    return run_report_for_all_tasks(spark, data_dir, publish_reports)


def _store_actions(
    spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str
) -> None:
    """Write logged and uploaded actions to the clean and quarantine tables, and fail if row counts do not reconcile."""
    logged = read_actions(spark, data_dir)
    uploaded = materialize(unpack_uploads(read_payloads(spark, data_dir)))
    valid_actions = clean_actions(
        logged.unionByName(accepted_rows(uploaded).select(*ACTION_SCHEMA))
    )
    upload_metric = ObservedCount()
    quarantine_metric = ObservedCount()
    clean_metric = ObservedCount("copies")
    rejected = rejected_rows(upload_metric.watch(uploaded))
    invalid_uploads = rejected.withColumnRenamed("status", "reason").withColumn(
        "source", F.lit("upload")
    )
    invalid_log_rows = unusable_actions(logged).withColumn("source", F.lit("log"))
    invalid_actions = invalid_log_rows.unionByName(
        invalid_uploads, allowMissingColumns=True
    )
    *_, log_count = run_in_parallel(
        spark,
        lambda: overwrite_table(valid_actions, clean_path, "date", total=clean_metric),
        lambda: overwrite_table(
            invalid_actions, quarantine_path, total=quarantine_metric
        ),
        # This count reads only file footers, which is cheaper than observing the log's wide rows.
        logged.count,
    )
    clean_count = clean_metric.value()
    quarantine_count = quarantine_metric.value()
    input_count = log_count + upload_metric.value()
    if clean_count + quarantine_count != input_count:
        raise RuntimeError(
            f"{input_count} actions arrived, but {clean_count} are clean and {quarantine_count} in quarantine"
        )


def _read_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "user_info_change").unionByName(
        read_user_snapshot_as_changes(spark, data_dir)
    )
    return (
        get_latest_user_changes(history)
        .filter("op is distinct from 'delete'")
        .select("user_id", *PROFILE_SCHEMA)
    )
