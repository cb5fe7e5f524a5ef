"""Backfill stored daily counts with actions that arrive outside the action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.categories import (
    COUNT_COLUMNS,
    daily_category_counts,
    sum_counts,
)
from shoptrail.operators.uploads import accepted_rows, unpack_uploads
from shoptrail.plans.loading.uploads import unseen_payloads
from shoptrail.runtime import run_in_parallel
from shoptrail.sources.keyed import KeyedTable
from shoptrail.sources.progress import iter_incremental_loads
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.sources.tables import (
    append_new_rows,
    read_actions,
    read_parquet_or_empty,
    rewrite_partitions,
)

_KEY_COLUMNS = ["action_day", "category_id"]


def daily_category_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the `daily_category` table, partitioned by day, with the app's uploads.

    Each log file is counted once, and upload counts are keyed by upload ID to prevent double
    counting. Only partitions whose totals differ from the stored ones are overwritten.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/daily_category"

    def update_log_counts() -> DataFrame:
        table = KeyedTable(
            spark,
            f"{path}_logged",
            _KEY_COLUMNS,
            _daily_counts(read_actions(spark, data_dir)).schema,
        )
        for load in iter_incremental_loads(
            spark, data_dir, table, f"{path}_logged/_input"
        ):
            counts = _daily_counts(load.actions)
            if not load.starts_over:
                counts = sum_counts(counts.unionByName(table.read()), *_KEY_COLUMNS)
            table.replace(load.name, counts)
        return table.read().withColumn("uploaded_count", F.expr("0L"))

    def update_upload_counts() -> DataFrame:
        with unseen_payloads(spark, data_dir, f"{path}_seen_upload") as payloads:
            incoming_counts = _daily_counts(
                accepted_rows(unpack_uploads(payloads)), "upload_id"
            )
            counts = append_new_rows(
                incoming_counts, f"{path}_uploaded", ["upload_id", *_KEY_COLUMNS]
            )
        return counts.drop("upload_id").withColumn(
            "uploaded_count", F.expr(" + ".join(COUNT_COLUMNS))
        )

    log_counts, upload_counts = run_in_parallel(
        spark, update_log_counts, update_upload_counts
    )
    sum_exprs = [F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "uploaded_count")]
    totals = materialize(
        log_counts.unionByName(upload_counts).groupBy(*_KEY_COLUMNS).agg(*sum_exprs)
    )
    row_occurrences = (
        totals.unionByName(read_parquet_or_empty(path, totals))
        .groupBy(*totals.columns)
        .count()
    )
    changed_days = [
        row.action_day
        for row in row_occurrences.filter("count = 1")
        .select("action_day")
        .distinct()
        .collect()
    ]
    rewrite_partitions(totals, path, "action_day", changed_days)
    return read_parquet_or_empty(path, totals)


def _daily_counts(actions: DataFrame, *group_keys: str) -> DataFrame:
    return daily_category_counts(actions, *group_keys).withColumn(
        "action_day", F.col("action_day").cast("string")
    )
