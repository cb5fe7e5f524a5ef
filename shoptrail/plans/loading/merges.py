"""Incremental merges into stored tables. Every job can be safely interrupted and rerun."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sessions import roll_up_sessions, session_report_columns
from shoptrail.sources.keyed import KeyedTable
from shoptrail.sources.progress import (
    LoadBatch,
    fingerprint_tables,
    iter_incremental_loads,
)
from shoptrail.sources.schemas import PROFILE_SCHEMA
from shoptrail.sources.scratch import materialize, resolve_output_folder, release
from shoptrail.sources.tables import read_actions, read_table, read_users

_SESSION_MERGE_EXPRS = {
    "user_id": "coalesce(least(nullif(new.user_id, 0), nullif(old.user_id, 0)), 0)",
    "start_second": "least(new.start_second, old.start_second)",
    "end_second": "greatest(new.end_second, old.end_second)",
    "step_length": "new.step_length + coalesce(old.step_length, 0)",
    "keywords": "coalesce(array_union(new.keywords, old.keywords), new.keywords)",
    "categories": "coalesce(array_union(new.categories, old.categories), new.categories)",
    "dates": "coalesce(array_union(new.dates, old.dates), new.dates)",
}


def get_latest_user_changes(changes: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest change per user, breaking ties by highest `change_id`.

    Snapshot rows have no timestamp, so any change takes precedence over them.
    """
    latest_first = [F.desc_nulls_last("changed_at"), F.desc("change_id"), *tie_breakers]
    return top_per_group(changes, ["user_id"], latest_first, 1, "rank").drop("rank")


def read_user_snapshot_as_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `user_info` snapshot in the change log schema, as rows that precede all logged changes."""
    empty_changes = read_table(spark, data_dir, "user_info_change").limit(0)
    return empty_changes.unionByName(
        read_users(spark, data_dir, *PROFILE_SCHEMA), allowMissingColumns=True
    )


def get_snapshot_load_name(
    spark: SparkSession, data_dir: str, table: KeyedTable
) -> str | None:
    """Return the load name for the `user_info` snapshot, or None if it matches the last snapshot loaded."""
    suffix = f"-export-{fingerprint_tables(spark, data_dir, 'user_info')}"
    snapshot_loads = [name for name in table.loads if "-export-" in name]
    return (
        None
        if snapshot_loads and snapshot_loads[-1].endswith(suffix)
        else f"{len(table.loads)}{suffix}"
    )


def split_changes_into_loads(changes: DataFrame, loads: int) -> Iterator[DataFrame]:
    """Split the change log into at most `loads` batches by `change_id` range."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // loads + 1
        for start_id in range(min_id, max_id + 1, range_size):
            yield changes.filter(
                F.col("change_id").between(
                    start_id, min(start_id + range_size - 1, max_id)
                )
            )


def merge_user_changes(table: KeyedTable, name: str, changes: DataFrame) -> None:
    """Upsert a batch of changes into the user table, writing only rows that are new or supersede a stored row.

    Deleted users are retained as tombstones (`op` = 'delete'), so that an older, late-arriving
    change cannot restore them.
    """
    existing = table.read(matching=changes.select("user_id").distinct()).withColumn(
        "is_new", F.lit(False)
    )
    candidates = existing.unionByName(changes.withColumn("is_new", F.lit(True)))
    updates = materialize(
        get_latest_user_changes(candidates, "is_new").filter("is_new")
    )
    if not updates.isEmpty():
        table.upsert(name, updates)
    release(updates)


def user_info_merge(
    spark: SparkSession, data_dir: str, *, loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the `current_user` table in batches.

    The merge is idempotent and independent of how changes are ordered or batched. A new `user_info`
    snapshot replaces the previous one, and changes already merged still take precedence over it.
    """
    changes = read_table(spark, data_dir, "user_info_change")
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/current_user",
        ["user_id"],
        changes.schema,
    )
    if name := get_snapshot_load_name(spark, data_dir, table):
        applied_changes = table.read().filter("change_id is not null")
        table.replace(
            name,
            get_latest_user_changes(
                applied_changes.unionByName(
                    read_user_snapshot_as_changes(spark, data_dir)
                )
            ),
        )
    for load in split_changes_into_loads(changes, loads):
        merge_user_changes(table, f"{len(table.loads)}-changes", load)
    users = table.read().filter("op is distinct from 'delete'")
    return users.selectExpr("user_id", *PROFILE_SCHEMA, "change_id as last_change_id")


def build_session_states(actions: DataFrame) -> DataFrame:
    """Aggregate actions into mergeable session states, keeping lists as arrays and tracking distinct log dates."""
    return roll_up_sessions(actions, sets={"dates": "date"})


def merge_sessions(table: KeyedTable, load: LoadBatch) -> None:
    """Merge a batch of actions into a table of `build_session_states` rows, skipping load names already applied."""
    if load.starts_over:
        table.replace(load.name, build_session_states(load.actions))
    elif load.name not in table.loads:
        incoming = materialize(build_session_states(load.actions))
        existing = table.read(matching=incoming.select("session_id"))
        joined = incoming.alias("new").join(existing.alias("old"), "session_id", "left")
        merged_columns = [
            F.expr(sql).alias(column) for column, sql in _SESSION_MERGE_EXPRS.items()
        ]
        table.upsert(load.name, joined.select("session_id", *merged_columns))
        release(incoming)


def session_incremental_merge(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new log files into the `current_session` table, a few log dates per batch.

    Each batch reads only its own rows and extends the sessions from earlier batches. Late-arriving rows
    count under their log date. If a previously merged file has been modified or deleted, the table is
    fully rebuilt from the current log.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/current_session"
    table = KeyedTable(
        spark,
        path,
        ["session_id"],
        build_session_states(read_actions(spark, data_dir)).schema,
    )
    for load in iter_incremental_loads(spark, data_dir, table, f"{path}/_input", loads):
        merge_sessions(table, load)
    return table.read().select(
        *session_report_columns(), F.size("dates").cast("bigint").alias("filed_days")
    )
