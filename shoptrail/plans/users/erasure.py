"""Erasure of deleted users' data from stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.frames import estimate_input_bytes, union_all
from shoptrail.functions.actions import has_session
from shoptrail.operators.bloom import bloom_prefilter
from shoptrail.operators.joins import lookup_join
from shoptrail.plans.loading.merges import get_latest_user_changes
from shoptrail.runtime import broadcast_limit, run_in_parallel
from shoptrail.sources.progress import CheckpointStore, fingerprint_tables
from shoptrail.sources.schemas import ACTION_SCHEMA
from shoptrail.sources.scratch import materialize, resolve_output_folder, release
from shoptrail.sources.tables import (
    encode_date_partition,
    isin_null_safe,
    read_parquet_or_empty,
    read_table,
    overwrite_table,
    decode_date_partition,
    rewrite_partitions,
)

_LOG = "user_visit_action"
_CHANGES = "user_info_change"
_ACCOUNT_TABLES = ("user_info", _CHANGES)
_TABLES = (_LOG, *_ACCOUNT_TABLES)
_IS_GUEST = "coalesce(user_id, 0) = 0"


def deleted_user_erasure(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Erase users whose latest change is a delete from stored copies of the action, user and change tables.

    Guest actions in any of those users' sessions are also erased. Only affected date partitions are
    rewritten, and `erasure_receipt` records the number of rows removed from each table. An interrupted
    run resumes from its checkpoint; if the input has changed, the job restarts from fresh copies.
    Returns the remaining actions.
    """
    erasure = _Erasure(spark, data_dir, resolve_output_folder(spark, output_dir))
    checkpoint_store = CheckpointStore(spark, f"{erasure.folder}/_erasure/progress")
    fingerprint = fingerprint_tables(spark, data_dir, *_TABLES)
    checkpoint = checkpoint_store.latest()
    if checkpoint.get("inputs") != fingerprint:
        checkpoint_store.write(checkpoint := {"inputs": fingerprint, "steps_done": 0})
    steps = (erasure.copy, erasure.stage, erasure.publish, erasure.clear_stage)
    for step_index in range(checkpoint["steps_done"], len(steps)):
        steps[step_index]()
        checkpoint_store.write({"inputs": fingerprint, "steps_done": step_index + 1})
    return decode_date_partition(erasure.stored(_LOG)).select(*ACTION_SCHEMA)


class _Erasure:
    """Idempotent erasure steps. No step modifies its own input, so each can be retried after an interruption."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.folder = folder
        self._spark = spark
        self._stage = f"{folder}/_erasure"
        self._given = {name: read_table(spark, data_dir, name) for name in _TABLES}
        self._given[_LOG] = encode_date_partition(self._given[_LOG])

    def stored(self, name: str) -> DataFrame:
        return read_parquet_or_empty(f"{self.folder}/{name}", self._given[name])

    def copy(self) -> None:
        self._store_all(self._given, self.folder)

    def stage(self) -> None:
        """Stage the retained rows of affected tables and partitions, and count removed rows by table and date."""
        deleted = get_latest_user_changes(self.stored(_CHANGES)).filter(
            "op = 'delete' and user_id <> 0"
        )
        users = materialize(deleted.select("user_id"))
        signed_in_counts, guest_counts = _count_actions_to_erase(
            self.stored(_LOG), users
        )

        def count_removed_rows(name: str) -> DataFrame:
            if name == _LOG:
                counts = signed_in_counts.unionByName(guest_counts)
            else:
                deleted_user_rows = lookup_join(
                    self.stored(name), users, "user_id", "left_semi"
                )
                counts = deleted_user_rows.selectExpr(
                    "string(null) as date", "1L as count"
                )
            return counts.groupBy(F.lit(name).alias("table_name"), "date").agg(
                F.sum("count").alias("count")
            )

        overwrite_table(
            union_all(map(count_removed_rows, _TABLES)), f"{self._stage}/losses"
        )
        affected_partitions = self.stored(_LOG).filter(
            isin_null_safe("date", self._touched_dates())
        )
        remaining = {
            name: lookup_join(self.stored(name), users, "user_id", "left_anti")
            for name in _ACCOUNT_TABLES
        }
        remaining[_LOG] = _exclude_erased_actions(
            affected_partitions, users, guest_counts.select("session_id")
        )
        self._store_all(remaining, self._stage)
        release(users, signed_in_counts, guest_counts)

    def publish(self) -> None:
        staged = {
            name: read_parquet_or_empty(f"{self._stage}/{name}", df)
            for name, df in self._given.items()
        }
        rewrite_partitions(
            staged.pop(_LOG), f"{self.folder}/{_LOG}", "date", self._touched_dates()
        )
        table_names = self._spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(_TABLES))).alias("table_name")
        )
        removed_by_table = (
            self._losses()
            .unionByName(table_names, allowMissingColumns=True)
            .groupBy("table_name")
        )
        receipt = removed_by_table.agg(
            F.expr("coalesce(sum(count), 0) as removed_rows")
        )
        self._store_all({**staged, "erasure_receipt": receipt}, self.folder)

    def clear_stage(self) -> None:
        self._store_all(
            {name: df.limit(0) for name, df in self._given.items()}, self._stage
        )

    def _losses(self) -> DataFrame:
        return self._spark.read.schema(
            "table_name string, date string, count bigint"
        ).parquet(f"{self._stage}/losses")

    def _touched_dates(self) -> list[str | None]:
        return [
            row.date
            for row in self._losses().filter(F.col("table_name") == _LOG).collect()
        ]

    def _store_all(self, tables: dict[str, DataFrame], folder: str) -> None:
        def write_table(name: str) -> None:
            # The staged log is scanned once in full, so partitioning by date is deferred until it is published.
            partition_by_date = name == _LOG and folder != self._stage
            overwrite_table(
                tables[name],
                f"{folder}/{name}",
                *(["date"] if partition_by_date else []),
            )

        run_in_parallel(self._spark, *[partial(write_table, name) for name in tables])


def _count_actions_to_erase(
    actions: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count the users' actions and the guest actions in their sessions, by `session_id` and `date`.

    Both results are materialized. Guest actions are aggregated before the join to limit skew, so a
    hot session contributes only one row per date.
    """
    action_keys = actions.select("user_id", "session_id", "date")
    user_actions = lookup_join(
        action_keys, users, "user_id", "left_semi", selective=True
    )
    signed_in_counts = materialize(user_actions.groupBy("session_id", "date").count())
    sessions = signed_in_counts.select("session_id")
    guest_actions = bloom_prefilter(
        action_keys.filter(_IS_GUEST).filter(has_session()), sessions, "session_id"
    )
    guest_counts = (
        guest_actions.groupBy("session_id", "date")
        .count()
        .join(sessions, "session_id", "left_semi")
    )
    return signed_in_counts, materialize(guest_counts)


def _exclude_erased_actions(
    actions: DataFrame, users: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Filter out actions by `users` and guest actions in `sessions`.

    Uses a single scan if `sessions` can be broadcast. Otherwise, guest and signed-in actions are
    scanned and joined separately, so no action is shuffled for both joins.
    """
    if estimate_input_bytes(sessions) <= broadcast_limit(actions.sparkSession):
        erased_sessions = F.broadcast(
            sessions.selectExpr("session_id as erased_session")
        )
        other_actions = lookup_join(actions, users, "user_id", "left_anti")
        return other_actions.join(
            erased_sessions,
            F.expr(f"{_IS_GUEST} and session_id = erased_session"),
            "left_anti",
        )
    guest_actions = lookup_join(
        actions.filter(_IS_GUEST), sessions, "session_id", "left_anti"
    )
    return guest_actions.unionByName(
        lookup_join(actions.filter("user_id <> 0"), users, "user_id", "left_anti")
    )
