"""Streaming jobs that incrementally update session aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import keyword
from shoptrail.functions.times import MINUTE, floor_to, format_timestamp
from shoptrail.operators.sessions import (
    action_aggregates,
    length_bucket_counts,
    session_actions,
    session_report_columns,
    sum_bucket_counts,
)
from shoptrail.plans.journeys.purchases import extract_product_sales
from shoptrail.plans.tasks.groups import read_task
from shoptrail.plans.tasks.lengths import length_shares
from shoptrail.plans.tasks.matching import (
    filter_sessions,
    filter_users,
    compute_session_partials,
)
from shoptrail.sources.results import FolderResults
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_table
from shoptrail.streaming.runner import StreamJob


def stream_session_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one row per session in `live_session`. Each batch upserts the sessions it changed."""
    job = StreamJob(spark, "stream_session_rollup", output_dir, every)
    sessions = (
        session_actions(job.read(data_dir, "user_visit_action"))
        .groupBy("session_id")
        .agg(
            *action_aggregates(),
            F.collect_set(keyword()).alias("keywords"),
            F.collect_set("click_category_id").alias("categories"),
        )
        .select(*session_report_columns())
    )
    table = job.table("live_session", ["session_id"], sessions)
    job.run_batches(
        sessions, lambda updates, batch_name: table.upsert(batch_name, updates)
    )
    return table.read()


def stream_session_aggr_stat(
    spark: SparkSession,
    data_dir: str,
    *,
    task_id: str | int | None = None,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update one task's row in `session_aggr_stat` as actions arrive.

    A new action can move a session to another bucket or user. Each batch therefore retracts the
    previous state of its updated sessions from the counts and adds their new state.
    """
    task_group = read_task(spark, data_dir, task_id)
    job = StreamJob(
        spark,
        "_".join(["stream_session_aggr_stat", *map(str, task_group.ids)]),
        output_dir,
        every,
    )
    results = FolderResults(spark, job.folder)
    if not task_group.tasks:
        return results.read("session_aggr_stat", [])

    def count_by_bucket(states: DataFrame, weight: int) -> DataFrame:
        return length_bucket_counts(
            filter_sessions(task_group.per_task(states)),
            "task_id",
            "user_id",
            weight=weight,
        )

    users = materialize(
        filter_users(read_table(spark, data_dir, "user_info"), task_group)
    )
    sessions = compute_session_partials(
        job.read(data_dir, "user_visit_action"), task_group
    )
    session_table = job.table("session_in_range", ["session_id"], sessions)
    count_table = job.table(
        "length_count",
        ["task_id"],
        sum_bucket_counts(count_by_bucket(session_table.read(), 1), "task_id"),
    )

    def publish_results() -> None:
        results.replace(
            "session_aggr_stat",
            task_group.ids,
            length_shares(count_table.read(), task_group),
        )

    def write_batch(updates: DataFrame, batch_name: str) -> None:
        session_table.upsert(batch_name, updates)
        new_states, old_states = session_table.changes(batch_name)
        # Pre-aggregate by user to reduce join skew.
        user_deltas = sum_bucket_counts(
            count_by_bucket(new_states, 1).unionByName(count_by_bucket(old_states, -1)),
            "task_id",
            "user_id",
        )
        deltas = user_deltas.join(users, "user_id", "left_semi").drop("user_id")
        count_table.replace(
            batch_name,
            sum_bucket_counts(deltas.unionByName(count_table.read()), "task_id"),
        )
        publish_results()

    job.run_batches(sessions, write_batch)
    if not count_table.loads:
        # No input files have arrived yet, so no batch has written the task's all-zero row.
        publish_results()
    return results.read("session_aggr_stat", task_group.ids)


def stream_unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_seconds: int = 30 * MINUTE,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `ordered_item` and return the items not paid within `grace_seconds`.

    State is keyed by session, product and a tumbling window sized to the grace period. An order is
    paid if its window's last payment is at or after the order time, or the next window's first
    payment is within the grace period. Two timestamps per window therefore summarize all payments,
    whether they arrive before the order or days after it.
    """
    job = StreamJob(spark, "stream_unpaid_orders", output_dir, every)
    window_seconds = grace_seconds + 1
    windowed_sales = (
        extract_product_sales(job.read(data_dir, "user_visit_action"))
        .withColumn("own_span", floor_to(F.col("second"), window_seconds))
        .withColumn(
            "span", F.explode(F.array("own_span", F.col("own_span") - window_seconds))
        )
        .filter("span = own_span or pay_count > 0")
        .groupBy("session_id", "product_id", "span")
        .agg(
            F.expr("collect_set(if(order_count > 0, second, null)) as orders"),
            F.expr(
                "max(if(pay_count > 0 and span = own_span, second, null)) as last_payment"
            ),
            F.expr("min(if(span < own_span, second, null)) as next_payment"),
        )
    )
    items = windowed_sales.withColumn("ordered", F.explode("orders")).select(
        "session_id",
        format_timestamp(F.col("ordered")).alias("order_time"),
        "product_id",
        F.expr(
            f"(last_payment >= ordered or next_payment < ordered + {window_seconds:d}) is true as paid"
        ),
    )
    table = job.table("ordered_item", ["session_id", "order_time", "product_id"], items)
    job.run_batches(
        items, lambda updates, batch_name: table.upsert(batch_name, updates)
    )
    return table.read().filter("not paid").drop("paid")
