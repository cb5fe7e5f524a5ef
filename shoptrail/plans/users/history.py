"""User profile history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, to_decimal_seconds, format_timestamp
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.loading.merges import (
    split_changes_into_loads,
    get_snapshot_load_name,
    read_user_snapshot_as_changes,
)
from shoptrail.sources.keyed import KeyedTable
from shoptrail.sources.schemas import PROFILE_SCHEMA
from shoptrail.sources.scratch import materialize, resolve_output_folder, release
from shoptrail.sources.tables import read_table

_KEY_COLUMNS = ["user_id", "changed_at"]


def user_profile_history(
    spark: SparkSession, data_dir: str, *, loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's profile validity periods in `profile_history`, handling out-of-order changes.

    The table also retains deletes and no-op changes, because a late-arriving earlier change can
    cause one of them to open or close a period.
    """
    changes = read_table(spark, data_dir, "user_info_change")
    schema = add_validity_periods(changes).schema
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/profile_history",
        _KEY_COLUMNS,
        schema,
    )
    if name := get_snapshot_load_name(spark, data_dir, table):
        stored_changes = (
            table.read().filter("change_id is not null").select(*changes.columns)
        )
        table.replace(
            name,
            add_validity_periods(
                stored_changes.unionByName(
                    read_user_snapshot_as_changes(spark, data_dir)
                )
            ),
        )
    for load in split_changes_into_loads(changes, loads):
        merge_into_history(table, f"{len(table.loads)}-changes", load)

    periods = (
        table.read()
        .filter("version is not null")
        .withColumnRenamed("changed_at", "valid_from")
    )
    epoch_seconds = {
        name: F.floor(to_decimal_seconds(F.col(name))).cast("bigint")
        for name in ("valid_from", "valid_to")
    }
    validity_columns = [
        format_timestamp(seconds).alias(name) for name, seconds in epoch_seconds.items()
    ]
    return periods.select(
        "user_id", "version", *validity_columns, "change_id", *PROFILE_SCHEMA
    )


def merge_into_history(table: KeyedTable, load_name: str, changes: DataFrame) -> None:
    """Merge one load of changes and recompute validity periods for users with new changes."""
    stored_changes = table.read(matching=changes.select("user_id").distinct()).select(
        *changes.columns
    )
    all_changes = stored_changes.withColumn("is_new", F.lit(False)).unionByName(
        changes.withColumn("is_new", F.lit(True))
    )
    events = materialize(
        top_per_group(
            all_changes, _KEY_COLUMNS, [F.desc("change_id"), "is_new"], 1, "rank"
        )
    )
    changed_users = events.filter("is_new").select("user_id")
    if not changed_users.isEmpty():
        affected_events = lookup_join(
            events, changed_users.distinct(), "user_id", "left_semi"
        )
        table.upsert(
            load_name, add_validity_periods(affected_events.select(*changes.columns))
        )
    release(events)


def add_validity_periods(events: DataFrame) -> DataFrame:
    """Add `version` and `valid_to` to each change that opens a validity period; both are null otherwise.

    Expects one change per user and timestamp. Changes are sorted within each user and hour, and only
    hourly summary rows are sorted across hours, so a frequently updated user is still spread over many tasks.
    """
    hour_window = Window.partitionBy("user_id", "hour").orderBy("changed_at")
    user_window = Window.partitionBy("user_id").orderBy("hour")
    # Snapshot rows have no timestamp and sort before all hours. The state is null while a user does not exist.
    hour = F.coalesce(
        F.floor(to_decimal_seconds(F.col("changed_at")) / HOUR).cast("bigint"),
        F.lit(-(2**62)),
    )
    state = F.when(F.expr("op is distinct from 'delete'"), F.struct(*PROFILE_SCHEMA))
    flagged_events = (
        events.withColumns({"hour": hour, "state": state})
        .withColumns(
            {
                "is_first": F.row_number().over(hour_window) == 1,
                "before": F.lag("state").over(hour_window),
            }
        )
        .withColumn("turns", F.expr("not is_first and not state <=> before"))
    )
    hourly_summary = (
        flagged_events.groupBy("user_id", "hour")
        .agg(
            F.min("changed_at").alias("first_at"),
            F.expr("min(struct(changed_at, state)).state as first_state"),
            F.expr("max(struct(changed_at, state)).state as last_state"),
            F.expr("min(if(turns, changed_at, null)) as inner_turn_at"),
            F.expr("count_if(turns and state is not null) as inner_periods"),
        )
        .withColumn(
            "first_turns",
            ~F.col("first_state").eqNullSafe(F.lag("last_state").over(user_window)),
        )
        .withColumn(
            "periods",
            F.expr("inner_periods + int(first_turns and first_state is not null)"),
        )
        .select(
            "user_id",
            "hour",
            "first_turns",
            (F.sum("periods").over(user_window) - F.col("periods")).alias(
                "periods_before"
            ),
            _next_non_null(
                "if(first_turns, first_at, inner_turn_at)", "user_id", "hour"
            ).alias("later_turn_at"),
        )
    )
    opens_period = F.expr("turns and state is not null")
    next_transition_at = F.coalesce(
        _next_non_null("if(turns, changed_at, null)", "user_id, hour", "changed_at"),
        "later_turn_at",
    )
    return (
        flagged_events.join(hourly_summary, ["user_id", "hour"])
        .withColumn("turns", F.expr("if(is_first, first_turns, turns)"))
        .select(
            *events.columns,
            F.when(
                opens_period,
                F.col("periods_before") + F.count_if(opens_period).over(hour_window),
            ).alias("version"),
            F.when(opens_period, next_transition_at).alias("valid_to"),
        )
    )


def _next_non_null(value_expr: str, partition_by: str, order_by: str) -> Column:
    """Return the first non-null value among the following rows of the window."""
    return F.expr(
        f"lead({value_expr}) ignore nulls over (partition by {partition_by} order by {order_by})"
    )
