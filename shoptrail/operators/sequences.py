"""Operators on time-ordered events that never sort all of a key's rows in one task.

A bot session can account for a third of the log, and `Window.partitionBy("session_id")` over raw
rows would process it in one task. Instead, each key is split into time slices. The slices are sorted
in parallel, and only a few boundary rows from each are shuffled to stitch them together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.frames import estimate_input_bytes, with_column_no_inline
from shoptrail.functions.actions import action_epoch_seconds, has_session
from shoptrail.functions.times import MINUTE, floor_to
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import materialize

SLICE_SECONDS = 30 * MINUTE
# Approximate input file bytes per task when sorting steps.
_INPUT_BYTES_PER_SORT = 16 * 2**20


def filter_valid_times(actions: DataFrame) -> DataFrame:
    """Keep actions with a valid timestamp, adding it as epoch seconds in `second`."""
    return with_column_no_inline(actions, "second", action_epoch_seconds()).filter(
        "second is not null"
    )


def with_time_slice(events: DataFrame) -> DataFrame:
    """Add `slice`, the start of each event's time slice in epoch seconds."""
    return events.withColumn("slice", floor_to(F.col("second"), SLICE_SECONDS))


def session_steps(
    timed_actions: DataFrame, item_column: str, *session_columns: str
) -> DataFrame:
    """Deduplicate to one row per session, second and `item_column` value, with the row count in `copies`.

    This bounds a slice's size by its distinct seconds and items, regardless of its raw row count.
    `session_columns` are passed through and must be constant within a session.
    """
    return (
        timed_actions.filter(has_session() & F.col(item_column).isNotNull())
        .groupBy(
            "session_id", "second", F.col(item_column).alias("item"), *session_columns
        )
        .agg(F.count("*").alias("copies"))
    )


def with_next_step(steps: DataFrame) -> DataFrame:
    """Add `next_item` and `next_second` to `session_steps` output; both are null for a session's last step."""

    def with_lead_columns(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("second", "item")
        return df.withColumns(
            {
                "next_item": F.lead("item").over(window),
                "next_second": F.lead("second").over(window),
                "opens": F.lag("item").over(window).isNull(),
            }
        )

    within_slice = with_lead_columns(
        _repartition_by_slice(steps), "session_id", "slice"
    ).withColumn("closes", F.col("next_item").isNull())
    across_slices = with_lead_columns(
        within_slice.filter("opens or closes"), "session_id"
    ).filter("closes")
    return (
        within_slice.filter("not closes")
        .unionByName(across_slices)
        .drop("slice", "opens", "closes")
    )


def session_ngrams(steps: DataFrame, n: int) -> DataFrame:
    """Return each session's item n-grams as `session_id`, `item_1`, `item_2` and so on.

    Consecutive `session_steps` rows with the same item are collapsed into one. `n` must be at least 2.
    """
    slice_window = Window.partitionBy("session_id", "slice").orderBy("second", "item")
    session_window = Window.partitionBy("session_id").orderBy("second", "item")
    item_columns = [f"item_{i + 1}" for i in range(n)]
    is_complete = F.col(item_columns[-1]).isNotNull()

    def build_ngrams(df: DataFrame, window) -> DataFrame:
        collapsed = df.withColumn("left", F.lag("item").over(window)).filter(
            "left is distinct from item"
        )
        return collapsed.withColumns(
            {
                name: F.lead("item", offset).over(window)
                for offset, name in enumerate(item_columns)
            }
        )

    within_slice = build_ngrams(
        _repartition_by_slice(steps.drop("copies")), slice_window
    )
    boundary_rows = within_slice.withColumn(
        "opens", F.lag("item", n - 1).over(slice_window).isNull()
    ).filter(F.col("opens") | ~is_complete)
    boundary_ngrams = build_ngrams(
        boundary_rows.withColumn("left_slice", F.lag("slice").over(session_window)),
        session_window,
    )
    # An n-gram that leaves its first item and reaches its last in the same slice is already in `within_slice`.
    crosses_slices = F.lead("left_slice").over(session_window) != F.lead(
        "slice", n - 1
    ).over(session_window)
    across_slices = boundary_ngrams.withColumn("crosses", crosses_slices).filter(
        "crosses"
    )
    return (
        within_slice.filter(is_complete)
        .select("session_id", *item_columns)
        .unionByName(across_slices.select("session_id", *item_columns))
    )


def fill_as_of(
    events: DataFrame,
    keys: Sequence[str],
    value_column: str,
    *,
    look_ahead: bool = False,
) -> DataFrame:
    """Forward-fill `value_column` per key with the latest non-null value at or before each event's `second`.

    With `look_ahead`, backfill from the earliest at or after it. Ties within a second take the greatest value.
    To use this as an as-of join, union both sides into `events`, with `value_column` null on the left side.
    """
    sort_time = -F.col("second") if look_ahead else F.col("second")
    timed_value = F.when(
        F.col(value_column).isNotNull(),
        F.struct(sort_time.alias("clock"), F.col(value_column).alias("value")),
    )
    sliced_events = materialize(events).withColumns(
        {
            "_clock": sort_time,
            "_slice": floor_to(sort_time, SLICE_SECONDS),
            "_mark": timed_value,
        }
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Carry the value from preceding slices into each slice as a row with a null `_clock`, which sorts first.
    carryover_rows = (
        sliced_events.groupBy(*keys, "_slice")
        .agg(F.max("_mark").alias("_mark"))
        .withColumn("_mark", F.max("_mark").over(preceding_slices))
        .filter("_mark is not null")
    )
    latest = F.max("_mark").over(Window.partitionBy(*keys, "_slice").orderBy("_clock"))
    return (
        sliced_events.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn(value_column, latest["value"])
        .filter("_clock is not null")
        .select(*events.columns)
    )


def _repartition_by_slice(steps: DataFrame) -> DataFrame:
    """Repartition steps by session and time slice, sized by input bytes and capped at the shuffle partition count.

    Spark would coalesce partitions by shuffle size, but sorting steps takes several times that much memory.
    """
    spark = steps.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(steps) // _INPUT_BYTES_PER_SORT,
    )
    return with_time_slice(steps).repartition(
        min(target_partitions, get_shuffle_partitions(spark)), "session_id", "slice"
    )
