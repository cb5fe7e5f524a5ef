"""Click, order and payment counts for categories and products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import numeric_entries
from shoptrail.functions.times import seconds_to_date
from shoptrail.operators.sequences import filter_valid_times

COUNT_COLUMNS = ("click_count", "order_count", "pay_count")

# Number of entries in a leaderboard.
LEADERBOARD_SIZE = 10


def explode_mentions(
    actions: DataFrame,
    entity: str,
    keep_columns: Sequence[str] = (),
    *,
    clicks: bool = True,
) -> DataFrame:
    """Explode actions into one row per reference to an `entity`, either "category" or "product".

    Each row has `keep_columns`, `<entity>_id` and a 1 in one of `COUNT_COLUMNS`. Exploding all three
    action types in one pass lets a single aggregation compute every count without joins.
    """
    clicked_id = F.col(f"click_{entity}_id") if clicks else F.lit(None).cast("bigint")
    ordered_ids = F.col(f"order_{entity}_ids")
    paid_ids = F.col(f"pay_{entity}_ids")
    empty_array = F.array().cast("array<bigint>")
    id_arrays = actions.filter(
        clicked_id.isNotNull() | ordered_ids.isNotNull() | paid_ids.isNotNull()
    ).select(
        *keep_columns,
        F.array(clicked_id).alias("clicked"),
        F.coalesce(numeric_entries(ordered_ids), empty_array).alias("ordered"),
        F.coalesce(numeric_entries(paid_ids), empty_array).alias("paid"),
    )
    return (
        id_arrays.selectExpr(
            *keep_columns,
            "size(ordered) as orders",
            "concat(clicked, ordered, paid) as ids",
        )
        .selectExpr(*keep_columns, "orders", "posexplode_outer(ids) as (place, id)")
        .filter("id is not null")
        .selectExpr(
            *keep_columns,
            f"id as {entity}_id",
            "if(place = 0, 1L, 0L) as click_count",
            "if(place between 1 and orders, 1L, 0L) as order_count",
            "if(place > orders, 1L, 0L) as pay_count",
        )
    )


def sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum `COUNT_COLUMNS` by the given keys."""
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def category_counts(actions: DataFrame, *keys: str) -> DataFrame:
    """Count clicks, orders and payments by category and the given keys."""
    return sum_counts(explode_mentions(actions, "category", keys), *keys, "category_id")


def daily_category_counts(actions: DataFrame, *keys: str) -> DataFrame:
    """Compute `category_counts` by `action_day` and the given keys, skipping rows with invalid timestamps."""
    return category_counts(
        filter_valid_times(actions).withColumn(
            "action_day", seconds_to_date(F.col("second"))
        ),
        *keys,
        "action_day",
    )


def leaderboard_order(tiebreaker: str = "category_id") -> list[Column]:
    """Return the sort order for all leaderboards: clicks, orders and payments descending, then id ascending."""
    return [*[F.desc(name) for name in COUNT_COLUMNS], F.asc(tiebreaker)]
