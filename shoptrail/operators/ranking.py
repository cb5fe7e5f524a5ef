"""Top-k queries, global ranking and pagination. Every sort order passed in must be free of ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum offset + limit to paginate with a top-k query, which merges that many rows in one task.
_MAX_SHALLOW_PAGE_ROWS = 10_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_column: str
) -> DataFrame:
    """Return the top `limit` rows per group, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so a hot group shuffles only `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def top_overall(
    df: DataFrame, order_by: Order, limit: int, rank_column: str
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1. The unpartitioned window runs on those rows only."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, row_number_column: str
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to a single partition.

    Range partitions are sorted in parallel. Only their sizes, one row per partition, go to a single task.
    """
    sorted_ranges = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = sorted_ranges.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets = partition_sizes.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - F.col("last")).alias("_shift"),
    )
    return sorted_ranges.join(F.broadcast(offsets), "_range").select(
        *df.columns, F.expr("_serial + _shift").alias(row_number_column)
    )


def paginate(
    df: DataFrame, order_by: Order, offset: int, limit: int, row_number_column: str
) -> DataFrame:
    """Skip `offset` rows and return the next `limit`, each with its 1-based global row number."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit cannot be negative")
    if offset + limit > _MAX_SHALLOW_PAGE_ROWS:
        return with_global_row_number(df, order_by, row_number_column).filter(
            F.col(row_number_column).between(offset + 1, offset + limit)
        )
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        df.orderBy(*order_by)
        .offset(offset)
        .limit(limit)
        .withColumn(row_number_column, row_number + offset)
    )
