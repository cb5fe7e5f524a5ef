"""Small helpers for building and inspecting DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ObservedCount:
    """A row count, or the sum of the `weight` column, collected as an observed metric during a write.

    There must be no shuffle between `watch` and the write: only the result stage avoids double-counting retried tasks.
    """

    def __init__(self, weight: str | None = None):
        self._total = F.sum(weight) if weight else F.count("*")
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._observation, self._total.alias("total"))

    def value(self) -> int:
        """Return the total, blocking until the observed DataFrame has been written."""
        return self._observation.get["total"] or 0


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files. Inputs of unknown size are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_simple_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a single table scan with only projections, filters or explodes."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "Generate", "SubqueryAlias", "View"):
        node = node.child()
    return node.nodeName() in (
        "LogicalRelation",
        "HiveTableRelation",
        "DataSourceV2Relation",
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def with_column_no_inline(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent an expensive expression, such as a parser, from being inlined.

    The optimizer inlines a regular column's expression into every filter that references it. It cannot
    inline through a generator, so exploding a single-element array evaluates the expression once per row.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
