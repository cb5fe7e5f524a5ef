"""Groups of tasks that share a single scan of the action log.

Each task in a group is assigned one bit of a 64-bit mask. Rows are tagged with the bitmask of the
tasks they match, and are exploded into one row per task only after aggregation.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.frames import union_all
from shoptrail.plans.tasks.params import Task, parse_id, parse_tasks
from shoptrail.sources.tables import read_table

GROUP_SIZE = 63


@dataclass(frozen=True)
class TaskGroup:
    """A batch of up to `GROUP_SIZE` runnable tasks. An empty group matches no rows."""

    tasks: tuple[Task, ...]

    def __post_init__(self):
        if len(self.tasks) > GROUP_SIZE:
            raise ValueError(f"a group holds at most {GROUP_SIZE} tasks")

    @property
    def ids(self) -> list[int]:
        return [task.task_id for task in self.tasks]

    @property
    def has_one_date_range(self) -> bool:
        return len({task.date_filter() for task in self.tasks}) <= 1

    def mask(self, predicate_fn: Callable[[Task], str]) -> Column:
        """Build a bitmask of the tasks whose SQL predicate matches a row. Identical predicates are evaluated once."""
        masks = Counter()
        for index, task in enumerate(self.tasks):
            masks[predicate_fn(task)] += 1 << index
        return F.expr(
            " + ".join(
                f"if({predicate}, {bits}L, 0L)" for predicate, bits in masks.items()
            )
            or "0L"
        )

    def in_range(self, actions: DataFrame) -> DataFrame:
        """Filter to rows whose `date` is in any task's range, adding the matching tasks' bitmask as `tasks`."""
        date_filters = sorted({task.date_filter() for task in self.tasks})
        task_mask = self.mask(
            (lambda task: "true") if self.has_one_date_range else Task.date_filter
        )
        return actions.filter(" or ".join(date_filters) or "false").withColumn(
            "tasks", task_mask
        )

    def per_task(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per set bit in `tasks`, adding `task_id` and `task_bit`."""
        return (
            df.selectExpr("*", self._id_rows)
            .filter("tasks & task_bit <> 0")
            .drop("tasks")
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per task, with `task_id` and `task_bit`."""
        return spark.range(1, numPartitions=1).selectExpr(self._id_rows)

    def chosen_by_task(
        self, df: DataFrame, selection: DataFrame, join_key: str
    ) -> DataFrame:
        """Join `df` to a per-task `selection` on `join_key`, keeping matches for the tasks in each row's `tasks` mask.

        `selection` is broadcast, so it must have a bounded number of rows per task, such as a sample or
        a leaderboard. `df` is not shuffled.
        """
        map_args = (
            ", ".join(
                f"{task_id}L, {1 << index}L" for index, task_id in enumerate(self.ids)
            )
            or "0L, 0L"
        )
        selection = selection.withColumn(
            "task_bit", F.expr(f"map({map_args})[task_id]")
        )
        return (
            df.join(F.broadcast(selection), join_key)
            .filter("tasks & task_bit <> 0")
            .drop("tasks", "task_bit")
        )

    @property
    def _id_rows(self) -> str:
        structs = ", ".join(
            f"({task_id}L, {1 << index}L)" for index, task_id in enumerate(self.ids)
        )
        return f"inline(cast(array({structs}) as array<struct<task_id: bigint, task_bit: bigint>>))"


def find_task(tasks: DataFrame, task_id: str | int | None) -> TaskGroup:
    """Return a single-task group, or an empty group if the id is missing, invalid or matches no runnable task."""
    parsed_id = parse_id(task_id)
    if parsed_id is None:
        return TaskGroup(())
    rows = parse_tasks(tasks.filter(F.col("task_id") == parsed_id)).take(1)
    return TaskGroup(tuple(Task.from_row(row) for row in rows if row.runnable))


def read_task(
    spark: SparkSession, data_dir: str, task_id: str | int | None
) -> TaskGroup:
    """Look up a task in the `analysis_task` table using `find_task`."""
    return find_task(read_table(spark, data_dir, "analysis_task"), task_id)


def iter_task_groups(
    tasks: DataFrame, page_size: int = GROUP_SIZE
) -> Iterator[TaskGroup]:
    """Yield the runnable tasks in one or more groups, paginating by `task_id`."""
    remaining = tasks
    while True:
        rows = parse_tasks(remaining).orderBy("task_id").take(page_size)
        yield TaskGroup(tuple(Task.from_row(row) for row in rows if row.runnable))
        if len(rows) < page_size:
            return
        remaining = tasks.filter(F.col("task_id") > max(row.task_id for row in rows))


def run_report_for_all_tasks(
    spark: SparkSession, data_dir: str, report_fn: Callable[[TaskGroup], DataFrame]
) -> DataFrame:
    """Run a report for all runnable tasks in the `analysis_task` table and union the results."""
    return union_all(
        map(report_fn, iter_task_groups(read_table(spark, data_dir, "analysis_task")))
    )
