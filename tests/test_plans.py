"""Check that query plans scale to large tables: pruned scans, no cross joins and few shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoptrail.jobs import JOBS
from shoptrail.operators.sequences import (
    session_steps,
    filter_valid_times,
    with_next_step,
)
from shoptrail.plans.tasks.groups import TaskGroup
from shoptrail.plans.tasks.matching import (
    action_date_range,
    filtered_actions,
    aggregate_sessions_by_task_range,
)
from shoptrail.plans.tasks.params import Task
from shoptrail.sources.tables import read_actions
from tests.support import make_action, overridden, rows, make_task, write_file

WEEKEND_TASK = Task(1, "2024-03-02", "2024-03-03", keywords="tea")
MARCH_TASK = Task(2, "2024-03-01", "2024-03-31", sex="male")


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plans(spark, small_dir, plan, monkeypatch):
    """Return a function that runs a job and lists the query plans of its Parquet writes, then of its result."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def explain(job_name):
        result_df = JOBS[job_name](spark, small_dir)
        return [plan(df) for df in (*written_dfs, result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return explain


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}", plan_text, re.MULTILINE))


def get_user_join_sort_keys(plans):
    """Return the input columns of each Sort operator that precedes a session-to-user join."""
    return re.findall(
        r"^\(\d+\) Sort\nInput (.*task.*)\nArguments: \[user_id",
        "".join(plans),
        re.MULTILINE,
    )


def test_single_task_uses_one_shuffle_and_pushes_down_date_filter(
    spark, small_dir, plan
):
    plan_text = plan(
        aggregate_sessions_by_task_range(
            read_actions(spark, small_dir), TaskGroup((WEEKEND_TASK,))
        )
    )
    assert (
        "GreaterThanOrEqual(date,2024-03-02), LessThanOrEqual(date,2024-03-03)"
        in plan_text
    )
    assert "page_id" not in plan_text and "collect_" not in plan_text
    assert count("Exchange", plan_text) == 1


def test_multiple_tasks_share_one_scan(spark, small_dir, plan):
    plan_text = plan(
        aggregate_sessions_by_task_range(
            read_actions(spark, small_dir), TaskGroup((WEEKEND_TASK, MARCH_TASK))
        )
    )
    assert (count("Scan parquet", plan_text), count("Exchange", plan_text)) == (1, 2)


@pytest.mark.parametrize(
    "name",
    [
        "filtered_sessions",
        "session_detail_extract",
        "session_random_extract",
        "session_aggr_stat",
    ],
)
def test_session_aggregations_do_not_group_by_task(job_plans, name):
    grouping_keys = re.findall(
        r"^Keys .*session_id.*", "".join(job_plans(name)), re.MULTILINE
    )
    assert grouping_keys and not [line for line in grouping_keys if "task_bit" in line]


@pytest.mark.parametrize(
    "name",
    [
        "filtered_sessions",
        "task_filter_attrition",
        "session_detail_extract",
        "session_random_extract",
        "session_aggr_stat",
    ],
)
def test_sessions_are_joined_to_users_before_exploding_by_task(
    job_plans, no_broadcast, name
):
    sort_inputs = get_user_join_sort_keys(job_plans(name))
    assert sort_inputs and not [
        columns for columns in sort_inputs if "task_bit" in columns
    ]


@pytest.mark.parametrize(
    "name",
    ["city_top_categories", "category_top_products", "products_ordered_together"],
)
def test_top_n_jobs_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan, name
):
    plan_text = plan(JOBS[name](spark, small_dir))
    assert count("WindowGroupLimit", plan_text) == 2
    assert not re.search("CartesianProduct|NestedLoop|Python", plan_text)


def test_date_filter_prunes_log_partitions(spark, tmp_path):
    log_path = tmp_path / "user_visit_action.parquet"
    write_file(
        log_path / "date=2024-03-01" / "part.parquet",
        "user_visit_action",
        [make_action("in range")],
    )
    # Write an invalid Parquet file, so the job fails if it reads this partition.
    (log_path / "date=2024-03-02").mkdir()
    (log_path / "date=2024-03-02" / "part.parquet").write_text("unreadable")
    write_file(
        tmp_path / "analysis_task.parquet",
        "analysis_task",
        [make_task(2, endDate="2024-03-01")],
    )
    result_df = action_date_range(spark, str(tmp_path), task_id=2)
    assert rows(result_df, "date", "session_id") == [("2024-03-01", "in range")]


def test_skewed_session_sort_is_distributed_across_partitions(spark, shop):
    actions = [make_action("robot", 100 * i, page_id=i % 7) for i in range(8000)]
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        steps_df = with_next_step(
            session_steps(
                filter_valid_times(
                    read_actions(spark, shop(user_visit_action=actions))
                ),
                "page_id",
            )
        )
        partition_sizes = [
            size for _, size in rows(steps_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == len(actions)
    assert max(partition_sizes) < 0.2 * len(actions)


def test_large_joins_avoid_materializing_sessions_and_use_bloom_filter(
    spark, small_dir, plan, no_broadcast
):
    assert all(
        small_dir in path
        for path in JOBS["session_with_user"](spark, small_dir).inputFiles()
    )
    assert "_bloom_bits" in plan(filtered_actions(spark, small_dir, task_id=2))
