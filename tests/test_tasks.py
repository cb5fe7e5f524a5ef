"""Task analysis tests on handcrafted rows: filters, buckets, sampling, reruns and restarts."""

from pathlib import Path

import pytest

from shoptrail.plans.sessions.traffic import session_length_histogram
from shoptrail.plans.tasks.groups import TaskGroup
from shoptrail.plans.tasks.matching import (
    action_date_range,
    filtered_actions,
    filtered_sessions,
    aggregate_sessions_by_task_range,
)
from shoptrail.plans.tasks.params import Task
from shoptrail.plans.tasks.reports import (
    session_aggr_stat,
    session_detail_extract,
    session_random_extract,
)
from shoptrail.sources.tables import read_actions, read_table
from tests.support import make_action, assert_matches_statement, rows, make_task

# Synthetic test data. The second city contains characters that have special meaning in SQL.
USERS = [
    {"user_id": 1, "age": 30, "professional": "cook", "city": "Aby", "sex": "male"},
    {
        "user_id": 2,
        "age": 31,
        "professional": "",
        "city": "O'Neil ${java.home}\\",
        "sex": "female",
    },
    {"user_id": 3},
]


def test_each_filter_selects_matching_sessions(spark, shop):
    actions = [
        make_action("a", user_id=1, search_keyword="tea,pot", click_category_id=12),
        make_action(
            "b", user_id=2, search_keyword="tea", click_category_id=0, date="2024-03-02"
        ),
        make_action("c", user_id=3, search_keyword="", date=None),
        make_action("guest", user_id=0),
        make_action("stranger", user_id=9),
    ]
    cases = [
        ({}, "abc"),
        ({"startDate": "2024-03-02"}, "b"),
        ({"endDate": "2024-03-01"}, "a"),
        ({"startAge": 20, "endAge": 30}, "ac"),
        ({"startAge": 99}, "abc"),
        ({"professionals": "cook,,"}, "a"),
        ({"cities": " Aby," + USERS[1]["city"]}, "b"),
        ({"sex": "male,female"}, ""),
        ({"keywords": "tea,pot,"}, "b"),
        ({"categoryIds": "0,1,012"}, "b"),
        ({"keywords": "tea", "categoryIds": "12"}, ""),
    ]
    tasks = [make_task(task_id, **params) for task_id, (params, _) in enumerate(cases)]
    sessions_df = filtered_sessions(
        spark, shop(user_visit_action=actions, user_info=USERS * 2, analysis_task=tasks)
    )
    expected = [
        (task_id, session_id)
        for task_id, (_, session_ids) in enumerate(cases)
        for session_id in session_ids
    ]
    assert rows(sessions_df, "task_id", "session_id") == expected


def test_multi_day_session_is_aggregated_per_task_date_range(spark, shop):
    days = [f"2024-03-0{day}" for day in range(1, 6)]
    actions = [
        make_action("a", 50, date=days[0], user_id=0, search_keyword="tea"),
        make_action("a", 10, date=days[1], user_id=2),
        make_action(
            "a", date=days[2], user_id=3, action_time=None, click_category_id=12
        ),
        make_action("a", 90, date=days[3], user_id=None),
        make_action("a", 70, date=days[4], user_id=1),
    ]
    date_ranges = [
        {"startDate": start, "endDate": end}
        for start in days
        for end in days
        if start <= end
    ]
    cases = [
        {**date_range, **filters}
        for date_range in date_ranges
        for filters in ({}, {"keywords": "tea"}, {"categoryIds": "12"})
    ]
    tasks = [make_task(task_id, **params) for task_id, params in enumerate(cases)]
    data_dir = shop(user_visit_action=actions * 2, user_info=USERS, analysis_task=tasks)
    assert_matches_statement(
        filtered_sessions(spark, data_dir), data_dir, "filtered_sessions"
    )


def test_tasks_matching_same_session_actions_share_one_row(spark, shop):
    first_day, second_day = "2024-03-01", "2024-03-02"
    actions = [
        make_action("short", date=first_day),
        make_action("long", date=first_day),
        make_action("long", date=second_day, user_id=2),
    ]
    date_ranges = [
        (None, None),
        (first_day, second_day),
        (None, first_day),
        (first_day, first_day),
        (second_day, None),
        ("2025", None),
    ]
    task_group = TaskGroup(
        tuple(
            Task(task_id, *date_range) for task_id, date_range in enumerate(date_ranges)
        )
    )
    sessions_df = aggregate_sessions_by_task_range(
        read_actions(spark, shop(user_visit_action=actions)), task_group
    )
    assert rows(sessions_df, "session_id", "tasks", "user_id", "step_length") == [
        ("long", 0b00011, 1, 2),
        ("long", 0b01100, 1, 1),
        ("long", 0b10000, 2, 1),
        ("short", 0b01111, 1, 1),
    ]


def test_session_length_histogram_bucket_boundaries(spark, shop):
    durations_seconds = [
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
        10**6,
    ]
    step_counts = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 200]
    actions = [
        make_action(f"lasts {duration}", offset)
        for duration in durations_seconds
        for offset in (0, duration)
    ]
    actions += [
        make_action(f"takes {step_count}")
        for step_count in step_counts
        for _ in range(step_count)
    ]
    bucket_counts = dict(
        rows(
            session_length_histogram(spark, shop(user_visit_action=actions)),
            "bucket",
            "session_count",
        )
    )
    assert bucket_counts.pop("1_3") == 2 + len(durations_seconds)
    assert list(bucket_counts.values()) == [2] * 14


def test_inputs_are_registered_as_sql_views(spark, shop):
    action_date_range(
        spark,
        shop(user_visit_action=[make_action("a")], analysis_task=[make_task(2)]),
        task_id=2,
    )
    assert rows(spark.sql("SELECT session_id FROM user_visit_action")) == [("a",)]


def test_inputs_can_be_catalog_tables(spark, small_dir, no_broadcast):
    for table_name in ("analysis_task", "user_visit_action", "user_info"):
        read_table(spark, small_dir, table_name).createOrReplaceGlobalTempView(
            table_name
        )
    assert_matches_statement(
        filtered_actions(spark, "catalog:global_temp", task_id=2),
        small_dir,
        "filtered_actions",
    )
