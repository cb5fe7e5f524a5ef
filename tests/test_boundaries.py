"""End-to-end job tests on small inputs, with hand-computed results on both sides of each boundary."""

import math

import pytest

from shoptrail.jobs import JOBS
from tests.support import make_action, make_change, rows, make_task


@pytest.fixture
def run(spark, shop):
    return lambda job_name, actions=(), **tables: JOBS[job_name](
        spark, shop(user_visit_action=actions, **tables)
    )


def test_funnel_allows_tied_timestamps_but_not_out_of_order_stages(run):
    stage_values = {
        "search_keyword": "tea",
        "click_category_id": 1,
        "order_category_ids": "1",
        "pay_category_ids": "2",
    }
    stages = [{column: value} for column, value in stage_values.items()]
    session_offsets = {
        "tied": [0, 0, 0, 0],
        "early click": [1, 0, 2, 3],
        "early order": [0, 2, 1, 3],
        "early pay": [0, 1, 3, 2],
    }
    actions = [
        make_action(session_id, offset, **stage)
        for session_id, offsets in session_offsets.items()
        for offset, stage in zip(offsets, stages)
    ]
    actions.append(make_action("empty search", search_keyword="", click_category_id=1))
    assert rows(run("session_funnel", actions)) == [("2024-03-01", 5, 4, 3, 2, 1)]


def test_session_is_active_at_end_time_and_during_idle_gaps(run):
    intervals = {"a": (0, 10), "b": (10, 20), "c": (21, 21), "d": (3000, 4000)}
    actions = [
        make_action(session_id, offset)
        for session_id, interval in intervals.items()
        for offset in interval
    ]
    expected = [
        ("2024-03-01_12", 2, "2024-03-01 12:00:10"),
        ("2024-03-01_13", 1, "2024-03-01 13:00:00"),
    ]
    assert rows(run("peak_concurrent_sessions", actions)) == expected


def test_as_of_join_includes_change_timestamp_and_handles_reinserted_users(run):
    changes = [
        make_change(1, 10, "update", age=31),
        make_change(2, 10, "update", age=32),
        make_change(9, 20, "delete"),
    ]
    changes.append(make_change(3, 30, "insert", age=40))
    actions = [
        make_action(f"at {offset:02d}", offset) for offset in (9, 10, 19, 20, 29, 30)
    ] + [make_action("guest", user_id=0)]
    result_df = run(
        "session_profile_as_of",
        actions,
        user_info=[{"user_id": 1, "age": 30}],
        user_info_change=changes,
    )
    expected = [
        ("at 09", 30, None),
        ("at 10", 32, 2),
        ("at 19", 32, 2),
        ("at 30", 40, 3),
    ]
    assert rows(result_df, "session_id", "age", "change_id") == expected


def test_gap_of_exactly_30_minutes_does_not_start_new_visit(run):
    actions = [
        make_action("a", 0),
        make_action("b", 1800),
        make_action("b", 1800),
        make_action(None, 3601),
    ]
    actual = rows(
        run("user_visits_by_gap", actions),
        "visit_number",
        "visit_length",
        "step_length",
        "session_count",
    )
    assert actual == [(1, 1800, 3, 2), (2, 0, 1, 0)]


def test_robot_thresholds_are_exclusive(run):
    session_offsets = {
        "fast": [30] * 60 + [89],
        "brisk": [30] * 60 + [90],
        "long": [0, 86_401],
        "a whole day": [0, 86_400],
        "many": range(0, 2002, 2),
        "a thousand": range(0, 2000, 2),
    }
    actions = [
        make_action(session_id, offset)
        for session_id, offsets in session_offsets.items()
        for offset in offsets
    ]
    assert rows(run("suspect_robot_sessions", actions)) == [
        ("fast", 61, 59, 61, False, False, True),
        ("long", 2, 86_401, 1, False, True, False),
        ("many", 1001, 2000, 30, True, False, False),
    ]


def test_task_param_validation_sets_runnable_flag(run):
    # The malformed inputs are synthetic test data.
    raw_params = [
        "{'startAge': 40, 'endAge': '20', 'Sex': 'male'}",
        '{"startAge": "old", "endAge": "", "sex": "male"}',
        '{"startAge": 1, "endAge": 2147483648, "sex": "male"}',
        '{}],"x":[',
        None,
    ]
    result_df = run(
        "task_params",
        analysis_task=[
            {"task_id": n, "task_param": text} for n, text in enumerate(raw_params)
        ],
    )
    expected = [(0, True, 40, 20, None), (1, True, None, None, "male")]
    expected += [(task_id, False, None, None, None) for task_id in (2, 3, 4)]
    assert (
        rows(result_df, "task_id", "runnable", "start_age", "end_age", "sex")
        == expected
    )


def test_search_refinement_requires_different_keyword_within_five_minutes(run):
    searches = {
        "a": [(0, "tea"), (300, "green tea")],
        "b": [(0, "tea"), (301, "pot")],
        "c": [(0, "tea"), (5, "tea")],
    }
    actions = [
        make_action(session_id, offset, search_keyword=keyword)
        for session_id, events in searches.items()
        for offset, keyword in events
    ]
    assert rows(run("search_refinements", actions)) == [("tea", "green tea", 1, 1)]


def test_repeat_order_requires_different_calendar_day(run):
    orders = [
        (1, 43_199),
        (1, 43_200),
        (1, 4 * 86_400),
        (2, 0),
        (2, 43_199),
        (0, 0),
        (0, 86_400),
    ]
    actions = [
        make_action("s", offset, user_id=user_id, order_category_ids="7")
        for user_id, offset in orders
    ]
    assert rows(run("category_repeat_orders", actions)) == [(7, 2, 1, 0.5, 2.0)]


def test_robot_clicks_reverse_category_ranking(run):
    actions = [make_action("robot", click_category_id=2)] * 61 + [
        make_action("person", click_category_id=n) for n in (1, 1, 2)
    ]
    actual = rows(
        run("robot_rank_distortion", actions),
        "category_id",
        "category_rank",
        "rank_with_robots",
        "robot_clicks",
    )
    assert actual == [(1, 1, 2, 0), (2, 2, 1, 61)]


def test_lift_includes_guests_and_sessions_without_clicks(run):
    clicks = [
        ("a", 1, 5),
        ("a", 1, 5),
        ("a", 1, 6),
        ("b", 1, None),
        ("c", 0, 5),
        ("d", 2, None),
        ("e", None, None),
    ]
    actions = [
        make_action(session_id, user_id=user_id, click_category_id=category_id)
        for session_id, user_id, category_id in clicks
    ]
    result_df = run(
        "task_category_lift",
        actions,
        user_info=[{"user_id": 1}],
        analysis_task=[make_task(1), make_task(2, sex="male")],
    )
    assert rows(result_df) == [
        (
            1,
            5,
            1,
            1,
            pytest.approx(1.5),
            pytest.approx((1 / 2 - 1 / 3) / math.sqrt(0.4 * 0.6 * 5 / 6)),
        ),
        (1, 6, 1, 0, None, pytest.approx(0.5 / math.sqrt(0.2 * 0.8 * 5 / 6))),
    ]
