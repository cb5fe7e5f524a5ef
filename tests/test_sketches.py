"""Check that sketch estimates are within tolerance of the exact results."""

from collections import defaultdict
from itertools import combinations

import pytest
from pytest import approx

from shoptrail.plans.sketches.audiences import (
    approx_category_overlap,
    approx_category_reach,
    approx_daily_audience,
)
from shoptrail.plans.sketches.distributions import (
    approx_heavy_keywords,
    approx_session_quantiles,
)
from tests.support import make_action, run_query, rows, make_task, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose cardinality exceeds sketch capacity, including a top category with no clicks."""
    actions = [
        make_action(f"s{n // 2}", n * n % 9973, user_id=n // 2, search_keyword=keyword)
        | {"click_category_id": n % 3, "click_product_id": n}
        for n in range(150_000)
        for keyword in [
            (
                f"common {n % 400}"
                if n % 400 < 2
                else "just enough" if n % 200 == 7 else f"rare {n}"
            )
        ]
    ]
    actions[-1]["order_category_ids"] = "9,10"
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        user_visit_action=actions,
        analysis_task=[make_task(1)],
    )


@pytest.fixture(params=["medium_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def near(count):
    return approx(count, rel=0.04, abs=2) if count else 0


def test_daily_audience(spark, data_dir):
    exact_sql = """
        SELECT date, count(*), count(DISTINCT session_id), count(DISTINCT nullif(user_id, 0)),
               count(DISTINCT click_product_id)
        FROM user_visit_action WHERE date IS NOT NULL GROUP BY date ORDER BY date
    """
    expected = [
        (*row[:2], *map(near, row[2:])) for row in run_query(data_dir, exact_sql)
    ]
    assert rows(approx_daily_audience(spark, data_dir)) == expected


def test_daily_audience_ignores_duplicates_and_row_order(spark, shop):
    actions = [
        make_action(f"s{n}", user_id=n, click_product_id=n) for n in range(50_000)
    ]
    baseline_df, duplicated_df = (
        approx_daily_audience(spark, shop(user_visit_action=input_rows))
        for input_rows in (actions, actions[::-1] * 2)
    )
    assert rows(baseline_df.drop("action_rows")) == rows(
        duplicated_df.drop("action_rows")
    )


def test_category_reach(spark, data_dir):
    exact_sql = """
        SELECT task_id, click_category_id, count(*), count(DISTINCT user_id)
        FROM actions WHERE click_category_id IS NOT NULL AND user_id <> 0 GROUP BY ALL ORDER BY ALL
    """
    expected = [
        (*row[:3], near(row[3]))
        for row in run_query(data_dir, exact_sql, actions="task_action")
    ]
    assert rows(approx_category_reach(spark, data_dir)) == expected


def test_category_overlap(spark, data_dir):
    top_categories = run_query(
        data_dir,
        "SELECT category_id FROM ranking WHERE category_rank <= 10",
        ranking="category_ranking",
    )
    users_by_category = defaultdict(set)
    clicks = run_query(
        data_dir,
        "SELECT click_category_id, user_id FROM user_visit_action WHERE user_id <> 0",
    )
    for category, user_id in clicks:
        users_by_category[category].add(user_id)
    expected = []
    for (a,), (b,) in combinations(sorted(top_categories), 2):
        union_size = len(users_by_category[a] | users_by_category[b])
        intersection_size = len(users_by_category[a] & users_by_category[b])
        expected.append(
            (
                a,
                b,
                near(union_size),
                approx(intersection_size / max(union_size, 1), abs=0.02),
            )
        )
    assert rows(approx_category_overlap(spark, data_dir)) == expected


def test_session_quantiles(spark, data_dir):
    exact_sql = """
        SELECT start_time[:10], measure, list(size ORDER BY size)
        FROM (UNPIVOT sessions ON visit_length, step_length INTO NAME measure VALUE size)
        WHERE start_time IS NOT NULL GROUP BY ALL
    """
    sorted_values = {
        row[:2]: row[2]
        for row in run_query(data_dir, exact_sql, sessions="session_rollup")
    }
    actual = rows(approx_session_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, percentile)
        for key in sorted(sorted_values)
        for percentile in (50, 90, 99)
    ]
    for day, measure, percentile, count, estimate in actual:
        assert count == len(sorted_values[day, measure])
        ranks = [
            rank
            for rank, value in enumerate(sorted_values[day, measure], 1)
            if value == estimate
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_heavy_keywords(spark, data_dir):
    exact_sql = """
        SELECT search_keyword, count(*), sum(count(*)) OVER () AS total
        FROM user_visit_action WHERE search_keyword <> '' GROUP BY search_keyword QUALIFY 200 * count(*) >= total
    """
    assert (
        rows(approx_heavy_keywords(spark, data_dir))
        == sorted(run_query(data_dir, exact_sql))
        != []
    )
