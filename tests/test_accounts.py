"""Tests for user profile history and deleted-user erasure."""

import pyarrow.parquet as pq
import pytest

from shoptrail.plans.users import erasure
from shoptrail.plans.users.erasure import deleted_user_erasure
from shoptrail.plans.users.history import user_profile_history
from tests.support import (
    make_action,
    assert_matches_statement,
    make_change,
    list_parquet_files,
    overridden,
    rows,
)

DAY = 86_400


def test_late_arriving_change_turns_noop_update_into_new_version(
    spark, shop, output_dir
):
    def merge_changes(*changes):
        data_dir = shop(user_info=[{"user_id": 1, "age": 30}], user_info_change=changes)
        history_df = user_profile_history(spark, data_dir, output_dir=output_dir)
        return rows(
            history_df.selectExpr(
                "version",
                "right(valid_from, 8)",
                "right(valid_to, 8)",
                "change_id",
                "age",
            )
        )

    initial_changes = [
        make_change(1, 7200, "update", age=30),
        make_change(2, 7300, "delete"),
        make_change(3, 7400, "insert", age=30),
    ]
    assert merge_changes(*initial_changes) == [
        (1, None, "14:01:40", None, 30),
        (2, "14:03:20", None, 3, 30),
    ]
    assert merge_changes(
        make_change(4, 0.5, "update", age=98),
        make_change(5, 0.5, "update", age=99),
        initial_changes[0],
    ) == [
        (1, None, "12:00:00", None, 30),
        (2, "12:00:00", "14:00:00", 5, 99),
        (3, "14:00:00", "14:01:40", 1, 30),
        (4, "14:03:20", None, 3, 30),
    ]


def test_erasure_recovers_from_interruption_and_purges_all_user_data(
    spark, shop, output_dir, monkeypatch
):
    erased = [
        make_action("shared", user_id=7),
        make_action("shared", DAY, user_id=None),
        make_action(None, user_id=7, date="odd"),
    ]
    retained = [
        make_action("shared", user_id=8),
        make_action("guest", user_id=0),
        *[make_action("quiet", 2 * DAY, user_id=9)] * 2,
    ]
    changes = [
        make_change(1, 0, "delete", user_id=7),
        make_change(2, 0, "delete", user_id=9),
        make_change(3, 0, "insert", user_id=9),
    ]
    changes.append(make_change(4, 0, "delete", user_id=0))
    tables = {
        "user_info": [{"user_id": 7}, {"user_id": 8}],
        "user_info_change": changes,
    }
    data_dir = shop(user_visit_action=erased + retained, **tables)
    original_rewrite = erasure.rewrite_partitions

    def rewrite_then_fail(*args):
        original_rewrite(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "rewrite_partitions", rewrite_then_fail)
        deleted_user_erasure(spark, data_dir, output_dir=output_dir)
    unaffected_partition_files = list_parquet_files(
        f"{output_dir}/user_visit_action/date=2024-03-03"
    )

    for _ in range(2):
        remaining_df = deleted_user_erasure(spark, data_dir, output_dir=output_dir)
        assert rows(remaining_df, "session_id", "user_id") == [
            ("guest", 0),
            ("quiet", 9),
            ("quiet", 9),
            ("shared", 8),
        ]
    expected_receipt = [
        ("user_info", 1),
        ("user_info_change", 1),
        ("user_visit_action", 3),
    ]
    assert rows(spark.read.parquet(f"{output_dir}/erasure_receipt")) == expected_receipt
    assert (
        list_parquet_files(f"{output_dir}/user_visit_action/date=2024-03-03")
        == unaffected_partition_files
    )
    rows_per_file = [
        pq.ParquetFile(f"{output_dir}/{name}").read().to_pylist()
        for name in list_parquet_files(output_dir)
    ]
    assert {
        row["user_id"]
        for file_rows in rows_per_file
        for row in file_rows
        if "user_id" in row
    } == {0, 8, 9}

    updated_dir = shop(
        user_visit_action=[*erased, *retained, make_action("new")], **tables
    )
    assert_matches_statement(
        deleted_user_erasure(spark, updated_dir, output_dir=output_dir),
        updated_dir,
        "deleted_user_erasure",
    )


def test_erasure_scans_stored_actions_three_times_and_rebalances_by_date_twice(
    spark, shop, output_dir, plans
):
    actions = [
        make_action("a", user_id=7),
        make_action("a", user_id=0),
        make_action("b"),
    ]
    data_dir = shop(
        user_visit_action=actions,
        user_info_change=[make_change(1, 0, "delete", user_id=7)],
    )
    deleted_user_erasure(spark, data_dir, output_dir=output_dir)
    assert "".join(plans).count(f"{output_dir}/user_visit_action") == 3
    assert "".join(plans).count("REBALANCE_PARTITIONS_BY_COL") == 2


@pytest.mark.parametrize(
    "limit",
    ["10m", "4k", "-1"],
    ids=["all broadcast", "sessions broadcast", "none broadcast"],
)
def test_erasure_counts_null_keys_and_duplicates_for_every_join_strategy(
    spark, shop, output_dir, limit
):
    signed_in_actions = [
        make_action("long", user_id=7),
        make_action("long", DAY, user_id=7),
        make_action("long", user_id=10),
    ]
    missing_key_actions = [
        make_action(None, user_id=7, date=None),
        make_action("", user_id=7, date=""),
    ]
    guest_actions = [
        make_action("long", user_id=0),
        make_action("long", 2 * DAY, user_id=None),
        make_action("", user_id=None),
    ]
    erased = (signed_in_actions + missing_key_actions + guest_actions) * 2
    retained = [
        make_action("long", user_id=8),
        make_action(None, user_id=0),
        *[make_action("guest", user_id=None, date="odd")] * 500,
    ]
    changes = [
        make_change(user_id, 0, "delete", user_id=user_id)
        for user_id in [7, 7, *range(10, 5000)]
    ]
    users = [{"user_id": user_id} for user_id in (7, 7, 8)]
    data_dir = shop(
        user_visit_action=erased + retained, user_info=users, user_info_change=changes
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        remaining_df = deleted_user_erasure(spark, data_dir, output_dir=output_dir)
    assert_matches_statement(remaining_df, data_dir, "deleted_user_erasure")
    expected_receipt = [
        ("user_info", 2),
        ("user_info_change", len(changes)),
        ("user_visit_action", len(erased)),
    ]
    assert rows(spark.read.parquet(f"{output_dir}/erasure_receipt")) == expected_receipt
