"""What the loading jobs store, and that running them again is safe."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from shoptrail.plans.loading import merges
from shoptrail.plans.loading.backfill import daily_category_backfill
from shoptrail.plans.loading.quality import action_cleanse, clean_actions
from shoptrail.plans.loading.uploads import upload_ingest
from shoptrail.plans.sessions.records import (
    session_archive_import,
    session_record_export,
)
from shoptrail.plans.sessions.rollups import session_with_user
from shoptrail.plans.sketches.audiences import approx_category_reach
from shoptrail.sources.tables import read_actions
from tests.support import (
    NOON,
    make_action,
    assert_matches_statement,
    list_parquet_files,
    overridden,
    rows,
    make_task,
    make_upload,
    write_file,
)

DAY = 86_400


def list_subfolders(path):
    return sorted(folder.name for folder in Path(path).iterdir() if folder.is_dir())


@pytest.fixture
def growing_shop(shop):
    """A data folder whose log is a folder, and a function that puts a file of actions there."""
    data_dir = shop(
        analysis_task=[make_task(2)],
        action_upload=[
            make_upload(1, [make_action("app", 5 * DAY, click_category_id=5)])
        ],
    )
    log = Path(data_dir, "user_visit_action.parquet")
    log.unlink()
    return data_dir, lambda name, actions: write_file(
        log / f"{name}.parquet", "user_visit_action", actions
    )


def test_cleansing_loses_no_row_and_is_final(spark, odd_dir, small_dir, output_dir):
    action_cleanse(spark, small_dir, output_dir=output_dir)
    clean = action_cleanse(spark, odd_dir, output_dir=output_dir)
    quarantine = spark.read.parquet(f"{output_dir}/action_quarantine")
    kept = sum(copies for (copies,) in rows(clean, "copies"))
    assert kept + quarantine.count() == read_actions(spark, odd_dir).count()
    assert set(rows(quarantine, "reason")) == {("bad_time",), ("no_session",)}
    assert list_subfolders(f"{output_dir}/clean_action") == sorted(
        {f"date={date}" for (date,) in rows(clean, "date")}
    )
    assert rows(clean_actions(clean).drop("copies")) == rows(clean.drop("copies"))


def test_ingest_adds_only_new_uploads_and_quarantines_raw_payloads(
    spark, shop, output_dir
):
    # The cut-off payload is made up for this test.
    first = [
        make_upload(1, [make_action("a"), make_action(None)]),
        make_upload(2, '[{"session_id":'),
    ]
    upload_ingest(spark, shop(action_upload=first), output_dir=output_dir)
    stored = upload_ingest(
        spark,
        shop(action_upload=[*first, make_upload(3, [make_action("b", DAY)])]),
        output_dir=output_dir,
    )
    statuses = [
        (1, 0, "ok"),
        (1, 1, "no_session"),
        (2, -1, "bad_payload"),
        (3, 0, "ok"),
    ]
    assert rows(stored, "upload_id", "element_index", "status") == statuses
    assert list_subfolders(f"{output_dir}/uploaded_action") == [
        "date=2024-03-01",
        "date=2024-03-02",
    ]
    quarantine = spark.read.parquet(f"{output_dir}/upload_quarantine")
    assert rows(quarantine, "upload_id", "payload") == [
        (row["upload_id"], row["payload"]) for row in first
    ]


def test_an_older_change_does_not_bring_a_deleted_user_back(spark, shop, output_dir):
    def merge(*changes):
        log = [
            {
                "change_id": number,
                "changed_at": NOON + timedelta(hours=hour),
                "op": op,
                "user_id": user,
                "age": number,
            }
            for number, hour, op, user in changes
        ]
        data_dir = shop(
            user_info=[{"user_id": 1}, {"user_id": 2}], user_info_change=log
        )
        return rows(
            merges.user_info_merge(spark, data_dir, output_dir=output_dir),
            "user_id",
            "age",
            "last_change_id",
        )

    assert merge((10, 5, "delete", 1)) == [(2, None, None)]
    assert merge((11, 4, "update", 1), (12, 0, "insert", 3)) == [
        (2, None, None),
        (3, 12, 12),
    ]
    assert merge((10, 5, "delete", 1), (13, 5, "insert", 1)) == [
        (1, 13, 13),
        (2, None, None),
        (3, 12, 12),
    ]


def test_session_merge_survives_a_stop_and_takes_later_days(
    spark, shop, output_dir, monkeypatch
):
    def days(*numbers):
        return [
            make_action("a", day * DAY, search_keyword=f"k,{day % 2}", user_id=day)
            for day in numbers
        ]

    merge = merges.merge_sessions

    def stop_after_one_load(table, load):
        if table.loads:
            raise InterruptedError
        merge(table, load)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merges, "merge_sessions", stop_after_one_load)
        merges.session_incremental_merge(
            spark, shop(user_visit_action=days(0, 2, 3, 4)), output_dir=output_dir
        )

    grown = shop(user_visit_action=days(0, 1, 2, 3, 4, 5))
    for _ in range(2):
        merged = merges.session_incremental_merge(spark, grown, output_dir=output_dir)
        assert_matches_statement(merged, grown, "session_incremental_merge")


def test_backfill_counts_an_upload_once_and_leaves_other_days_alone(
    spark, shop, output_dir
):
    logged = [make_action("a", day * DAY, click_category_id=5) for day in (0, 1)]
    late = [make_action("b", DAY, click_category_id=5, pay_category_ids="5,5")]

    def backfill(*upload_ids):
        data_dir = shop(
            user_visit_action=logged,
            action_upload=[make_upload(number, late) for number in upload_ids],
        )
        return rows(daily_category_backfill(spark, data_dir, output_dir=output_dir))

    assert backfill(1, 1) == [
        ("2024-03-01", 5, 1, 0, 0, 0),
        ("2024-03-02", 5, 2, 0, 2, 3),
    ]
    quiet_day = list_parquet_files(f"{output_dir}/daily_category/action_day=2024-03-01")
    assert (
        backfill(2)
        == backfill(1, 2)
        == [("2024-03-01", 5, 1, 0, 0, 0), ("2024-03-02", 5, 3, 0, 4, 6)]
    )
    assert (
        list_parquet_files(f"{output_dir}/daily_category/action_day=2024-03-01")
        == quiet_day
    )


def test_exported_records_import_as_the_same_sessions(spark, shop):
    user = {
        "user_id": 1,
        "age": 30,
        "professional": "cook",
        "city": "Aby",
        "sex": "male",
    }
    actions = [
        make_action("a", at, search_keyword=word, click_category_id=at)
        for at, word in [(10, "tea"), (9, "pot")]
    ]
    data_dir = shop(user_visit_action=actions, user_info=[user])
    archive = [
        {
            "record_id": 1,
            "aggr_info": session_record_export(spark, data_dir).first().aggr_info,
        }
    ]
    imported = session_archive_import(spark, shop(session_archive=archive)).drop(
        "record_id"
    )
    assert rows(imported) == rows(session_with_user(spark, data_dir), *imported.columns)


@pytest.mark.parametrize(
    "job", [merges.session_incremental_merge, daily_category_backfill]
)
def test_late_undated_and_rewritten_rows_end_as_in_a_fresh_run(
    spark, growing_shop, output_dir, job
):
    def click(session, day, **columns):
        return make_action(session, day * DAY, click_category_id=5, **columns)

    data_dir, land = growing_shop
    deliveries = [
        (
            "first",
            [click("s", 0), click("s", 1), click("s", 2), click("s", 2, date=None)],
        ),
        (
            "second",
            [
                click("s", 5),
                click("s", 0),
                click("late", 0),
                click("undated", 1, date=None),
            ],
        ),
        ("first", [click("corrected", 0)]),
    ]
    for name, actions in deliveries:
        land(name, actions)
        assert_matches_statement(
            job(spark, data_dir, output_dir=output_dir), data_dir, job.__name__
        )


def test_reach_reads_each_file_once(spark, growing_shop, output_dir):
    data_dir, land = growing_shop
    land(
        "first",
        [make_action("a", user_id=user, click_category_id=5) for user in (1, 2)],
    )
    approx_category_reach(spark, data_dir, output_dir=output_dir)
    # Spoiled on purpose, at the same size and time: the job would fail if it opened this file again.
    first = Path(data_dir, "user_visit_action.parquet", "first.parquet")
    status = first.stat()
    first.write_bytes(b"x" * status.st_size)
    os.utime(first, ns=(status.st_atime_ns, status.st_mtime_ns))
    land(
        "second",
        [make_action("a", user_id=user, click_category_id=5) for user in (2, 3)],
    )
    assert rows(approx_category_reach(spark, data_dir, output_dir=output_dir)) == [
        (2, 5, 4, 3)
    ]


def test_merging_the_same_changes_again_writes_nothing(spark, odd_dir, output_dir):
    merges.user_info_merge(spark, odd_dir, output_dir=output_dir)
    stored = list_parquet_files(output_dir)
    assert_matches_statement(
        merges.user_info_merge(spark, odd_dir, loads=3, output_dir=output_dir),
        odd_dir,
        "user_info_merge",
    )
    assert list_parquet_files(output_dir) == stored


def test_a_date_gets_files_by_its_size_and_not_by_the_number_of_tasks(
    spark, shop, output_dir
):
    log = [make_action(f"s{n}", n) for n in range(30_000)] + [
        make_action(f"s{n}", DAY) for n in range(100)
    ]
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with overridden(spark, settings):
        action_cleanse(spark, shop(user_visit_action=log), output_dir=output_dir)
    busy, quiet = (
        len(list_parquet_files(f"{output_dir}/clean_action/date=2024-03-0{day}"))
        for day in (1, 2)
    )
    assert 1 < busy < 10 and quiet == 1


def test_a_log_in_the_catalog_is_merged_afresh(spark, shop, output_dir):
    for log in ([make_action("a")], [make_action("a"), make_action("a", DAY)]):
        read_actions(spark, shop(user_visit_action=log)).createOrReplaceGlobalTempView(
            "user_visit_action"
        )
        merged = merges.session_incremental_merge(
            spark, "catalog:global_temp", output_dir=output_dir
        )
        assert rows(merged, "step_length") == [(len(log),)]
