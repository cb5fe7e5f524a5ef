"""Tests for the nightly job's output and row count reconciliation."""

from pathlib import Path

import pytest

from shoptrail.plans.tasks import nightly
from shoptrail.plans.tasks.nightly import raw_to_task_reports
from tests.support import make_action, rows, make_task, make_upload, write_file


def test_no_report_is_written_when_reconciliation_fails(
    spark, shop, output_dir, monkeypatch
):
    clean_actions = nightly.clean_actions
    monkeypatch.setattr(
        nightly,
        "clean_actions",
        lambda df: clean_actions(df).filter("session_id = 'a'"),
    )
    data_dir = shop(
        user_visit_action=[make_action("a"), make_action("b")],
        analysis_task=[make_task(2)],
    )
    with pytest.raises(RuntimeError, match="2 actions arrived"):
        raw_to_task_reports(spark, data_dir, output_dir=output_dir)
    assert not Path(output_dir, "session_aggr_stat").exists()


def test_reconciliation_does_not_rescan_output_tables(spark, shop, output_dir, plans):
    data_dir = shop(
        user_visit_action=[make_action("a"), make_action(None)],
        analysis_task=[make_task(2)],
    )
    raw_to_task_reports(spark, data_dir, output_dir=output_dir)
    # The analysis tasks scan the clean actions once each for sessions, categories and session detail.
    assert "".join(plans).count(f"{output_dir}/clean/user_visit_action") == 3
    assert f"{output_dir}/quarantine" not in "".join(plans)


def test_reconciles_duplicate_and_invalid_rows_from_both_sources(
    spark, shop, output_dir, monkeypatch
):
    # The invalid timestamp and payloads are synthetic test data.
    actions = [
        make_action("a", user_id=None),
        make_action("a", user_id=None),
        make_action(None),
        make_action("b", action_time="never"),
    ]
    uploads = [
        make_upload(1, actions),
        make_upload(1, actions),
        make_upload(2, None),
        make_upload(3, []),
    ]
    data_dir = shop(user_visit_action=[*actions, {}], action_upload=uploads)
    raw_to_task_reports(spark, data_dir, output_dir=output_dir)
    assert rows(
        spark.read.parquet(f"{output_dir}/clean/user_visit_action.parquet"), "copies"
    ) == [(4,)]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert rows(quarantine_df.filter("source = 'upload'"), "reason") == [
        ("bad_payload",),
        ("bad_time",),
        ("no_session",),
    ]
    assert rows(
        quarantine_df.filter("source = 'log'"),
        "reason",
        "user_id",
        "session_id",
        "action_time",
    ) == [
        ("bad_time", 1, "b", "never"),
        ("no_session", None, None, None),
        ("no_session", 1, None, "2024-03-01 12:00:00"),
    ]

    unusable_actions = nightly.unusable_actions
    monkeypatch.setattr(
        nightly,
        "unusable_actions",
        lambda df: unusable_actions(df).filter("session_id = 'b'"),
    )
    with pytest.raises(
        RuntimeError, match="10 actions arrived, but 4 are clean and 4 in quarantine"
    ):
        raw_to_task_reports(spark, data_dir, output_dir=output_dir)


@pytest.mark.parametrize("landed", [False, True], ids=["no files", "no usable row"])
def test_reconciliation_passes_with_no_clean_actions(spark, tmp_path, landed):
    for table in (
        "user_visit_action",
        "action_upload",
        "user_info",
        "user_info_change",
    ):
        (tmp_path / f"{table}.parquet").mkdir()
    write_file(tmp_path / "analysis_task.parquet", "analysis_task", [make_task(2)])
    if landed:
        write_file(
            tmp_path / "user_visit_action.parquet/0.parquet",
            "user_visit_action",
            [make_action(None)],
        )
    assert rows(raw_to_task_reports(spark, str(tmp_path)), "item", "amount") == [
        ("all", 0),
        ("all", 0),
    ]
