"""Streaming jobs match batch results despite out-of-order file arrival and job restarts."""

import os
import threading
import time
from pathlib import Path

import pytest

from shoptrail.jobs import JOBS
from shoptrail.streaming import ingest, runner
from shoptrail.streaming.boards import stream_top_categories
from shoptrail.streaming.runner import BACKLOG_BATCHES
from shoptrail.streaming.sessions import stream_unpaid_orders
from tests.support import make_action, rows, make_upload, write_file

STREAM_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = ("user_visit_action", "action_upload")


def land_action_file(data_dir, name, actions):
    """Add a file to the action log atomically, as required by the file streaming source."""
    staging_path = Path(data_dir, "user_visit_action.parquet", f"_{name}")
    write_file(staging_path, "user_visit_action", actions)
    staging_path.rename(staging_path.with_name(f"{name}.parquet"))


def wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_parsed_uploads_are_cached_serialized_and_uncompressed(
    spark, shop, monkeypatch, capsys
):
    compression_key = "spark.sql.inMemoryColumnarStorage.compressed"
    compression_values = set()
    original_replace_partitions = ingest.replace_partitions

    def explain_and_replace(batch_df, *args):
        compression_values.add(batch_df.sparkSession.conf.get(compression_key))
        batch_df.explain()
        original_replace_partitions(batch_df, *args)
        assert spark.conf.get(compression_key) == "true"

    monkeypatch.setattr(ingest, "replace_partitions", explain_and_replace)
    ingest.stream_upload_ingest(
        spark, shop(action_upload=[make_upload(1, [make_action("a")])])
    )
    cached_relations = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "InMemoryRelation" in line
    ]
    assert len(cached_relations) == 2 and compression_values == {"false"}
    assert not any(
        "deserialized" in relation or " load#" in relation
        for relation in cached_relations
    )


def test_malformed_and_duplicate_uploads_are_written_once_to_their_batch_partition(
    spark, tmp_path, output_dir
):
    # The malformed payloads are synthetic test data.
    mixed_upload = make_upload(
        1,
        [
            make_action("a", user_id=None),
            make_action("b", date=""),
            make_action(None),
            make_action("c", page_id="x"),
        ],
    )
    batches = [
        [mixed_upload, mixed_upload, make_upload(2, None), make_upload(3, [])],
        [mixed_upload],
        [make_upload(4, "[{"), make_upload(5, [make_action("d")])],
    ]
    for batch_id, uploads in enumerate(batches):
        write_file(
            tmp_path / f"action_upload.parquet/{batch_id}.parquet",
            "action_upload",
            uploads,
        )
        ingest.stream_upload_ingest(spark, str(tmp_path), output_dir=output_dir)
    accepted_df = spark.read.parquet(
        f"{output_dir}/stream_upload_ingest/uploaded_action"
    )
    assert rows(
        accepted_df.selectExpr(
            "load", "session_id", "user_id", "string(date)", "odd_date"
        )
    ) == [
        ("batch-0", "a", None, "2024-03-01", None),
        ("batch-0", "b", 1, None, ""),
        ("batch-2", "d", 1, "2024-03-01", None),
    ]
    quarantine_df = spark.read.parquet(
        f"{output_dir}/stream_upload_ingest/upload_quarantine"
    )
    assert rows(
        quarantine_df, "load", "upload_id", "element_index", "status", "payload"
    ) == [
        ("batch-0", 1, 2, "no_session", mixed_upload["payload"]),
        ("batch-0", 1, 3, "bad_id", mixed_upload["payload"]),
        ("batch-0", 2, -1, "bad_payload", None),
        ("batch-2", 4, -1, "bad_payload", "[{"),
    ]


def test_single_file_source_is_replayed_exactly_once_in_multiple_batches(
    spark, small_dir, output_dir
):
    leaderboards = [
        rows(stream_top_categories(spark, small_dir, output_dir=output_dir))
        for _ in range(2)
    ]
    assert leaderboards[0] == leaderboards[1]
    assert (
        len(list(Path(output_dir).glob("*/checkpoint/commits/[0-9]*")))
        >= BACKLOG_BATCHES
    )


def test_late_arriving_payment_clears_order_within_inclusive_payment_window(
    spark, tmp_path, output_dir
):
    land_action_file(
        tmp_path,
        "orders",
        [
            make_action("s", 0, order_product_ids="1,2,3,4"),
            make_action("other", 0, pay_product_ids="4"),
        ],
    )
    assert (
        stream_unpaid_orders(spark, str(tmp_path), output_dir=output_dir).count() == 4
    )
    land_action_file(
        tmp_path,
        "payments",
        [
            make_action("s", offset, pay_product_ids=str(product_id))
            for product_id, offset in enumerate([-1, 0, 1800, 1801], 1)
        ],
    )
    assert rows(
        stream_unpaid_orders(spark, str(tmp_path), output_dir=output_dir), "product_id"
    ) == [(1,), (4,)]


def test_running_job_picks_up_new_files(spark, tmp_path, output_dir):
    land_action_file(tmp_path, "first", [make_action("s", click_category_id=1)])
    leaderboards = []
    job_thread = threading.Thread(
        target=lambda: leaderboards.append(
            stream_top_categories(
                spark, tmp_path, output_dir=output_dir, every="1 second"
            )
        )
    )
    job_thread.start()
    try:
        wait_for(lambda: any(Path(output_dir).glob("*/checkpoint/commits/0")))
        land_action_file(
            tmp_path, "second", [make_action("s", click_category_id=2)] * 2
        )
        wait_for(lambda: any(Path(output_dir).glob("*/checkpoint/commits/1")))
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert rows(leaderboards[0], "category_rank", "category_id") == [(1, 2), (2, 1)]


def test_restored_file_with_old_mtime_is_still_read(spark, tmp_path, output_dir):
    land_action_file(tmp_path, "recent", [make_action("s", click_category_id=1)])
    stream_top_categories(spark, str(tmp_path), output_dir=output_dir)
    land_action_file(tmp_path, "restored", [make_action("s", click_category_id=2)])
    os.utime(
        tmp_path / "user_visit_action.parquet" / "restored.parquet",
        (0, time.time() - 8 * 86_400),
    )
    assert rows(
        stream_top_categories(spark, str(tmp_path), output_dir=output_dir),
        "category_id",
    ) == [(1,), (2,)]


def test_modified_single_file_source_is_rejected(spark, tmp_path, output_dir):
    write_file(
        tmp_path / "user_visit_action.parquet", "user_visit_action", [make_action("a")]
    )
    stream_top_categories(spark, str(tmp_path), output_dir=output_dir)
    write_file(
        tmp_path / "user_visit_action.parquet",
        "user_visit_action",
        [make_action("a"), make_action("b")],
    )
    with pytest.raises(RuntimeError, match="has changed"):
        stream_top_categories(spark, str(tmp_path), output_dir=output_dir)


def test_cluster_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(runner, "runs_on_one_machine", lambda _: False)
    original_conf = spark.conf.getAll
    for name in ("first", "second"):
        land_action_file(tmp_path, name, [make_action("s", click_category_id=1)])
        leaderboard_df = stream_top_categories(
            spark, str(tmp_path), output_dir=output_dir
        )
    assert rows(leaderboard_df, "category_id", "click_count") == [(1, 2)]
    assert (
        "RocksDB" in next(Path(output_dir).glob("*/checkpoint/offsets/1")).read_text()
    )
    assert spark.conf.getAll == original_conf
