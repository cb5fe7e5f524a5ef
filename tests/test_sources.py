from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shoptrail.sources import files, scratch
from shoptrail.sources.database import JdbcResultStore
from shoptrail.sources.keyed import KeyedTable
from tests.support import list_parquet_files, overridden, rows

TABLE = "session_random_extract"


@pytest.fixture
def database(spark, tmp_path):
    JdbcResultStore(spark)
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    with overridden(
        spark, {"spark.shoptrail.jdbc.url": url, "spark.shoptrail.jdbc.batchSize": "2"}
    ):
        yield JdbcResultStore(spark)


def inject_failure(df, column):
    return df.selectExpr(
        f"* except ({column})",
        f"if({column} = 'bad', raise_error('stop'), {column}) as {column}",
    )


def test_keyed_table_applies_each_load_exactly_once_across_restarts_and_compactions(
    spark, output_dir
):
    def make_batch(*records):
        return spark.createDataFrame(records, "id int, text string")

    def open_table():
        return KeyedTable(spark, output_dir, ["id"], make_batch().schema, max_deltas=2)

    assert rows(open_table().read()) == []
    for i in range(5):
        open_table().upsert(f"load-{i}", make_batch((i, "own"), (None, f"shared {i}")))
    open_table().upsert("load-1", make_batch((1, "again")))
    with pytest.raises(PySparkException):
        open_table().upsert(
            "last", inject_failure(make_batch((0, "half"), (9, "bad")), "text")
        )
    assert rows(open_table().read()) == [
        (None, "shared 4"),
        *[(i, "own") for i in range(5)],
    ]

    open_table().upsert("last", make_batch((0, "whole")))
    assert rows(
        open_table().read(matching=make_batch((0, ""), (4, "")).select("id"))
    ) == [(0, "whole"), (4, "own")]
    assert len({Path(path).parent for path in open_table().read().inputFiles()}) <= 3
    assert list(map(rows, open_table().changes("last"))) == [
        [(0, "whole")],
        [(0, "own")],
    ]
    with pytest.raises(ValueError):
        open_table().upsert("../elsewhere", make_batch())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_small_upserts_preserve_base_files_and_keep_file_count_bounded(
    spark, output_dir
):
    def make_batch(start, end, label):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"{label} as label"
        )

    table = KeyedTable(
        spark, output_dir, ["id"], make_batch(0, 0, 0).schema, max_deltas=6
    )
    table.replace("bulk", make_batch(0, 50_000, -1))
    base_files = list_parquet_files(output_dir)
    for i in range(40):
        table.upsert(f"load-{i}", make_batch(i, i + 2, i))
        assert (
            base_files <= list_parquet_files(output_dir)
            and len(list_parquet_files(output_dir)) <= 10
        )
    assert rows(table.read().filter("label >= 0")) == [
        (i, min(i, 39)) for i in range(41)
    ]


def test_cleanup_removes_only_owned_folders(spark, tmp_path):
    materialized_df = scratch.materialize(spark.range(3))
    scratch_dir = materialized_df.inputFiles()[0].rpartition("/")[0]
    scratch.release(materialized_df.select("id"))
    assert files.exists(spark, scratch_dir)
    scratch.release(materialized_df)
    files.remove_folder_if_owned(spark, str(tmp_path))
    assert not files.exists(spark, scratch_dir) and tmp_path.exists()


def test_intermediate_scratch_tables_are_released(spark):
    input_df = scratch.materialize(spark.range(3))
    intermediate_files = []

    def compute(df):
        doubled_df = scratch.materialize(df.selectExpr("2 * id as id"))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df.union(df)

    assert (
        scratch.materialize_and_release_intermediates(compute, input_df).count()
        == 2 * input_df.count()
    )
    assert not any(files.exists(spark, path) for path in intermediate_files)


def test_large_table_is_partitioned_and_key_lookup_prunes_files(spark, output_dir):
    def open_table():
        return KeyedTable(
            spark, output_dir, ["id"], base_df.schema, partition_bytes=10_000
        )

    base_df = spark.range(30_000).selectExpr("id", "'old' as text")
    open_table().replace("bulk", base_df)
    open_table().upsert(
        "small", spark.range(2, numPartitions=1).selectExpr("id", "'new' as text")
    )
    matched_df = open_table().read(matching=spark.range(1, 3))
    assert rows(matched_df) == [(1, "new"), (2, "old")]
    assert (
        len(matched_df.inputFiles()) <= 3 and len(open_table().read().inputFiles()) > 12
    )
    assert open_table().read().count() == 30_000
    assert rows(open_table().changes("small")[1]) == [(0, "old"), (1, "old")]
