"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage behind it and gives the optimizer
its true size. Every folder here is new, and is removed on `release` or when the application ends.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoptrail.frames import is_simple_scan
from shoptrail.runtime import runs_on_one_machine
from shoptrail.sources.files import create_unique_folder, remove_folder_if_owned

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_dfs: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only on a single machine."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = create_unique_folder(spark, tempfile.gettempdir(), transient=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors."""
    return create_unique_folder(spark, get_checkpoint_folder(spark), transient=True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch folder for a trial run."""
    return str(output_dir) if output_dir else create_scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch Parquet files and return a DataFrame that reads them."""
    spark = df.sparkSession
    path = create_scratch_folder(spark)
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _intermediate_dfs.get([]).append(materialized_df)
    return materialized_df


def materialize_and_release_intermediates(
    compute: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialize the result of `compute`, then release the intermediate tables it materialized."""
    intermediates: list[DataFrame] = []
    token = _intermediate_dfs.set(intermediates)
    try:
        df = compute(*args)
    finally:
        _intermediate_dfs.reset(token)
    materialized_df = materialize(df)
    release(*intermediates)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        if df in _materialized_paths:
            remove_folder_if_owned(df.sparkSession, _materialized_paths.pop(df))


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is a simple scan, so that it is cheap to reread and has a stable row order."""
    return df if is_simple_scan(df) else materialize(df)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *[column.alias(name) for name, column in aggregates.items()]
        )
    )
    return materialized_df, observation.get
