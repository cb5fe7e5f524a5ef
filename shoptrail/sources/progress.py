"""Job checkpoints, stored in the job's folder so reruns neither skip nor double-count input."""

import hashlib
import json
import uuid
from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.ranking import with_global_row_number
from shoptrail.sources import files
from shoptrail.sources.keyed import KeyedTable
from shoptrail.sources.tables import is_catalog, read_actions, table_path

# Hash of a file's path, size and modification time. Filtering on it prunes whole files.
_FILE_VERSION = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class CheckpointStore:
    """A folder of sequentially numbered JSON checkpoints; the latest is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._count = sum(
            name.endswith(".json") for name in files.list_folder(spark, path)
        )

    def latest(self) -> dict:
        return (
            json.loads(files.read_bytes(self._spark, self._file(self._count)))
            if self._count
            else {}
        )

    def write(self, note: dict) -> None:
        files.create_file_atomically(
            self._spark, self._file(self._count + 1), json.dumps(note).encode()
        )
        self._count += 1

    def _file(self, sequence_number: int) -> str:
        return f"{self._path}/{sequence_number:08d}.json"


class LoadBatch(NamedTuple):
    """A named batch of actions to merge into a table. If `starts_over` is set, it overwrites the table."""

    name: str
    actions: DataFrame
    starts_over: bool


def list_file_versions(spark: SparkSession, data_dir: str, table: str) -> set[int]:
    """Return the version hash of each file in an input table without opening the files.

    Catalog tables may not be file-backed, so they get a random version and are always treated as changed.
    """
    if is_catalog(data_dir):
        return {uuid.uuid4().int}
    file_listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path(data_dir, table))
    )
    return {row[0] for row in file_listing.selectExpr(_FILE_VERSION).collect()}


def fingerprint_tables(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a short hash that changes whenever any file in the given input tables changes."""
    versions = [sorted(list_file_versions(spark, data_dir, table)) for table in tables]
    return hashlib.sha256(json.dumps(versions).encode()).hexdigest()[:16]


def iter_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    table: KeyedTable,
    checkpoint_dir: str,
    loads: int = 1,
) -> Iterator[LoadBatch]:
    """Yield actions from log files not yet loaded into `table`, split into up to `loads` date ranges.

    Progress is tracked by file rather than by date, so late-arriving rows are picked up for any date.
    Rows with a null date go in the last load. If a processed file has been modified or deleted, the
    table is fully reloaded from the current log. Planned loads are saved to `checkpoint_dir` before
    the first is yielded. The caller must commit each load to `table` before requesting the next, and
    must not write any other loads to it.
    """
    checkpoint_store = CheckpointStore(spark, checkpoint_dir)
    current_files = list_file_versions(spark, data_dir, "user_visit_action")
    checkpoint = checkpoint_store.latest()
    num_committed = len(table.loads)
    full_reload = not checkpoint or not current_files.issuperset(checkpoint["files"])
    pending_loads = (
        []
        if full_reload
        else [load for load in checkpoint["loads"] if load["number"] >= num_committed]
    )
    files_to_load = sorted(
        current_files if full_reload else current_files.difference(checkpoint["files"])
    )
    if files_to_load or full_reload:
        boundaries = _compute_date_boundaries(
            _read_actions_for_file_versions(spark, data_dir, files_to_load), loads
        )
        for start_date, end_date in zip([None, *boundaries], [*boundaries, None]):
            load_spec = {
                "since": start_date,
                "until": end_date,
                "starts_over": full_reload and start_date is None,
            }
            pending_loads.append(
                {
                    "number": num_committed + len(pending_loads),
                    "files": files_to_load,
                    **load_spec,
                }
            )
        checkpoint_store.write({"files": sorted(current_files), "loads": pending_loads})

    for load in pending_loads:
        actions = _read_actions_for_file_versions(spark, data_dir, load["files"])
        if load["since"] is not None:
            actions = actions.filter(
                (F.col("date") >= load["since"]) | F.isnull("date")
            )
        if load["until"] is not None:
            actions = actions.filter(F.col("date") < load["until"])
        yield LoadBatch(f"load-{load['number']}", actions, load["starts_over"])


def _read_actions_for_file_versions(
    spark: SparkSession, data_dir: str, versions: Collection[int]
) -> DataFrame:
    actions = read_actions(spark, data_dir)
    version_literals = ", ".join(f"{version}L" for version in versions)
    return (
        actions
        if is_catalog(data_dir)
        else actions.filter(
            f"{_FILE_VERSION} in ({version_literals})" if version_literals else "false"
        )
    )


def _compute_date_boundaries(actions: DataFrame, loads: int) -> list[str]:
    """Return the start date of each load after the first, splitting the distinct dates roughly evenly."""
    if loads < 2:
        return []
    dates = with_global_row_number(
        actions.select("date").dropna().distinct(), ["date"], "place"
    )
    num_dates = dates.count()
    boundary_positions = list(
        {num_dates * load_index // loads + 1 for load_index in range(loads)} - {1}
    )
    return [
        row.date
        for row in dates.filter(F.col("place").isin(boundary_positions))
        .orderBy("place")
        .take(loads)
    ]
