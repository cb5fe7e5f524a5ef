"""Read input tables as streams and write their micro-batches to output tables."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.runtime import (
    runs_on_one_machine,
    get_session_with_settings,
    get_shuffle_partitions,
)
from shoptrail.sources import files
from shoptrail.sources.keyed import KeyedTable
from shoptrail.sources.schemas import INPUT_TABLES, to_ddl
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.tables import table_path

# Process a backlog in at least this many batches, so that an interruption loses only part of the work.
BACKLOG_BATCHES = 3

_MAX_FILES_PER_BATCH = 10_000
_MAX_ROWS_PER_CHUNK = 250_000
# By default Spark ignores files a week older than the newest one, which would skip restored backfills.
_MAX_FILE_AGE = "36500d"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob:
    """Runs a streaming job and manages the folder that holds its checkpoint and output tables."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        every: str | None = None,
    ):
        self._spark = spark
        self._streaming = get_session_with_settings(
            spark, _get_state_store_settings(spark, every)
        )
        self._every = every
        self._tables: list[KeyedTable] = []
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{name}"

    def read(self, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream. A folder is monitored in place for new files of any age.

        A single file is split into chunks and replayed, and must not change afterwards.
        """
        path = table_path(data_dir, table_name)
        schema = to_ddl(INPUT_TABLES[table_name])
        reader = self._spark.read.schema(schema)
        if not files.is_folder(self._spark, path):
            path = self._cut_into_pieces(path, reader.parquet(path))
        max_files = self._files_per_batch(len(reader.parquet(path).inputFiles()))
        stream_reader = self._streaming.readStream.schema(schema).options(
            maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
        )
        return stream_reader.parquet(path).selectExpr(*INPUT_TABLES[table_name])

    def table(
        self, name: str, key_columns: list[str], template_df: DataFrame
    ) -> KeyedTable:
        """Register and return a keyed output table with the schema of `template_df`."""
        self._tables.append(
            KeyedTable(
                self._spark, f"{self.folder}/{name}", key_columns, template_df.schema
            )
        )
        return self._tables[-1]

    def run_batches(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `write_batch` with each micro-batch's new or updated rows and a name that is stable across replays.

        Blocks until the backlog is processed or, if `every` is set, until the query is stopped.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            name = f"batch-{batch_id}"
            if any(name in table.loads for table in self._tables):
                # The table will skip this replayed batch, but Spark only updates its state if the rows are computed.
                batch_df.write.format("noop").mode("overwrite").save()
            write_batch(batch_df, name)

        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _files_per_batch(self, num_files: int) -> int:
        if self._every:
            return _MAX_FILES_PER_BATCH
        even_batch_size = math.ceil(num_files / BACKLOG_BATCHES)
        max_size_for_min_batches = (num_files - 1) // (BACKLOG_BATCHES - 1)
        return max(
            1, min(even_batch_size, max_size_for_min_batches, _MAX_FILES_PER_BATCH)
        )

    def _cut_into_pieces(self, path: str, df: DataFrame) -> str:
        """Copy a file's rows into smaller files, preserving content and order. Written once per job folder."""
        signature = files.get_file_signature(self._spark, path)
        if files.list_folder(self._spark, f"{self.folder}/replay") - {signature}:
            raise RuntimeError(
                f"{path} has changed since it was streamed into {self.folder}; "
                "deliver new rows as further files of a folder, or start over in a new output folder"
            )
        chunk_folder = f"{self.folder}/replay/{signature}"
        if not files.has_success_marker(self._spark, chunk_folder):
            chunk_size = max(
                1,
                min(math.ceil(df.count() / (2 * BACKLOG_BATCHES)), _MAX_ROWS_PER_CHUNK),
            )
            df.write.mode("overwrite").options(
                maxRecordsPerFile=chunk_size, **files.SUCCESS_MARKER_OPTIONS
            ).parquet(chunk_folder)
        return chunk_folder


def _get_state_store_settings(spark: SparkSession, every: str | None) -> dict[str, str]:
    """Return state store settings. State never expires, so clusters default to RocksDB to keep it on disk.

    A single machine needs only one store per core, but long-running jobs there use the session
    unchanged so that they can be stopped through `spark.streams`.
    """
    if not runs_on_one_machine(spark):
        return {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            or _ROCKSDB_PROVIDER
        }
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return {} if every else {"spark.sql.shuffle.partitions": str(num_partitions)}
