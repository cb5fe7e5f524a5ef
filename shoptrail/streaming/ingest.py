"""Streaming jobs that append each incoming row to a table exactly once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.frames import cached
from shoptrail.operators.uploads import accepted_rows, rejected_rows, unpack_uploads
from shoptrail.runtime import defaults
from shoptrail.sources.tables import (
    encode_date_partition,
    read_parquet_or_empty,
    replace_partitions,
)
from shoptrail.streaming.runner import StreamJob

# By default Spark tries several encodings on every cached value, which is not worth it for two reads.
# A serialized cache does not need them: PySpark already compresses whole blocks (`spark.rdd.compress`).
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def stream_upload_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming uploads and route their rows to `uploaded_action` or `upload_quarantine`.

    Uploads are deduplicated by `upload_id`. Each batch overwrites its own subpartition within each
    date, so replays are idempotent. Returns row and upload counts per received day and status.
    """
    job = StreamJob(spark, "stream_upload_ingest", output_dir, every)
    # Deduplicate per input partition first, so a heavily duplicated upload does not skew one state partition.
    uploads = job.read(data_dir, "action_upload").withColumn(
        "reader", F.spark_partition_id()
    )
    uploads = uploads.dropDuplicates(["upload_id", "reader"]).dropDuplicates(
        ["upload_id"]
    )
    parsed_df = unpack_uploads(uploads.select("upload_id", "received_at", "payload"))
    action_path = f"{job.folder}/uploaded_action"
    quarantine_path = f"{job.folder}/upload_quarantine"

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with defaults(batch_df.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS), cached(
            batch_df, StorageLevel.MEMORY_AND_DISK
        ) as cached_df:
            tagged_df = cached_df.withColumn("load", F.lit(batch_name))
            accepted_df = encode_date_partition(accepted_rows(tagged_df)).hint(
                "rebalance", "date"
            )
            replace_partitions(accepted_df, action_path, "date", "load")
            replace_partitions(
                rejected_rows(tagged_df).hint("rebalance"), quarantine_path, "load"
            )

    job.run_batches(parsed_df, write_batch)
    return (
        read_parquet_or_empty(action_path, accepted_rows(parsed_df))
        .unionByName(
            read_parquet_or_empty(quarantine_path, rejected_rows(parsed_df)),
            allowMissingColumns=True,
        )
        .groupBy(F.expr("string(date(received_at)) as received_day"), "status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("upload_id").alias("upload_count"),
        )
    )


def stream_action_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each distinct action to `distinct_action` once, no matter how late its duplicates arrive.

    The state store holds a SHA-256 digest of each row instead of the row itself. Each Arrow batch
    is deduplicated before the shuffle, so a heavily duplicated row does not skew one state partition.
    """
    job = StreamJob(spark, "stream_action_dedup", output_dir, every)
    actions = job.read(data_dir, "user_visit_action")

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # JSON includes field names and omits nulls, so distinct rows never serialize to the same string.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*actions.columns)), 256))
    locally_deduped_df = actions.mapInArrow(deduplicate_batches, actions.schema)
    deduped_df = (
        locally_deduped_df.withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    path = f"{job.folder}/distinct_action"
    job.run_batches(
        deduped_df,
        lambda batch_df, batch_name: batch_df.write.mode("overwrite").parquet(
            f"{path}/load={batch_name}"
        ),
    )
    return read_parquet_or_empty(path, actions)
