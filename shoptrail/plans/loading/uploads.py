"""Ingestion and inspection of batches uploaded by the shop's app. Duplicate deliveries are deduplicated."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import to_decimal_seconds, parse_time, format_timestamp
from shoptrail.operators.uploads import (
    accepted_rows,
    rejected_rows,
    unpack_uploads,
    with_parsed_elements,
)
from shoptrail.runtime import run_in_parallel
from shoptrail.sources.schemas import ACTION_SCHEMA
from shoptrail.sources.scratch import materialize, resolve_output_folder
from shoptrail.sources.tables import (
    append_new_rows,
    encode_date_partition,
    read_parquet_or_empty,
    read_table,
    decode_date_partition,
)


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per upload, with `upload_id` and `payload`."""
    return (
        read_table(spark, data_dir, "action_upload")
        .select("upload_id", "payload")
        .distinct()
    )


@contextmanager
def unseen_payloads(
    spark: SparkSession, data_dir: str, path: str
) -> Iterator[DataFrame]:
    """Yield the payloads not yet recorded as processed at `path`, and record them if the block succeeds."""
    uploads = read_table(spark, data_dir, "action_upload")
    processed_ids = read_parquet_or_empty(path, uploads.select("upload_id"))
    yield uploads.select("upload_id", "payload").distinct().join(
        processed_ids, "upload_id", "left_anti"
    )
    append_new_rows(uploads.select("upload_id").distinct(), path, ["upload_id"])


def upload_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid upload elements into `uploaded_action`, partitioned by date.

    Invalid elements go to `upload_quarantine` with their status and raw payload. The load is idempotent:
    completed uploads are skipped, and interrupted uploads only have their missing elements appended.
    Returns the rows of both tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    key_columns = ["upload_id", "element_index"]
    with unseen_payloads(spark, data_dir, f"{folder}/completed_upload") as payloads:
        elements = materialize(unpack_uploads(payloads))
        accepted, rejected = run_in_parallel(
            spark,
            lambda: append_new_rows(
                encode_date_partition(accepted_rows(elements)),
                f"{folder}/uploaded_action",
                key_columns,
                "date",
            ),
            lambda: append_new_rows(
                rejected_rows(elements), f"{folder}/upload_quarantine", key_columns
            ),
        )
    return (
        decode_date_partition(accepted)
        .unionByName(rejected, allowMissingColumns=True)
        .select(*key_columns, "status", *ACTION_SCHEMA)
    )


def upload_first_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's element count and the session, time and keyword of its first element."""
    fields = ["session_id", "action_time", "search_keyword"]
    return (
        with_parsed_elements(read_table(spark, data_dir, "action_upload"), fields)
        .selectExpr(
            "upload_id",
            "array_size(elements) as element_count",
            *[f"get(elements, 0).{name} as {name}" for name in fields],
        )
        .distinct()
    )


def upload_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upload's clock offset as device time minus receipt time, or 0 if the device time is invalid."""
    return (
        read_table(spark, data_dir, "action_upload")
        .select(
            "upload_id",
            F.floor(to_decimal_seconds(F.col("received_at")))
            .cast("bigint")
            .alias("received"),
            parse_time(F.col("sent_time")).alias("sent"),
        )
        .distinct()
        .withColumn("received_time", format_timestamp(F.col("received")))
        .selectExpr(
            "upload_id",
            "received_time",
            "sent is not null as sent_valid",
            "coalesce(sent - received, 0) as offset_seconds",
            "coalesce(sent > received, false) as sent_after",
        )
    )
