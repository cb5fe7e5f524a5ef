"""Import, export and update sessions stored as `name=value` text records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import parse_integer
from shoptrail.functions.records import build_record, get_field, has_field, set_field
from shoptrail.plans.sessions.rollups import session_with_user
from shoptrail.sources.scratch import resolve_output_folder
from shoptrail.sources.tables import read_table, overwrite_table

# Session record schema as (field name, column name, data type), in serialization order.
RECORD_FIELDS = (
    ("sessionid", "session_id", "string"),
    ("searchKeywords", "search_keywords", "string"),
    ("clickCategoryIds", "click_category_ids", "string"),
    ("visitLength", "visit_length", "bigint"),
    ("stepLength", "step_length", "bigint"),
    ("starttime", "start_time", "string"),
    ("age", "age", "int"),
    ("professional", "professional", "string"),
    ("city", "city", "string"),
    ("sex", "sex", "string"),
)


def session_archive_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the archived session records into the typed table `archived_session`.

    Each record produces one row. Missing, empty or unparseable fields become null.
    """
    columns = []
    for field, column, data_type in RECORD_FIELDS:
        raw_value = get_field(F.col("aggr_info"), field)
        columns.append(
            (
                raw_value
                if data_type == "string"
                else parse_integer(raw_value, data_type)
            ).alias(column)
        )
    sessions = read_table(spark, data_dir, "session_archive").select(
        "record_id", *columns
    )
    return overwrite_table(
        sessions, f"{resolve_output_folder(spark, output_dir)}/archived_session"
    )


def session_archive_set_field(
    spark: SparkSession, data_dir: str, *, field: str = "city", value: str = "withheld"
) -> DataFrame:
    """Overwrite one field in every archived record, e.g. to redact it, leaving the other fields unchanged."""
    record = F.col("aggr_info")
    return read_table(spark, data_dir, "session_archive").select(
        "record_id",
        set_field(record, field, value).alias("aggr_info"),
        has_field(record, field).alias("replaced"),
    )


def session_record_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each session and its user attributes to the `session_record` table as a text record.

    Records are stored in Parquet rather than line-delimited text because keywords may contain newlines.
    """
    record = build_record({field: F.col(column) for field, column, _ in RECORD_FIELDS})
    records = session_with_user(spark, data_dir).select(
        "session_id", record.alias("aggr_info")
    )
    return overwrite_table(
        records, f"{resolve_output_folder(spark, output_dir)}/session_record"
    )
