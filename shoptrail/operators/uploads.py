"""Parse and validate the JSON batches uploaded by the shop's app."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.frames import with_column_no_inline
from shoptrail.functions.json_text import parse_objects
from shoptrail.functions.numbers import parse_integer
from shoptrail.functions.times import parse_time
from shoptrail.sources.schemas import ACTION_SCHEMA

_ID_FIELDS = [
    name for name, data_type in ACTION_SCHEMA.items() if data_type == "bigint"
]


def with_parsed_elements(uploads: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse `payload` into `elements`, with `fields` as strings; null if it is not a JSON array of objects."""
    return with_column_no_inline(
        uploads, "elements", parse_objects(F.col("payload"), fields)
    )


def unpack_uploads(uploads: DataFrame) -> DataFrame:
    """Explode uploads into one row per element, with `element_index`, `status` and the action columns.

    Action columns are populated only when the status is `ok`. A malformed payload produces a single
    `bad_payload` row at index -1. Input columns are preserved, but `payload` is null in accepted rows.
    """
    elements = (
        with_parsed_elements(uploads, ACTION_SCHEMA)
        .withColumn("unreadable", F.col("elements").isNull())
        .select(
            *uploads.columns,
            "unreadable",
            F.posexplode_outer("elements").alias("place", "element"),
        )
        .filter("unreadable or place is not null")
    )
    raw_fields = {name: F.col(f"element.{name}") for name in ACTION_SCHEMA}
    parsed_fields = {
        **raw_fields,
        **{name: parse_integer(raw_fields[name]) for name in _ID_FIELDS},
    }
    status = (
        F.when(F.col("unreadable"), "bad_payload")
        .when(raw_fields["session_id"].isNull(), "no_session")
        .when(parse_time(raw_fields["action_time"]).isNull(), "bad_time")
    )
    for name in _ID_FIELDS:
        status = status.when(
            raw_fields[name].isNotNull() & parsed_fields[name].isNull(), "bad_id"
        )
    is_accepted = F.col("status") == "ok"
    return with_column_no_inline(elements, "status", status.otherwise("ok")).select(
        *[name for name in uploads.columns if name != "payload"],
        F.coalesce("place", F.lit(-1)).alias("element_index"),
        "status",
        *[
            F.when(is_accepted, value).alias(name)
            for name, value in parsed_fields.items()
        ],
        F.when(~is_accepted, F.col("payload")).alias("payload"),
    )


def accepted_rows(unpacked: DataFrame) -> DataFrame:
    """Return the valid rows from `unpack_uploads` for loading into the action table."""
    return unpacked.filter("status = 'ok'").drop("payload")


def rejected_rows(unpacked: DataFrame) -> DataFrame:
    """Return the invalid rows from `unpack_uploads` for quarantine, including the raw payload."""
    return unpacked.filter("status <> 'ok'").drop(*ACTION_SCHEMA)
