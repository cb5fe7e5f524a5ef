"""Helpers for building test tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.jobs import JOBS
from shoptrail.sources.schemas import INPUT_TABLES
from shoptrail.statements import build_statement

NOON = datetime(2024, 3, 1, 12)
PRODUCT_CATEGORIES_SQL = "SELECT click_product_id, min(click_category_id) FROM user_visit_action GROUP BY ALL"

# The task ID and reporting date that the SQL statements assume.
_STATEMENT_OPTIONS = {"task_id": 2, "day": "2024-03-01"}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_action(session_id, offset_seconds=0, **columns):
    """Build an action row for user 1 on page 1, `offset_seconds` after noon on 1 March 2024."""
    event_time = NOON + timedelta(seconds=offset_seconds)
    defaults = {
        "date": str(event_time.date()),
        "user_id": 1,
        "page_id": 1,
        "action_time": str(event_time),
    }
    return {**defaults, "session_id": session_id, **columns}


def make_change(change_id, offset_seconds, op, **columns):
    """Build a change record for user 1, `offset_seconds` after noon on 1 March 2024."""
    return {
        "change_id": change_id,
        "changed_at": NOON + timedelta(seconds=offset_seconds),
        "op": op,
        "user_id": 1,
        **columns,
    }


def make_task(task_id, **parameters):
    return {"task_id": task_id, "task_param": json.dumps(parameters)}


def make_upload(upload_id, payload):
    text = json.dumps(payload) if isinstance(payload, list) else payload
    return {"upload_id": upload_id, "received_at": NOON, "payload": text}


def write_file(path, table, rows):
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in INPUT_TABLES[table].items()
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    for table in INPUT_TABLES:
        write_file(Path(data_dir, f"{table}.parquet"), table, tables.get(table, []))
    return str(data_dir)


@contextmanager
def overridden(spark, settings):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_job(name, spark, data_dir, **options):
    """Run a job, also passing any entries of `_STATEMENT_OPTIONS` that it accepts."""
    statement_options = {
        key: value
        for key, value in _STATEMENT_OPTIONS.items()
        if key in (JOBS[name].__kwdefaults__ or {})
    }
    return JOBS[name](spark, data_dir, **statement_options, **options)


def rows(frame, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    collected = map(tuple, (frame.select(*columns) if columns else frame).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(spark, column_fn, inputs, data_type="string"):
    """Apply a column function to each input and return the results."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(inputs, _ARROW_TYPES[data_type])})
    )
    return [row[0] for row in df.select(column_fn(df.value)).collect()]


def run_query(data_dir, sql, **statements):
    """Query the input tables in DuckDB. Each keyword argument exposes a named SQL statement as a table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for alias, name in statements.items():
            connection.execute(f"CREATE TABLE {alias} AS {build_statement(name)}")
        return connection.sql(sql).fetchall()


def assert_matches_statement(frame, data_dir, name, *, may_be_empty=False):
    """Assert that the DataFrame's schema and rows match the result of the named SQL statement."""
    expected_schema = run_query(data_dir, f"DESCRIBE {build_statement(name)}")
    assert frame.dtypes == [
        (column, _SPARK_TYPES.get(data_type, data_type.lower()))
        for column, data_type, *_ in expected_schema
    ]
    actual = _to_multiset(frame.collect())
    expected = _to_multiset(run_query(data_dir, build_statement(name)))
    assert expected or may_be_empty
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def list_parquet_files(directory):
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def _to_multiset(records):
    return Counter(
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in records
    )
