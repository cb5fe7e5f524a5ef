"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoptrail.llm.corpus import CORPUS_TABLES
from shoptrail.sources.scratch import materialize

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "size",
    "count",
    "bucket",
    "digest",
    "score",
    "spans",
    "features",
    "copies",
    "fold",
    "start",
    "n_tokens",
)


def table(spark, name, rows):
    """Build a corpus table from tuples, padding short ones with nulls and adding columns that operators must ignore."""
    df = spark.createDataFrame(_to_arrow_table(name, rows)).withColumns(
        dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("ignore me"))
    )
    return materialize(df.repartition(3))


def make_documents(spark, texts):
    """Build a documents table with sequential IDs starting at 0."""
    return table(spark, "documents", list(enumerate(texts)))


def write_corpus(folder, **tables):
    for name in CORPUS_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def has_shuffle(df):
    """Return whether the physical plan contains a shuffle exchange. Broadcast exchanges do not count."""
    return " Exchange " in df._jdf.queryExecution().executedPlan().toString()


def random_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 12))) for _ in range(count)]


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def _to_arrow_table(name, rows):
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in CORPUS_TABLES[name].items()]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
