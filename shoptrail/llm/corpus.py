"""Corpus table schemas, and helpers for reading, deduplicating and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.schemas import to_ddl
from shoptrail.sources.scratch import materialize, materialize_if_needed
from shoptrail.sources.tables import table_path

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, keeping only the columns in its declared schema."""
    return spark.read.schema(to_ddl(CORPUS_TABLES[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_as_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def deduplicate_by_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per `doc_id` with the given columns, backed by files, for operators keyed by id.

    Rows with a null id are dropped. Among duplicates, the row that sorts highest by `columns` is kept.
    """
    keyed_docs = materialize_if_needed(
        docs.select(doc_id(), *columns).filter("doc_id is not null")
    )
    if keyed_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return keyed_docs
    deduplicated = keyed_docs.groupBy("doc_id").agg(
        F.max(F.struct(*keyed_docs.columns[1:])).alias("row")
    )
    return materialize(deduplicated.select("doc_id", "row.*"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id`, keeping exactly the columns of the `documents` schema."""
    return deduplicate_by_id(
        docs, *[name for name in CORPUS_TABLES["documents"] if name != "doc_id"]
    )


def bounded_sample(
    df: DataFrame, max_rows: int, keys: list[str], seed: int, condition: str = "true"
) -> DataFrame:
    """Sample at most `max_rows` rows that match `condition`, using a seeded hash of the key columns.

    A prefilter keeps only a small multiple of `max_rows`, so the final top-N task stays small for any input size.
    """
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 3 * max_rows)
        .filter(condition)
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )
