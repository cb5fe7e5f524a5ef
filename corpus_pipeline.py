"""Convert raw documents to token files for training: `python corpus_pipeline.py run --data-dir FOLDER`.

Each stage consumes the previous stage's output. All but the last return the `documents` schema.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.cli import main
from shoptrail.llm import mixing
from shoptrail.llm.corpus import read_corpus, deduplicate_documents
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.jaccard.join import near_duplicate_groups
from shoptrail.llm.language import filter_known_languages
from shoptrail.llm.token_files import read_checksums, write_token_files
from shoptrail.llm.tokenizing import SharedTokenizer
from shoptrail.operators.bloom import bloom_anti_join
from shoptrail.runtime import defaults
from shoptrail.sources.scratch import (
    materialize,
    materialize_and_release_intermediates,
    resolve_output_folder,
    release,
)

# Spark config key for the token output folder, which must be new. If unset, output goes to scratch space.
TOKEN_FOLDER = "spark.shoptrail.corpus.tokenDir"
# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)
# Spark's default batch sizes suit small rows. Thousands of full texts take tens of megabytes in the Parquet
# reader, the Arrow buffers and the Python worker, and executors retain much of that memory between stages.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    """Decorate a stage so that the jobs it triggers use small Parquet and Arrow batches."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with defaults(docs.sparkSession, _SMALL_BATCH_CONF):
            return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the `lang` column."""
    return filter_known_languages(deduplicate_documents(docs))


@_with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard threshold 0.8 on five-word shingles)."""
    docs = deduplicate_documents(docs)
    return _exclude_documents(
        docs,
        near_duplicate_groups(docs, words=5, similarity=0.8).filter(
            "doc_id <> component_id"
        ),
    )


@_with_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a `benchmark` item, or contain a shorter item in full."""
    docs = deduplicate_documents(docs)
    return _exclude_documents(
        docs,
        find_contamination(docs, read_corpus(spark, sf_dir, "benchmark")).filter(
            "n_hit > 0"
        ),
    )


@_with_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero, one or two times under the same id."""
    docs = deduplicate_documents(docs)
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


@_with_small_batches
def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row as token ids, and return each row's location and checksum as read back from the files."""
    output_dir = resolve_output_folder(spark, spark.conf.get(TOKEN_FOLDER, None))
    write_token_files(docs, output_dir, SharedTokenizer(spark))
    return read_checksums(spark, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_release_intermediates(stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return bloom_anti_join(docs, materialize(excluded_docs.select("doc_id")), "doc_id")


if __name__ == "__main__":
    main(jobs={"run": run})
