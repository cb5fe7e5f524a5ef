"""Jobs that run the corpus operators on the full tables in a data directory and report one row per document.

Long values are replaced with digests so that runs are cheap to compare. Models are trained on a subset
of the rows and the rest are flagged `held_out`, so the reports can also be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import mixing
from shoptrail.llm.corpus import read_corpus
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.jaccard.join import near_duplicate_groups
from shoptrail.llm.language import fit_language_identifier, identify_languages
from shoptrail.llm.pii.examples import bootstrap_examples
from shoptrail.llm.pii.rules import RULE_KINDS
from shoptrail.llm.pii.tagger import find_personal_data, fit_tagger
from shoptrail.llm.quality import classify_quality
from shoptrail.llm.radix_dedup import find_exact_duplicates, remove_whitespace
from shoptrail.llm.token_files import read_checksums, write_token_files
from shoptrail.llm.tokenizing import SharedTokenizer
from shoptrail.sources.scratch import resolve_output_folder


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based matches, and all spans as `kind:start:end`."""
    docs = read_corpus(spark, data_dir)
    detections = find_personal_data(docs, fit_tagger(bootstrap_examples(docs)))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.withColumn(
        "matches", F.filter("spans", lambda span: span.by_rule)
    ).select(
        "doc_id",
        *[
            F.expr(
                f"bigint(size(filter(matches, span -> span.kind = '{kind}'))) as n_{kind}"
            )
            for kind in RULE_KINDS
        ],
        F.sha2(format_spans(F.col("matches")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Report how many words the mix samples from each document, with source weights cycling through 3, 1, 2."""
    sizes = mixing.measure(read_corpus(spark, data_dir))
    return mixing.mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, (3, 1, 2)),
        share=share,
        max_repeats=max_repeats,
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items it matches."""
    contamination = find_contamination(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
        window=window,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on three quarters of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a ranking model trained on two thirds of the labels."""
    held_out = _assign_fold(3) == 1
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality as label")
    )
    predictions = classify_quality(read_corpus(spark, data_dir), labels)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, words: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Report each document's shingle count and near-duplicate group."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), words=words, similarity=similarity
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical copy and a digest of its text with whitespace removed."""
    docs = read_corpus(spark, data_dir)
    digests = docs.select(
        "doc_id", F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def token_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files under `tokens`, then read back each document's location and checksum."""
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_files(read_corpus(spark, data_dir), tokens_dir, SharedTokenizer(spark))
    return read_checksums(spark, tokens_dir)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


JOBS = {
    job.__name__: job
    for job in (
        personal_data,
        document_languages,
        document_quality,
        exact_duplicates,
        near_duplicates,
        benchmark_contamination,
        source_mix,
        token_export,
    )
}
