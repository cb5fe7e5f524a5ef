"""Exact deduplication by most-significant-digit radix partitioning.

Documents are bucketed by length and prefix, and each bucket is split on the following bytes until
it holds one document or its texts are exhausted. Texts in the same final bucket are byte-for-byte
equal, so hash collisions are not a concern. Digits widen at each level to limit the number of
levels, and only documents that still share a bucket carry their remaining bytes forward.

Buckets may be arbitrarily skewed. Counts are pre-aggregated before the shuffle and joined back to
the rows. Both sides are materialized, so adaptive query execution can split skewed join partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.frames import union_all
from shoptrail.llm.corpus import deduplicate_by_id
from shoptrail.llm.words import WHITESPACE
from shoptrail.operators.bloom import bloom_prefilter
from shoptrail.sources.scratch import materialize

_MAX_DIGIT_BYTES = 2**20


def remove_whitespace(text: Column) -> Column:
    """Return the text as UTF-8 bytes with ASCII whitespace removed. Null is treated as empty."""
    for character in WHITESPACE.decode():
        text = F.replace(text, F.lit(character))
    return F.coalesce(text, F.lit("")).cast("binary")


def find_exact_duplicates(
    docs: DataFrame, *, first_digit: int = 256, growth: int = 16
) -> DataFrame:
    """Return each `doc_id` with its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Texts are compared in full, ignoring whitespace. The one with the most code points is kept, with
    ties broken by smallest id. Null, empty and blank texts form one group. Ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input gives an empty result.
    The first digit is `first_digit` bytes wide, enough to get past a common opening line, and each
    subsequent digit is `growth` times as wide. Both parameters affect performance only.
    """
    docs = deduplicate_by_id(docs, "text")
    normalized = docs.select(
        "doc_id", remove_whitespace(F.col("text")).alias("content")
    )
    prefix = F.substring("content", 1, first_digit)
    prefixes = materialize(
        normalized.select(
            "doc_id", F.octet_length("content").alias("bucket"), prefix.alias("digit")
        )
    )
    candidates = _refine_buckets(prefixes, F.min("doc_id"))
    pending = materialize(
        bloom_prefilter(docs, candidates, "doc_id")
        .join(candidates, "doc_id")
        .select(
            "doc_id",
            "bucket",
            F.coalesce(F.char_length("text"), F.lit(0)).alias("code_points"),
            F.substr(remove_whitespace(F.col("text")), F.lit(first_digit + 1)).alias(
                "rest"
            ),
        )
    )

    resolved, width = [], first_digit
    while not resolved or not pending.isEmpty():
        width = min(width * growth, _MAX_DIGIT_BYTES)
        split_columns = {
            "digit": F.substring("rest", 1, width),
            "rest": F.substr("rest", F.lit(width + 1)),
        }
        refined = _refine_buckets(
            pending.withColumns(split_columns),
            F.expr("min(struct(-code_points, doc_id)).doc_id"),
        )
        resolved.append(
            refined.filter("octet_length(rest) = 0").select(
                "doc_id", "bucket", "group_size"
            )
        )
        pending = refined.filter("octet_length(rest) > 0").drop("group_size")

    return (
        prefixes.select("doc_id")
        .join(union_all(resolved), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(bucket, doc_id) as keep_id",
            "coalesce(group_size, 1L) as group_size",
        )
        .withColumn("kept", F.col("doc_id") == F.col("keep_id"))
    )


def _refine_buckets(df: DataFrame, representative_id: Column) -> DataFrame:
    """Split each `bucket` by `digit` and drop singletons. The `representative_id` aggregate keys each new bucket."""
    sub_buckets = df.groupBy("bucket", "digit").agg(
        representative_id.alias("leader"), F.count("*").alias("group_size")
    )
    joined = df.join(
        materialize(sub_buckets.filter("group_size > 1")), ["bucket", "digit"]
    )
    return materialize(
        joined.drop("bucket", "digit").withColumnRenamed("leader", "bucket")
    )
