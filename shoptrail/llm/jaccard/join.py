"""Find near-duplicate document pairs and groups with a vertically partitioned Jaccard similarity join.

Shingles follow one global ordering: rare shingles by hash, then common shingles by frequency.
The ordering is partitioned into fragments that count partial overlaps independently. Summing the
partial overlaps of a pair gives its exact intersection size.

1. Deduplicate identical texts, keeping one representative of each.
2. Prune documents that share too few shingles with the rest of the corpus to match (`sharing`).
3. Generate candidate pairs from the inverted index of each rare-shingle fragment (`fragments`).
4. Add the common-shingle overlap to those pairs, and find the pairs that share only common
   shingles (`tails`). When only groups are needed, skip pairs that are already connected,
   which avoids quadratic cost on large clusters of near duplicates.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.corpus import deduplicate_by_id, text_as_bytes
from shoptrail.llm.jaccard.fragments import count_fragment_overlaps
from shoptrail.llm.jaccard.sharing import shared_shingle_counts
from shoptrail.llm.jaccard.shingles import JaccardThreshold, to_shingle_sets
from shoptrail.llm.jaccard.tails import (
    anchor_pairs,
    cross_component_pairs,
    linked,
    with_tails,
)
from shoptrail.operators.bloom import bloom_prefilter
from shoptrail.operators.graph.components import component_roots
from shoptrail.sources.scratch import materialize

# Size fragments to fit in one task each, with a minimum count to keep the cluster fully utilized.
_SHINGLES_PER_FRAGMENT = 2**21
_MIN_FRAGMENTS = 64
_AVG_BYTES_PER_WORD = 6


class SimilarPairs(NamedTuple):
    """All matching pairs in a corpus. Exact duplicates are represented by their minimum id, `original`."""

    links: DataFrame  # pairs of representative ids (`low`, `high`) with their `overlap` and `similarity`
    members: DataFrame  # one row per `doc_id` with its `original`, `n_shingles` and `n_links`


def near_duplicate_groups(
    docs: DataFrame, *, words: int = 5, similarity: float = 0.8, rare_limit: int = 8
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the minimum id in its connected component.

    Shingles are n-grams of `words` words, split on ASCII whitespace with A-Z lowercased; a shorter
    text is a single shingle. Two documents match if their Jaccard similarity is at least `similarity`.
    Null, empty and blank texts never match, and long texts are not truncated. Ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input gives an empty result.
    A shingle is rare if it occurs in at most `rare_limit` documents; this only affects performance.
    """
    corpus = _FragmentedCorpus(docs, words, similarity, rare_limit)
    doc_components = corpus.copies.join(
        _find_connected_components(corpus), F.col("original") == F.col("node"), "left"
    )
    return corpus.sizes.join(doc_components, "doc_id").selectExpr(
        "doc_id",
        "size as n_shingles",
        "if(size = 0, doc_id, coalesce(root, original)) as component_id",
    )


def similar_pairs(
    docs: DataFrame, *, words: int = 5, similarity: float = 0.8, rare_limit: int = 8
) -> SimilarPairs:
    """Return all matching pairs. Arguments and edge cases are handled as in `near_duplicate_groups`.

    `n_links` counts the other documents that a document matches, including exact duplicates. A text with no
    words is its own `original` and has no matches. A cluster of n distinct near duplicates has up to n^2 / 2
    pairs and all are returned, so prefer `near_duplicate_groups` when groups are enough.
    """
    corpus = _FragmentedCorpus(docs, words, similarity, rare_limit)
    singleton_components = corpus.tails.withColumn("component", F.col("doc_id"))
    links = materialize(
        corpus.links(cross_component_pairs(singleton_components, corpus.threshold))
    )

    members = corpus.sizes.join(corpus.copies, "doc_id")
    members = materialize(
        members.selectExpr(
            "doc_id", "if(size = 0, doc_id, original) as original", "size"
        )
    )
    copy_counts = materialize(
        members.groupBy(F.col("original").alias("partner")).count()
    )
    edges = links.selectExpr(
        "stack(2, low, high, high, low) as (original, partner)"
    ).join(copy_counts, "partner")
    match_counts = edges.select("original", "count").union(
        copy_counts.selectExpr("partner", "count - 1")
    )
    degrees = materialize(
        match_counts.groupBy("original").agg(F.sum("count").alias("n_links"))
    )
    member_stats = members.join(degrees, "original").selectExpr(
        "doc_id", "original", "size as n_shingles", "n_links"
    )
    return SimilarPairs(links, member_stats)


class _FragmentedCorpus:
    """A corpus with precomputed rare-shingle overlaps. `sizes` maps ids to `size`, and `copies` to `original`."""

    def __init__(self, docs: DataFrame, words: int, similarity: float, rare_limit: int):
        if not 0 < similarity <= 1 or words < 1 or rare_limit < 1:
            raise ValueError(
                "similarity must be above 0 and at most 1, and words and rare_limit at least 1"
            )
        self.threshold = JaccardThreshold(Fraction(similarity).limit_denominator(10**6))
        docs = deduplicate_by_id(docs, text_as_bytes())
        digest_expr = "unhex(sha2(text, 256)) as digest"
        digests = materialize(
            docs.selectExpr("doc_id", digest_expr, "octet_length(text) as bytes")
        )
        representatives = materialize(
            digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
        )
        self.copies = digests.join(representatives, "digest")

        num_fragments = _estimate_fragment_count(
            digests, F.col("bytes") / _AVG_BYTES_PER_WORD
        )
        self.sizes = materialize(shared_shingle_counts(docs, words, num_fragments))
        candidates = self.sizes.filter(
            (F.col("size") > 0)
            & self.threshold.may_link(F.col("shared"), F.col("size"))
        )
        candidates = materialize(
            candidates.join(
                representatives, F.col("doc_id") == F.col("original"), "left_semi"
            )
        )
        doc_shingles = materialize(
            to_shingle_sets(
                bloom_prefilter(docs, candidates, "doc_id").join(
                    candidates, "doc_id", "left_semi"
                ),
                words,
            )
        )
        self._partial_overlaps, common_shingles = count_fragment_overlaps(
            doc_shingles,
            _estimate_fragment_count(candidates, F.col("size")),
            rare_limit,
        )
        self.tails = with_tails(doc_shingles, common_shingles)

    def links(self, tail_pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold among the rare-shingle candidates and `tail_pairs`."""
        pairs = self._partial_overlaps.unionByName(tail_pairs)
        return linked(
            pairs.groupBy("low", "high").agg(F.sum("overlap").alias("overlap")),
            self.tails,
            self.threshold,
        )


def _find_connected_components(corpus: _FragmentedCorpus) -> DataFrame:
    """Map each matched document (`node`) to the minimum id in its component (`root`). Roots have no row."""
    tails, threshold = corpus.tails, corpus.threshold
    roots = component_roots(
        corpus.links(anchor_pairs(tails, threshold)).selectExpr(
            "low as source", "high as target"
        )
    )

    labelled_tails = tails.join(roots, F.col("doc_id") == F.col("node"), "left")
    labelled_tails = labelled_tails.select(
        *tails.columns, F.coalesce("root", "doc_id").alias("component")
    )
    cross_edges = materialize(
        linked(
            cross_component_pairs(labelled_tails, threshold), tails, threshold
        ).select("low", "high")
    )
    return (
        roots
        if cross_edges.isEmpty()
        else component_roots(roots.union(cross_edges).toDF("source", "target"))
    )


def _estimate_fragment_count(docs: DataFrame, shingles: Column) -> int:
    total_shingles = docs.agg(F.sum(shingles)).first()[0] or 0
    return max(_MIN_FRAGMENTS, math.ceil(total_shingles / _SHINGLES_PER_FRAGMENT))
