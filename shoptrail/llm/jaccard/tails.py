"""Process the last fragment of the ordering: common shingles, which are too frequent to enumerate all pairs.

A document's shingles in this fragment form its `tail`. Tails are only intersected for candidate pairs.
Matching documents with no rare shingle in common must overlap in their tail prefixes, so prefix filtering finds them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.jaccard.shingles import PARITY_WORDS, JaccardThreshold
from shoptrail.operators.bloom import bloom_prefilter
from shoptrail.sources.scratch import materialize

# Approximate rows per tile (salt bucket) when comparing the documents that contain a shingle.
_TILE_ROWS = 512


def with_tails(doc_shingles: DataFrame, common_shingles: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `size`, `parity` and `tail` (its common shingles by ascending frequency)."""
    postings = doc_shingles.select("doc_id", F.explode("shingles").alias("shingle"))
    common_postings = bloom_prefilter(postings, common_shingles, "shingle").join(
        common_shingles, "shingle"
    )
    tails = common_postings.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(frequency, shingle))).shingle as tail")
    )
    return materialize(
        doc_shingles.join(tails, "doc_id", "left").selectExpr(
            "doc_id", "size", "parity", "coalesce(tail, array()) as tail"
        )
    )


def linked(
    pairs: DataFrame, tails: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the (`low`, `high`) pairs whose partial `overlap` plus tail overlap meets the threshold.

    Each row includes the total `overlap` and the Jaccard `similarity`.
    """
    for side in ("low", "high"):
        side_tails = tails.selectExpr(
            f"doc_id as {side}", f"size as {side}_size", f"tail as {side}_tail"
        )
        max_overlap = F.col("overlap") + F.size(f"{side}_tail")
        pairs = pairs.join(side_tails, side).filter(
            threshold.may_link(max_overlap, F.col(f"{side}_size"))
        )
    total_overlap = F.col("overlap") + F.size(
        F.array_intersect("low_tail", "high_tail")
    )
    return (
        pairs.withColumn("overlap", total_overlap)
        .filter(
            threshold.links(F.col("overlap"), F.col("low_size"), F.col("high_size"))
        )
        .selectExpr(
            "low",
            "high",
            "overlap",
            "overlap / (low_size + high_size - overlap) as similarity",
        )
    )


def anchor_pairs(tails: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Pair each document with the anchor document of each shingle in its tail prefix.

    A shingle's anchor is the document with the fewest rarer shingles. In a near-duplicate cluster this is
    the document closest to the source text, so a linear number of pairs connects most of the cluster.
    """
    postings = _prefix_postings(tails, threshold)
    anchors = postings.groupBy("shingle").agg(
        F.expr("min(struct(size - remaining, doc_id)).doc_id as anchor")
    )
    pairs = postings.join(materialize(anchors), "shingle").filter("doc_id <> anchor")
    return pairs.selectExpr(
        "least(doc_id, anchor) as low",
        "greatest(doc_id, anchor) as high",
        "0L as overlap",
    )


def cross_component_pairs(tails: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return candidate pairs with different `component` values that could match on tail overlap alone.

    For each shingle, only documents outside the anchor's component are compared with the rest of its
    posting list. Candidates must pass the size, positional and parity bitmap filters.
    """
    postings = _prefix_postings(tails, threshold)
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr(
            "min(struct(size - remaining, doc_id, component)).component as anchored"
        ),
        F.expr("min(component) <> max(component) as is_contested"),
        F.min("size").alias("least_size"),
        F.ceil(F.count("*") / _TILE_ROWS).alias("tiles"),
    )
    can_match = threshold.links(F.col("remaining"), F.col("size"), F.col("least_size"))
    candidates = materialize(
        postings.join(
            materialize(shingle_stats.filter("is_contested")), "shingle"
        ).filter(can_match)
    )

    non_anchor_postings = candidates.filter("component <> anchored").withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    salted_postings = candidates.withColumn(
        "tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    max_overlap = F.expr(
        f"least(a.remaining, b.remaining, (a.size + b.size - ({hamming_distance_sql})) div 2)"
    )
    return (
        non_anchor_postings.alias("a")
        .join(salted_postings.alias("b").hint("merge"), ["shingle", "tile"])
        .filter(
            F.expr("a.component <> b.component")
            & threshold.links(max_overlap, F.col("a.size"), F.col("b.size"))
        )
        .selectExpr(
            "least(a.doc_id, b.doc_id) as low",
            "greatest(a.doc_id, b.doc_id) as high",
            "0L as overlap",
        )
        .distinct()
    )


def _prefix_postings(tails: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per `shingle` in each tail's prefix: the positions with enough `remaining` shingles to match."""
    tail_length = F.size("tail").cast("bigint")
    prefix = F.filter(
        "tail",
        lambda _, position: threshold.may_link(tail_length - position, F.col("size")),
    )
    return (
        tails.filter(threshold.may_link(tail_length, F.col("size")))
        .withColumns({"length": tail_length, "tail": prefix})
        .select("*", F.posexplode("tail").alias("place", "shingle"))
        .withColumn("remaining", F.col("length") - F.col("place"))
        .drop("tail", "length", "place")
    )
