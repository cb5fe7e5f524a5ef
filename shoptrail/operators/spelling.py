"""Edit-distance similarity join using the Pass-Join partition filter (Li et al., 2011).

If a string is split into k + 1 segments, k edits leave at least one intact and near its original offset.
An equi-join on segments therefore finds every matching pair, at a cost linear in the string lengths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import materialize

# Start offset and length of segment `part` when a string of `width` code points is split into `edits` + 1 segments.
_SEGMENT_START = "part * width div (edits + 1)"
_SEGMENT_LENGTH = f"(part + 1) * width div (edits + 1) - {_SEGMENT_START}"


def find_fuzzy_matches(
    texts: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Join each `text` to every `candidate` within its `edits` threshold, adding `distance` in code points.

    `edits` must be between 1 and `max_edits` and less than half the text's length. Other columns pass
    through. Pairs are not deduplicated: each appears once per shared segment.
    """
    segment_index = F.expr("explode(sequence(0, edits))")
    segments = (
        candidates.withColumn("width", F.char_length("candidate"))
        .withColumn(
            "edits", F.explode(F.lit(list(range(1, max_edits + 1))).cast("array<int>"))
        )
        .withColumn("part", segment_index)
        .select(*candidates.columns, _hash_segment("candidate", _SEGMENT_START))
    )
    # `growth` is the candidate length minus the text length. Edits before a segment offset it by `shift`,
    # and edits after it account for the remaining length difference.
    probes = (
        texts.withColumn("edits", F.col("edits").cast("int"))
        .withColumn("growth", F.expr("explode(sequence(-edits, edits))"))
        .withColumn("shift", F.expr("explode(sequence(-edits, edits))"))
        .filter("abs(shift) + abs(growth + shift) <= edits")
        .withColumn("width", F.char_length("text") + F.col("growth"))
        .withColumn("part", segment_index)
        .filter(
            f"{_SEGMENT_START} + shift between 0 and char_length(text) - ({_SEGMENT_LENGTH})"
        )
        .select(*texts.columns, _hash_segment("text", f"{_SEGMENT_START} + shift"))
    )
    candidate_pairs = lookup_join(probes, materialize(segments), "segment").drop(
        "segment"
    )
    scored_pairs = candidate_pairs.withColumn(
        "distance", F.levenshtein("text", "candidate", max_edits)
    )
    return scored_pairs.filter("distance between 0 and edits")


def _hash_segment(column: str, start_expr: str) -> Column:
    return F.expr(
        f"xxhash64(edits, width, part, substring({column}, int({start_expr}) + 1, int({_SEGMENT_LENGTH}))) as segment"
    )
