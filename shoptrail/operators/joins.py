"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Spark's built-in skew handling cannot split a join whose other side is aggregated on the join
key, which is the usual case here (actions joined to their sessions), so hot keys are salted.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.frames import cached, estimate_input_bytes
from shoptrail.operators.bloom import bloom_prefilter
from shoptrail.runtime import broadcast_limit, get_shuffle_partitions
from shoptrail.sources.scratch import materialize_if_needed

# Fraction of fact rows sampled to detect hot keys. It affects partition balance, never the result.
_SAMPLE_FRACTION = 0.02
# Salt buckets are sized so that this many fill an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
_BYTES_PER_CACHED_PARTITION = 32 * 2**20


class SaltingSpec(NamedTuple):
    """Settings for salting an expensive fact table without materializing it first.

    `by` is a nearly unique fact column to derive the salt from. `keys` is a cheap DataFrame with the
    join key column, in which every hot key of the fact table is also hot.
    """

    by: str
    keys: DataFrame


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread: SaltingSpec | None = None,
    selective: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    `how` is inner, left, left_semi or left_anti. The dimension is broadcast if its input files,
    or else its materialized output, fit within the session's broadcast threshold.
    Otherwise both sides are shuffled and the fact table's hot keys are salted. A dimension that
    can be larger than its inputs must be materialized first, so that its actual size is checked.
    Set `selective` for an inner or semi join that drops most facts, to prefilter them before the shuffle.
    """
    broadcast_threshold = broadcast_limit(facts.sparkSession)
    dimension_bytes = estimate_input_bytes(dimension)
    if 0 < broadcast_threshold < dimension_bytes:
        dimension = materialize_if_needed(dimension)
        dimension_bytes = estimate_input_bytes(dimension)
    if dimension_bytes <= broadcast_threshold:
        return facts.join(F.broadcast(dimension), key, how)
    salted = _SaltedFacts(facts, key, spread)
    if selective:
        dimension = materialize_if_needed(dimension)
    facts = bloom_prefilter(salted.facts, dimension, key) if selective else salted.facts
    return facts.join(salted.spread(dimension), salted.keys, how).drop("_salt")


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins `facts` to a dimension, for reuse across iterations.

    The facts are salted, shuffled, sorted and cached once, so each join shuffles only its dimension.
    Spark cannot coalesce a cached table's partitions, so both sides use a partition count based on its size.
    """
    spark = facts.sparkSession
    facts = materialize_if_needed(facts)
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(facts) // _BYTES_PER_CACHED_PARTITION,
    )
    salted = _SaltedFacts(facts, key)

    def repartition_by_keys(df: DataFrame) -> DataFrame:
        return df.repartition(
            min(target_partitions, get_shuffle_partitions(spark)), *salted.keys
        )

    def join_dimension(dimension: DataFrame) -> DataFrame:
        # At the session's shuffle partition count, Spark shuffles the dimension only if it is not already co-partitioned.
        salted_dimension = (
            repartition_by_keys(salted.spread(dimension))
            if target_partitions < get_shuffle_partitions(spark)
            else salted.spread(dimension)
        )
        return cached_facts.join(salted_dimension.hint("merge"), salted.keys).drop(
            "_salt"
        )

    with cached(
        repartition_by_keys(salted.facts).sortWithinPartitions(*salted.keys)
    ) as cached_facts:
        yield join_dimension


class _SaltedFacts:
    """A fact table with its hot keys split into salt buckets, and the `keys` to join it on."""

    def __init__(self, facts: DataFrame, key: str, spread: SaltingSpec | None = None):
        facts = facts if spread else materialize_if_needed(facts)
        self.facts = facts
        self.keys = [key]
        self._hot = None
        buckets_by_key = _estimate_salt_buckets(spread.keys if spread else facts, key)
        if buckets_by_key:
            schema = f"{key} {facts.schema[key].dataType.simpleString()}, _pieces int"
            hot_keys = pa.table(
                {key: list(buckets_by_key), "_pieces": list(buckets_by_key.values())}
            )
            self._hot = F.broadcast(
                facts.sparkSession.createDataFrame(hot_keys, schema)
            )
            # Salting by a row's position in its file distributes even exact duplicates. Like a column hash,
            # it is stable across task retries. Null keys never match, so they can go to any partition.
            salt_source = (
                F.xxhash64(spread.by) if spread else F.monotonically_increasing_id()
            )
            salt = F.expr(
                f"if({key} is null, _place, pmod(_place, coalesce(_pieces, 1)))"
            )
            facts_with_buckets = facts.withColumn("_place", salt_source).join(
                self._hot, key, "left"
            )
            self.facts = facts_with_buckets.withColumn("_salt", salt).drop(
                "_place", "_pieces"
            )
            self.keys = [key, "_salt"]

    def spread(self, dimension: DataFrame) -> DataFrame:
        """Replicate each hot key's dimension rows once per salt bucket."""
        if self._hot is None:
            return dimension
        salt_values = F.explode(F.expr("sequence(0L, coalesce(_pieces, 1) - 1L)"))
        return (
            dimension.join(self._hot, self.keys[0], "left")
            .withColumn("_salt", salt_values)
            .drop("_pieces")
        )


def _estimate_salt_buckets(facts: DataFrame, key: str) -> dict:
    """Return the salt bucket count for each key that needs more than one, at most a few per partition."""
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        facts.sparkSession
    )
    sample = facts.select(key).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(F.grouping(key), F.count("*").alias("rows"))
    top_counts = counts.orderBy(F.desc("rows")).take(total_buckets + 1)
    total_rows = max((row_count for *_, row_count in top_counts), default=0)
    buckets_by_key = {
        value: math.ceil(total_buckets * row_count / total_rows)
        for value, is_total, row_count in top_counts
        if not is_total
    }
    return {value: count for value, count in buckets_by_key.items() if count > 1}
