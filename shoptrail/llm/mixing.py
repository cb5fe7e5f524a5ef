"""Mix sources to target weights, filling each source's budget with a subset sum of whole documents.

Each source is repeated in full as many times as its target allows. For the remainder, its documents
are counted by exact size, a bounded knapsack sets a quota per size, and seeded sampling fills the
quotas. Only ids and sizes are shuffled, and the knapsack works on counts rather than documents.

The result is a sampling plan with one row per stratum (the documents of one source and size). Each row
holds a cutoff, so a document's selection is decided by comparing its own sampling key to that cutoff.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.corpus import doc_id, deduplicate_by_id, deduplicate_documents
from shoptrail.llm.tasks import Columns, map_groups
from shoptrail.operators.joins import SaltingSpec, lookup_join
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.sources.scratch import materialize

# The portion of a budget reserved for the knapsack. The rest is allocated proportionally.
_KNAPSACK_BUDGET = 2**14


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def measure(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size` (word count by default). Null or negative sizes become 0.

    Ids are handled as in `deduplicate_by_id`, and other columns are ignored.
    """
    return deduplicate_by_id(
        materialize(docs.select(*_size_columns(size))), "source", "size"
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle`, round-robin in code point order with nulls last."""
    ranked = with_global_row_number(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[(F.col("place") - 1) % len(weight_cycle)].alias("weight")
    )


def mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0
) -> DataFrame:
    """Add `source_size`, `target`, the number of `copies` and their total size (`taken`) to the output of `measure`.

    A total budget of `share` times the corpus size is split across sources by `weights`. Each source is
    capped at `max_repeats` times its own size, and the excess is redistributed. Null is treated as a regular
    source, and sources without a weight get no budget. Zero-size documents are included only in full passes.
    Sampling within a stratum hashes the seed and id, so it is deterministic. Empty input gives empty output.
    """
    with_copies = _with_copy_counts(
        sizes,
        sizes,
        _build_sampling_plan(sizes, weights, share, max_repeats, seed),
        seed,
    )
    return with_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size as taken",
        "copies",
        "source",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0
) -> DataFrame:
    """Repeat each row of `deduplicate_documents` as often as `mix` selects it by word count, keeping its id.

    No text is shuffled if the plan fits within the session's broadcast threshold. Otherwise the join is salted.
    """
    docs = deduplicate_documents(docs)
    sizes = measure(docs)
    plan = _build_sampling_plan(sizes, weights, share, max_repeats, seed)
    with_copies = _with_copy_counts(
        docs.select(*_size_columns(), F.struct("*").alias("document")),
        sizes,
        plan,
        seed,
    )
    return with_copies.select(
        "document", F.expr("explode(array_repeat(true, int(copies)))")
    ).select("document.*")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return a quota of at most `counts[i]` documents per size, with a total size as close to the budget as possible.

    Most of a large budget is allocated proportionally, which preserves the source's size distribution
    and keeps the knapsack table small. The knapsack is exact for the remaining budget.
    """
    quotas = np.zeros(len(sizes), np.int64)
    order = [i for i in np.argsort(-sizes).tolist() if sizes[i] > 0]
    fraction = max(budget - _KNAPSACK_BUDGET, 0) / max(int(sizes @ counts), 1)
    carry = 0.0
    for i in order:
        carry += fraction * sizes[i] * counts[i]
        quotas[i] = min(counts[i], carry // sizes[i])
        carry -= quotas[i] * sizes[i]
    order = np.random.default_rng(abs(seed)).permutation(np.array(order, np.int64))
    quotas[order] += _bounded_knapsack(
        sizes[order], (counts - quotas)[order], budget - int(sizes @ quotas)
    )
    return quotas


def _bounded_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the quotas, bounded by `counts`, whose total size is closest to the budget. Ties go to the smaller total."""
    # Binary splitting: bundles of 1, 2, 4, ... documents can form any count, reducing this to a 0/1 knapsack.
    bundles = [
        (size_index, min(2**power, count - 2**power + 1))
        for size_index, count in enumerate(counts.tolist())
        for power in range(count.bit_length())
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_index, (size_index, count) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = count * int(sizes[size_index])
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], last_bundle[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    quotas = np.zeros(len(sizes), np.int64)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    while remaining:
        size_index, count = bundles[last_bundle[remaining]]
        quotas[size_index] += count
        remaining -= count * sizes[size_index]
    return quotas


def _size_columns(size: Column | None = None) -> list[Column]:
    size = F.greatest(
        word_count(F.col("text")) if size is None else size, F.lit(0)
    ).cast("bigint")
    return [doc_id(), F.col("source").cast("string"), size.alias("size")]


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int, seed: int
) -> DataFrame:
    """Return each `stratum` with its source's `source_size`, `target` and full `passes`, and its cutoff (`last_drawn`)."""
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("source")
    weights = weights.groupBy(source_key).agg(F.max("weight").alias("weight"))
    histogram = materialize(
        sizes.groupBy(source_key, "size", _stratum_key()).agg(
            F.count("*").alias("documents")
        )
    )
    quotas = map_groups(
        histogram.join(
            _compute_source_targets(histogram, weights, share, max_repeats), "source"
        ),
        ["source"],
        lambda strata: _allocate_source_quotas(strata, seed),
        "source struct<source: string>, size bigint, stratum string, documents bigint, source_size bigint, "
        "target double, passes bigint, quota bigint",
    )
    quotas = materialize(quotas.drop("source", "size"))
    return materialize(
        quotas.join(
            _compute_sampling_cutoffs(sizes, quotas, seed), "stratum", "left"
        ).drop("documents", "quota")
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the size per unit of weight until no more sources reach their cap."""
    totals = histogram.groupBy("source").agg(
        F.expr("sum(size * documents) as source_size")
    )
    sources = materialize(
        totals.join(weights, "source", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    cap = F.col("source_size") * max_repeats
    size_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = F.col("weight") * size_per_weight > cap
        corpus_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * size_per_weight, cap).alias("target"),
            )
        size_per_weight = (share * corpus_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _allocate_source_quotas(histogram: pa.Table, seed: int) -> Columns:
    source_size = histogram["source_size"][0].as_py()
    target = histogram["target"][0].as_py()
    passes, budget = divmod(math.floor(target + 0.5), max(source_size, 1))
    quotas = fit_budget(
        histogram["size"].to_numpy(), histogram["documents"].to_numpy(), budget, seed
    )
    columns = dict(zip(histogram.column_names, histogram.columns))
    return {**columns, "passes": np.full(len(quotas), passes), "quota": quotas}


def _compute_sampling_cutoffs(
    sizes: DataFrame, strata: DataFrame, seed: int
) -> DataFrame:
    """Return the `quota`-th smallest sampling key as `last_drawn` for each `stratum` with a positive quota.

    The keys of n documents are split into about sqrt(n) range buckets. All buckets are counted, but only the
    one containing the cutoff is sorted, which keeps both the sorted group and the bucket list small.
    """
    quotas = strata.filter("quota > 0").select(
        "stratum", "quota", F.ceil(F.sqrt("documents")).alias("lanes")
    )
    sampling_keys = _join_strata(sizes, sizes, quotas).withColumn(
        "ticket", _sampling_key(seed)
    )
    bucket_cols = ["stratum", "lane", "quota"]
    sampling_keys = materialize(
        sampling_keys.withColumn("lane", F.expr("ticket.lot * lanes >> 32")).select(
            *bucket_cols, "ticket"
        )
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("lane")
    ) - F.col("count")
    buckets = (
        sampling_keys.groupBy(*bucket_cols)
        .count()
        .withColumn("wanted", F.col("quota") - bucket_offset)
    )
    cutoff_candidates = sampling_keys.join(
        buckets.filter("wanted between 1 and count"), bucket_cols
    )
    ranked = cutoff_candidates.withColumn(
        "place", F.row_number().over(Window.partitionBy(*bucket_cols).orderBy("ticket"))
    )
    return ranked.filter("place = wanted").selectExpr("stratum", "ticket as last_drawn")


def _with_copy_counts(
    df: DataFrame, sizes: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    copies = F.col("passes") + F.when(
        _sampling_key(seed) <= F.col("last_drawn"), 1
    ).otherwise(0)
    return _join_strata(df, sizes, plan, "left").withColumn("copies", copies)


def _join_strata(
    df: DataFrame, sizes: DataFrame, strata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `df` to `strata` on the stratum key. Hot keys are detected from `sizes`, which has no text to scan."""
    salting = SaltingSpec("doc_id", sizes.select(_stratum_key()))
    return lookup_join(
        df.select("*", _stratum_key()), strata, "stratum", how, spread=salting
    )


def _stratum_key() -> Column:
    """Build a join key from size and source. A null source omits the colon, so it differs from an empty one."""
    return F.concat_ws(":", F.col("size").cast("string"), "source").alias("stratum")


def _sampling_key(seed: int) -> Column:
    """Build a document's sort key for sampling: a seeded 32-bit hash, with its id as the tiebreaker."""
    return F.struct(
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 32).alias("lot"),
        "doc_id",
    )
