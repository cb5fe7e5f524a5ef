"""Exact item co-occurrence counts across baskets.

Identical baskets are deduplicated and weighted. A narrow basket generates a bounded number of
pairs per item, which are aggregated map-side. A wide basket is never exploded into all item pairs:
items that appear in exactly the same wide baskets are equivalent, so only one representative per
equivalence class is counted. A single basket with the whole catalogue reduces to one representative.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_session, is_click
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import materialize

# Maximum items in a narrow basket, and the chunk size for splitting a wide basket across tasks.
MAX_NARROW_BASKET_ITEMS = 64


def build_click_baskets(actions: DataFrame) -> DataFrame:
    """Collect each session's clicked categories into `items`, deduplicating before the shuffle by session."""
    clicks = (
        actions.filter(has_session() & is_click())
        .select("session_id", "click_category_id")
        .distinct()
    )
    sessions = clicks.repartition("session_id").groupBy("session_id")
    return sessions.agg(F.collect_list("click_category_id").alias("items")).select(
        "items"
    )


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize the distinct `items` sets, each with a `basket` id and its frequency as `weight`."""
    itemsets = baskets.groupBy(
        F.sort_array(F.array_distinct("items")).alias("items")
    ).agg(F.count("*").alias("weight"))
    return materialize(itemsets.withColumn("basket", F.monotonically_increasing_id()))


def count_cooccurrences(
    baskets: DataFrame,
    *,
    best: int | None = None,
    narrow_items: int = MAX_NARROW_BASKET_ITEMS
) -> DataFrame:
    """Return `item`, `partner` and their co-occurrence count `together`, in both directions.

    `baskets` is the output of `deduplicate_baskets`. If `best` is set, partners outside an item's top
    `best` (by count descending, then id ascending) may be pruned. Returned counts are always exact.
    """
    narrow_baskets = baskets.filter(F.size("items") <= narrow_items).withColumn(
        "owners", F.col("items")
    )
    narrow_counts = _count_item_pairs(narrow_baskets).filter("item <> partner")
    wide_baskets = baskets.filter(F.size("items") > narrow_items)
    if wide_baskets.isEmpty():
        return narrow_counts

    basket_items = wide_baskets.select(
        "basket", "weight", F.explode("items").alias("item")
    )
    item_classes = materialize(_find_equivalent_items(basket_items))
    overlaps = materialize(
        _count_representative_overlaps(basket_items, item_classes, narrow_items)
    )
    wide_counts = _find_wide_basket_pairs(item_classes, overlaps, best)
    if best is None:
        combined_counts = narrow_counts.unionByName(wide_counts)
        return combined_counts.groupBy("item", "partner").agg(
            F.sum("together").alias("together")
        )
    # A narrow-basket pair may have been pruned from the wide-basket top-k, so add its wide count first.
    combined_counts = _add_wide_overlaps(
        narrow_counts, item_classes, overlaps
    ).unionByName(wide_counts)
    return combined_counts.groupBy("item", "partner").agg(
        F.max("together").alias("together")
    )


def _count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Sum basket weights for every pair in the cross product of a basket's `owners` and `items`."""
    return (
        baskets.select("items", "weight", F.explode("owners").alias("item"))
        .select("item", "weight", F.explode("items").alias("partner"))
        .groupBy("item", "partner")
        .agg(F.sum("weight").alias("together"))
    )


def _find_equivalent_items(basket_items: DataFrame) -> DataFrame:
    """Return each item's `delegate` (the smallest item in exactly the same baskets) and its `place` in that class."""
    # Use a 128-bit fingerprint, because the set of baskets is unbounded for a popular item.
    fingerprints = basket_items.groupBy("item").agg(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
            for half in ("low", "high")
        ]
    )
    class_window = Window.partitionBy("low", "high").orderBy("item")
    return fingerprints.select(
        "item",
        F.first("item").over(class_window).alias("delegate"),
        F.row_number().over(class_window).alias("place"),
    )


def _count_representative_overlaps(
    basket_items: DataFrame, item_classes: DataFrame, chunk_size: int
) -> DataFrame:
    """Sum the weights of the wide baskets shared by each pair of representatives, including self-pairs."""
    reduced_baskets = (
        basket_items.join(item_classes.filter("place = 1"), "item", "left_semi")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    chunks = (
        reduced_baskets.withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(chunk_size)))
        )
        .repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket", "first"
        )
        .withColumn("owners", F.slice("items", F.col("first"), chunk_size))
    )
    return _count_item_pairs(chunks).toDF("delegate", "partner_delegate", "overlap")


def _add_wide_overlaps(
    counts: DataFrame, item_classes: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Add each pair's wide-basket count to its narrow-basket count."""
    counts = lookup_join(
        counts, item_classes.select("item", "delegate"), "item", "left"
    )
    counts = lookup_join(
        counts,
        item_classes.selectExpr("item as partner", "delegate as partner_delegate"),
        "partner",
        "left",
    )
    join_key = F.expr(
        "string(delegate) || ':' || string(partner_delegate) as delegates"
    )
    counts = lookup_join(
        counts.select("*", join_key),
        overlaps.select(join_key, "overlap"),
        "delegates",
        "left",
    )
    return counts.selectExpr(
        "item", "partner", "together + coalesce(overlap, 0) as together"
    )


def _find_wide_basket_pairs(
    item_classes: DataFrame, overlaps: DataFrame, best: int | None
) -> DataFrame:
    """Return each item's partners from wide baskets only: all of them, or enough to cover the top `best`."""
    partners = item_classes.selectExpr(
        "item as partner", "delegate as partner_delegate", "place"
    )
    if best is None:
        candidates = lookup_join(overlaps, partners, "partner_delegate")
    else:
        # Keep `best` + 1 candidates, because an item appears among its own partners.
        candidates = lookup_join(
            overlaps, partners.filter(F.col("place") <= best + 1), "partner_delegate"
        )
        candidates = top_per_group(
            candidates, ["delegate"], [F.desc("overlap"), "partner"], best + 1, "rank"
        )
    # The join fans out, so repartition its small input across all tasks first.
    items = item_classes.select("item", "delegate").repartition(
        get_shuffle_partitions(item_classes.sparkSession), "item"
    )
    pairs = lookup_join(items, materialize(candidates), "delegate").filter(
        "item <> partner"
    )
    return pairs.selectExpr("item", "partner", "overlap as together")
