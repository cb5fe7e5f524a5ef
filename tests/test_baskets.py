import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from shoptrail.operators.baskets import deduplicate_baskets, count_cooccurrences
from shoptrail.plans.catalog.affinity import products_ordered_together
from tests.support import make_action, rows


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    narrow_baskets = [
        rng.choices(range(-5, 70), k=rng.randrange(6)) for _ in range(150)
    ]
    wide_baskets = [
        list(range(40)),
        list(range(40)),
        list(range(25, 60)),
        rng.sample(range(60), 20),
    ]
    return narrow_baskets + wide_baskets


def compute_pair_counts(spark, baskets, **options):
    df = spark.createDataFrame([(items,) for items in baskets], "items array<bigint>")
    pair_rows = rows(
        count_cooccurrences(deduplicate_baskets(df), **options),
        "item",
        "partner",
        "together",
    )
    assert len({row[:2] for row in pair_rows}) == len(pair_rows)
    return {(item, partner): count for item, partner, count in pair_rows}


def brute_force(baskets):
    return Counter(pair for items in baskets for pair in permutations(set(items), 2))


def top_three_partners(counts):
    partners = defaultdict(list)
    for (item, partner), count in counts.items():
        partners[item].append((-count, partner))
    return {item: sorted(candidates)[:3] for item, candidates in partners.items()}


@pytest.mark.parametrize("narrow_items", [1, 8, 100])
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, baskets, narrow_items
):
    assert compute_pair_counts(
        spark, baskets, narrow_items=narrow_items
    ) == brute_force(baskets)


def test_pruning_preserves_exact_top_k_partners(spark, baskets):
    actual = compute_pair_counts(spark, baskets, best=3, narrow_items=8)
    expected = brute_force(baskets)
    assert actual.items() < expected.items()
    assert top_three_partners(actual) == top_three_partners(expected)


def test_full_catalog_orders_scale_linearly(spark, shop):
    orders = [",".join(map(str, range(size))) for size in (100_000, 99_999)] + [
        "500,99999"
    ] * 2
    data_dir = shop(
        user_visit_action=[make_action("s", order_product_ids=ids) for ids in orders]
    )
    partners_df = products_ordered_together(spark, data_dir)
    assert partners_df.count() == 1_000_000
    actual = rows(
        partners_df.filter("product_id = 500"),
        "partner_rank",
        "partner_id",
        "basket_count",
    )
    assert actual == [
        (1, 99_999, 3),
        *[(partner + 2, partner, 2) for partner in range(9)],
    ]
