import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.mixing import (
    fit_budget,
    measure,
    mix,
    mix_documents,
    assign_cyclic_weights,
)
from tests.llm.support import has_shuffle, table
from tests.support import overridden, rows


@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 6), min_size=1, max_size=4),
    st.floats(0, 1),
)
@settings(deadline=None, database=None)
def test_fit_budget_matches_brute_force_optimum(histogram, fraction):
    sizes, counts = np.array(list(histogram.items())).T
    budget = int(fraction * (sizes @ counts))
    selected_counts = fit_budget(sizes, counts, budget, seed=0)
    min_error = min(
        abs(sizes @ choice - budget)
        for choice in itertools.product(*[range(n + 1) for n in counts])
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(sizes @ selected_counts - budget) == min_error


def test_large_budget_is_met_exactly_and_proportionally():
    sizes = np.arange(3, 5000, 7)
    counts = np.full(714, 10**7)
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=0.001)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # Weights are assigned in code-point order (B=3, a=1, é=2, null=3) and the budget is 1.54 * 100 words.
    # B is capped first. Redistributing its excess caps é too, so a and null split the remaining 90 words 1:3.
    source_sizes = {"a": 28, "B": 10, "é": 22, None: 40}
    doc_sources = [
        source for source, num_words in source_sizes.items() for _ in range(num_words)
    ]
    docs = [
        (doc_id, " word\n", None, source) for doc_id, source in enumerate(doc_sources)
    ]
    docs += [
        (100, None, None, "B"),
        (101, "", None, "a"),
        (None, "no id", None, "a"),
        docs[0],
    ]
    sizes = measure(table(spark, "documents", docs))
    mixed_df = mix(sizes, assign_cyclic_weights(sizes, (3, 1, 2)), share=1.54)
    by_source = mixed_df.groupBy("source", "source_size", "target").sum("taken")
    assert rows(by_source) == [
        (None, 40, 67.5, 68),
        ("B", 10, 20, 20),
        ("a", 28, 22.5, 23),
        ("é", 22, 44, 44),
    ]
    assert rows(mixed_df.filter("doc_id >= 100"), "doc_id", "size", "copies") == [
        (100, 0, 2),
        (101, 0, 0),
    ]


def test_sample_meets_target_and_depends_on_seed_not_partitioning(spark, no_broadcast):
    rng = random.Random(3)
    lengths = [rng.randint(1, 90) for _ in range(600)] + [7] * 400 + [30_000]
    sizes = measure(
        table(
            spark,
            "documents",
            [(n, "w " * length, None, "web") for n, length in enumerate(lengths)],
        )
    )
    weights = spark.sql("select 'web' as source, 1D as weight")

    def collect_sample(df, seed):
        return rows(
            mix(df, weights, share=1.25, seed=seed), "doc_id", "copies", "taken"
        )

    baseline = collect_sample(sizes, 0)
    assert sum(num_words for *_, num_words in baseline) == int(
        1.25 * sum(lengths) + 0.5
    )
    assert set(Counter(copies for _, copies, _ in baseline)) == {1, 2}
    assert (
        baseline == collect_sample(sizes.repartition(5), 0) != collect_sample(sizes, 1)
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_mix_documents_repeats_rows_by_copy_count(spark, broadcast_limit):
    rng = random.Random(5)
    lengths = [rng.randint(0, 12) for _ in range(300)] + [30_000]
    docs = [
        (n, "w " * length, "en", [None, "", "a:b"][n % 3], n)
        for n, length in enumerate(lengths)
    ]
    docs += [(n, "one hot stratum", None, "web", None) for n in range(1000, 1700)] + [
        (2000, None, None, "web", None)
    ]
    docs_df = table(spark, "documents", [*docs, docs[0], (None, "no id")])
    weights = assign_cyclic_weights(docs_df, (3, 1, 2))
    copies = dict(rows(mix(measure(docs_df), weights, share=0.1), "doc_id", "copies"))

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        mixed_df = mix_documents(docs_df, weights, share=0.1)
        assert has_shuffle(mixed_df) == (broadcast_limit == "-1")
        assert rows(mixed_df) == [doc for doc in docs for _ in range(copies[doc[0]])]
    assert set(copies.values()) == {0, 1, 2}
    assert {copies[n] for n in range(1000, 1700)} == {0, 1}
