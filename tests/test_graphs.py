"""Tests comparing the graph algorithms with exact reference solutions."""

import random
from collections import Counter

import numpy as np
import pytest

from shoptrail.operators.graph import absorption
from shoptrail.operators.graph.absorption import success_chances
from shoptrail.operators.graph.communities import detect_communities
from shoptrail.operators.graph.components import component_roots
from shoptrail.plans.graphs.navigation import page_click_depth, page_order_probability
from shoptrail.plans.graphs.products import product_click_rank, product_communities
from tests.support import PRODUCT_CATEGORIES_SQL, make_action, run_query, rows

CLICK_EDGES_SQL = """
    SELECT source, target, count(*) FROM (
        SELECT click_product_id AS source,
               lead(click_product_id) OVER (PARTITION BY session_id ORDER BY moment, click_product_id) AS target
        FROM actions WHERE session_id IS NOT NULL AND moment IS NOT NULL AND click_product_id IS NOT NULL
    ) WHERE source <> target GROUP BY ALL
"""
TRANSITIONS_BEFORE_ORDER_SQL = """
    WITH kept AS (
        SELECT *, min(moment) FILTER (order_category_ids IS NOT NULL) OVER (PARTITION BY session_id) AS ordered
        FROM actions WHERE session_id IS NOT NULL AND moment IS NOT NULL
        QUALIFY (ordered IS NULL OR moment < ordered) AND page_id IS NOT NULL
    )
    SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY moment, page_id), 1, ordered IS NOT NULL
    FROM kept
"""
TRANSITION_SCHEMA = "source bigint, target bigint, weight bigint, success boolean"


def exact_pagerank(edges):
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[source], index[target]] = weight
    in_weights = weights.sum(axis=0)
    out_weights = weights.sum(axis=1)
    weights[out_weights == 0] = 1
    damped_transitions = 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(index)) - damped_transitions, np.full(len(index), 0.15 / len(index))
    )
    return [
        (node, in_weights[i], out_weights[i], pytest.approx(scores[i], rel=0.01))
        for node, i in sorted(index.items())
    ]


def exact_absorption_probabilities(transitions):
    index = {
        node: i for i, node in enumerate({transition[0] for transition in transitions})
    }
    weights = np.zeros((len(index), len(index) + 2))
    for source, target, weight, success in transitions:
        weights[index[source], index.get(target, -1 if success else -2)] += weight
    totals = weights.sum(axis=1)
    probabilities = np.linalg.solve(
        np.diag(totals) - weights[:, :-2], weights[:, -1]
    ).round(14)
    return [
        (node, totals[i], pytest.approx(probabilities[i], rel=0.002, abs=0))
        for node, i in sorted(index.items())
    ]


def modularity(edges, membership):
    total_degree = 2 * sum(weight for *_, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[membership[source]] += weight
        volumes[membership[target]] += weight
    internal_degree = sum(
        2 * weight
        for source, target, weight in edges
        if membership[source] == membership[target]
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def test_connected_components_of_long_chains(spark):
    shuffled = random.Random(2).sample(range(1000, 1300), 300)
    edges = [
        pair for chain in (range(-50, 150), shuffled) for pair in zip(chain, chain[1:])
    ] + [(5000, 5000)]
    expected = [(node, -50) for node in range(-49, 150)] + [
        (node, 1000) for node in range(1001, 1300)
    ]
    roots_df = component_roots(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )
    assert rows(roots_df, "node", "root") == expected


def test_click_rank_is_within_one_percent_of_exact_pagerank(spark, small_dir):
    actual = rows(product_click_rank(spark, small_dir))
    assert actual == exact_pagerank(
        run_query(small_dir, CLICK_EDGES_SQL, actions="parsed_action")
    )
    assert sum(score for *_, score in actual) == pytest.approx(1)


def test_click_rank_on_edge_case_data_without_broadcast(spark, odd_dir, no_broadcast):
    edges = run_query(odd_dir, CLICK_EDGES_SQL, actions="parsed_action")
    assert rows(product_click_rank(spark, odd_dir)) == exact_pagerank(edges)


def test_click_rank_handles_rank_sink_and_dangling_node(spark, shop):
    paths = {"trapped": [1, 2, 3, 4, 3], "dead end": [1, 5]}
    clicks = [
        make_action(session_id, offset, click_product_id=item)
        for session_id, path in paths.items()
        for offset, item in enumerate(path)
    ]
    expected = exact_pagerank([(1, 2, 1), (2, 3, 1), (3, 4, 1), (4, 3, 1), (1, 5, 1)])
    assert rows(product_click_rank(spark, shop(user_visit_action=clicks))) == expected


def test_click_depth_is_unbounded_and_null_for_unreachable_pages(spark, shop):
    views = [make_action("long", page, page_id=page) for page in range(25)] + [
        make_action("apart", page_id=99)
    ]
    expected = [
        (0, 0, None),
        *[(page, page, page - 1) for page in range(1, 25)],
        (99, None, None),
    ]
    assert rows(page_click_depth(spark, shop(user_visit_action=views))) == expected


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_order_probability(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = exact_absorption_probabilities(
        run_query(data_dir, TRANSITIONS_BEFORE_ORDER_SQL, actions="parsed_action")
    )
    assert rows(page_order_probability(spark, data_dir)) == expected


def test_views_are_aggregated_before_joining_orders(
    spark, small_dir, no_broadcast, monkeypatch, capsys
):
    def explain_transitions(transitions_df):
        transitions_df.explain()
        return transitions_df.select("source", "target", "weight")

    monkeypatch.setattr(
        "shoptrail.plans.graphs.navigation.success_chances", explain_transitions
    )
    page_order_probability(spark, small_dir)
    after_join, before_join = capsys.readouterr().out.split("SortMergeJoin", 1)
    assert "partial_count" in before_join and "partial_count" not in after_join


def test_absorption_handles_high_weight_cycle_and_preserves_exact_zeros(spark):
    cycle_edges = [
        (1, 2, 10**7, False),
        (2, 1, 10**7, False),
        (2, 3, 1, False),
        (1, None, 1, False),
    ]
    other_edges = [(3, None, 5, True), (3, None, 20, False), (3, 4, 2, False)]
    other_edges += [(4, 1, 1, False), (4, 5, 9, False), (7, 4, 1, False)]
    failure_only_edges = [(5, 6, 3, False), (6, 5, 1, False), (6, None, 9, False)]
    transitions = cycle_edges + other_edges + failure_only_edges
    probabilities_df = success_chances(
        spark.createDataFrame(transitions, TRANSITION_SCHEMA)
    )
    assert rows(probabilities_df) == exact_absorption_probabilities(transitions)


def make_weighted_cycle(num_pages, weight):
    terminal_transitions = [(2, None, 1, True), (1, None, 3, False)]
    return [
        (page, (page + 1) % num_pages, weight, False) for page in range(num_pages)
    ] + terminal_transitions


def make_large_site_graph(num_pages):
    rng = random.Random(0)
    links = [
        (page, rng.randrange(num_pages), rng.randint(1, 9), False)
        for page in range(num_pages)
        for _ in range(3)
    ]
    return links + [(page, None, 10, page % 50 == 0) for page in range(num_pages)]


@pytest.mark.parametrize(
    "moves, most_passes",
    [
        (make_weighted_cycle(3, 10**5), 21),
        (make_weighted_cycle(300, 10**4), 24),
        (make_large_site_graph(2100), 7),
    ],
)
def test_iteration_count_is_logarithmic_in_longest_walk_length(
    spark, monkeypatch, moves, most_passes
):
    release_calls = []
    monkeypatch.setattr(absorption, "release", release_calls.append)
    assert rows(
        success_chances(spark.createDataFrame(moves, TRANSITION_SCHEMA))
    ) == exact_absorption_probabilities(moves)
    assert len(release_calls) <= most_passes


def test_detects_loosely_linked_cliques_as_separate_communities(spark, no_broadcast):
    cliques = [
        (base + a, base + b, 3)
        for base in (0, 10, 20)
        for a in range(5)
        for b in range(a)
    ]
    edges = [*cliques, (4, 10, 1), (14, 20, 1)]
    communities_df = detect_communities(
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")
    )
    assert rows(communities_df, "node", "community") == [
        (base + node, base) for base in (0, 10, 20) for node in range(5)
    ]


def test_product_communities_meet_category_modularity_baseline_and_are_deterministic(
    spark, medium_dir
):
    edges = run_query(medium_dir, CLICK_EDGES_SQL, actions="parsed_action")
    categories = run_query(medium_dir, PRODUCT_CATEGORIES_SQL)
    actual = rows(product_communities(spark, medium_dir))
    membership = {product: community for product, _, community in actual}
    degrees = Counter(
        node for source, target, weight in edges for node in [source, target] * weight
    )
    assert {product: degree for product, degree, _ in actual} == degrees
    assert all(
        membership[community] == community <= product
        for product, community in membership.items()
    )
    assert modularity(edges, membership) >= modularity(edges, dict(categories))
    assert rows(product_communities(spark, medium_dir)) == actual
