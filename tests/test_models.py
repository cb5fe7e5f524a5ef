"""Evaluate models on held-out data and check that they handle edge-case and minimal inputs."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shoptrail.plans.models.behaviour import (
    session_anomaly_scores,
    session_behaviour_clusters,
)
from shoptrail.plans.models.embeddings import product_embeddings
from shoptrail.plans.models.forecast import category_click_forecast
from shoptrail.plans.models.keywords import keyword_category_classifier
from shoptrail.plans.models.lookalikes import lookalike_users
from shoptrail.plans.models.propensity import (
    session_order_propensity,
    user_return_prediction,
)
from shoptrail.plans.models.tastes import (
    user_age_estimate,
    user_category_recommendations,
)
from tests.support import PRODUCT_CATEGORIES_SQL, make_action, run_query, rows

MODELS = [
    session_order_propensity,
    user_return_prediction,
    user_age_estimate,
    user_category_recommendations,
    keyword_category_classifier,
    session_behaviour_clusters,
    session_anomaly_scores,
    product_embeddings,
]


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(data_dir, medium_dir):
    """Return whether to check model quality. The edge-case tables are random, so only output structure is checked."""
    return data_dir == medium_dir


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def test_order_propensity(spark, data_dir, learnable):
    labels_sql = """
        SELECT session_id, if(min(moment) < '2024-03-07', 'train', 'test'), count(order_category_ids) > 0
        FROM actions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(moment) > 0
    """
    actual = rows(session_order_propensity(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        run_query(data_dir, labels_sql, actions="parsed_action")
    )
    assert all(0 <= row[3] <= 1 for row in actual)
    if learnable:
        held_out = pd.DataFrame(
            [row[2:] for row in actual if row[1] == "test"], columns=["label", "score"]
        )
        assert area_under_curve(held_out.label, held_out.score) >= 0.65
        assert abs(held_out.score.mean() - held_out.label.mean()) <= 0.03


def test_order_propensity_features_exclude_orders_and_actions_after_cutoff(
    spark, small_dir, shop
):
    start = 8 * 86_400
    paired_actions = [
        make_action(session_id, start + offset, click_category_id=1)
        for session_id in ("twin 1", "twin 2")
        for offset in (0, 300)
    ]
    paired_actions += [
        make_action("twin 2", start + 9, order_category_ids="1"),
        make_action("twin 2", start + 9, pay_category_ids="1"),
    ]
    paired_actions += [make_action("twin 2", start + 301, search_keyword="tea")]
    actions = read_rows(small_dir, "user_visit_action") + paired_actions
    scored_df = session_order_propensity(spark, shop(user_visit_action=actions))
    first, second = rows(
        scored_df.where("session_id like 'twin%'"), "has_order", "order_score"
    )
    assert (first, second) == ((False, first[1]), (True, first[1]))


def test_return_prediction(spark, data_dir, learnable):
    labels_sql = """
        SELECT user_id, if(user_id % 5 = 0, 'test', 'train'),
               bool_or(moment::DATE BETWEEN '2024-03-04' AND '2024-03-10')
        FROM actions WHERE user_id <> 0 GROUP BY user_id HAVING min(moment) < '2024-03-04'
    """
    actual = rows(user_return_prediction(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        run_query(data_dir, labels_sql, actions="parsed_action")
    )
    assert all(0 <= row[3] <= 1 for row in actual)
    if learnable:
        held_out = pd.DataFrame(
            [row[2:] for row in actual if row[1] == "test"], columns=["label", "score"]
        )
        assert area_under_curve(held_out.label, held_out.score) >= 0.68


def test_age_estimate(spark, data_dir, learnable):
    labels_sql = """
        SELECT user_id, CASE WHEN known IS NULL THEN 'missing' WHEN user_id % 5 = 0 THEN 'test' ELSE 'train' END, known
        FROM (SELECT DISTINCT user_id, if(age BETWEEN 0 AND 100, age, NULL) AS known FROM user_info WHERE user_id <> 0)
        WHERE user_id IN (SELECT user_id FROM user_visit_action WHERE click_category_id IS NOT NULL)
    """
    actual = rows(user_age_estimate(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(run_query(data_dir, labels_sql))
    assert all(0 <= row[3] <= 100 for row in actual)
    if learnable:
        mean_age = np.mean([row[2] for row in actual if row[1] == "train"])
        ages, estimates = np.array([row[2:] for row in actual if row[1] == "test"]).T
        assert np.linalg.norm(ages - estimates) <= 0.85 * np.linalg.norm(
            ages - mean_age
        )


def test_recommendations(spark, data_dir, learnable):
    clicks_sql = """
        SELECT DISTINCT user_id, click_category_id, moment < '2024-03-07'
        FROM actions WHERE user_id <> 0 AND click_category_id IS NOT NULL AND moment IS NOT NULL
    """
    train_clicks = defaultdict(set)
    test_clicks = defaultdict(set)
    recommendations = defaultdict(list)
    for user_id, category, is_train in run_query(
        data_dir, clicks_sql, actions="parsed_action"
    ):
        (train_clicks if is_train else test_clicks)[user_id].add(category)
    user_counts = Counter(
        category for seen in train_clicks.values() for category in seen
    )
    popular_categories = sorted(
        user_counts, key=lambda category: (-user_counts[category], category)
    )
    for user_id, *recommendation in rows(
        user_category_recommendations(spark, data_dir)
    ):
        recommendations[user_id].append(recommendation)

    hits = baseline_hits = 0
    assert recommendations.keys() <= train_clicks.keys()
    for user_id, seen in train_clicks.items():
        candidates = [
            category for category in popular_categories if category not in seen
        ]
        ranks, categories, scores = (
            map(list, zip(*recommendations[user_id]))
            if recommendations[user_id]
            else ([], [], [])
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1))
        assert len(set(categories) & set(candidates)) == len(ranks)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
        hits += len(test_clicks[user_id] & set(categories))
        baseline_hits += len(test_clicks[user_id] & set(candidates[:10]))
    if learnable:
        assert hits >= 1.4 * baseline_hits


def test_keyword_classifier(spark, data_dir, learnable):
    examples_sql = """
        SELECT search_keyword, category, s.moment < '2024-03-07'
        FROM (FROM actions WHERE search_keyword <> '' AND moment IS NOT NULL) s
        ASOF JOIN (SELECT session_id, moment, min(click_category_id) AS category FROM actions
                   WHERE click_category_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL) c
        ON s.session_id = c.session_id AND s.moment <= c.moment
    """
    examples = run_query(data_dir, examples_sql, actions="parsed_action")
    counts = Counter((keyword, is_train) for keyword, _, is_train in examples)
    actual = rows(keyword_category_classifier(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        {
            (keyword, counts[keyword, True], counts[keyword, False])
            for keyword, _ in counts
        }
    )
    predictions = {row[0]: row[3] for row in actual}
    assert set(predictions.values()) <= {
        category for _, category, is_train in examples if is_train
    }
    if learnable:
        assert (
            np.mean(
                [
                    predictions[keyword] == category
                    for keyword, category, is_train in examples
                    if not is_train
                ]
            )
            >= 0.58
        )


def test_unseen_keywords_are_classified_by_tokens(spark, shop):
    train_examples = [("green tea", 1), ("iron pan", 2), ("iron pan", 2)]
    test_examples = [(" GREEN Tea ", 3), ("tea,cheap", 3), ("???", 3)]
    searches = [
        make_action(
            f"{day} {index}",
            day * 86_400,
            search_keyword=keyword,
            click_category_id=category,
        )
        for day, examples in ((0, train_examples), (8, test_examples))
        for index, (keyword, category) in enumerate(examples)
    ]
    unseen_df = keyword_category_classifier(
        spark, shop(user_visit_action=searches)
    ).where("train_examples = 0")
    assert dict(rows(unseen_df, "search_keyword", "predicted_category_id")) == {
        " GREEN Tea ": 1,
        "tea,cheap": 1,
        "???": 2,
    }


def test_behaviour_clusters(spark, data_dir):
    features_sql = """
        SELECT session_id, coalesce(date_diff('second', min(moment), max(moment)), 0), count(*),
               count(nullif(search_keyword, '')), count(click_category_id), count(order_category_ids)
        FROM actions WHERE session_id IS NOT NULL GROUP BY session_id
    """
    actual = rows(session_behaviour_clusters(spark, data_dir))
    assert [row[:6] for row in actual] == sorted(
        run_query(data_dir, features_sql, actions="parsed_action")
    )
    features, clusters = np.log1p([row[1:6] for row in actual]), np.array(
        [row[6] for row in actual]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.97
    )
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.40 * (features**2).sum()


def test_anomaly_scores_detect_bot_below_fixed_thresholds(spark, medium_dir, shop):
    bot_actions = [make_action("clockwork", 120 * i, page_id=i) for i in range(40)]
    actions = read_rows(medium_dir, "user_visit_action") + bot_actions
    action_counts = Counter(
        row["session_id"] for row in actions if row["session_id"] is not None
    )
    actual = rows(
        session_anomaly_scores(spark, shop(user_visit_action=actions)),
        "anomaly_score",
        "session_id",
    )
    assert sorted(session_id for _, session_id in actual) == sorted(action_counts)
    assert {"clockwork", action_counts.most_common(1)[0][0]} <= {
        session_id for _, session_id in actual[-len(actual) // 100 :]
    }


def test_embedding_nearest_neighbours_share_held_out_category(spark, medium_dir):
    actual = rows(product_embeddings(spark, medium_dir), "product_id", "embedding")
    category_by_product = dict(run_query(medium_dir, PRODUCT_CATEGORIES_SQL))
    assert [product_id for product_id, _ in actual] == sorted(
        category_by_product.keys() - {None}
    )
    labels = np.array(
        [str(category_by_product[product_id]) for product_id, _ in actual]
    )
    vectors = np.array([vector for _, vector in actual])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-4)
    nearest_indices = (vectors @ vectors.T - 2 * np.eye(len(actual))).argmax(axis=1)
    random_baseline = sum(
        (count / len(actual)) ** 2 for count in Counter(labels).values()
    )
    assert np.mean(labels[nearest_indices] == labels) >= 30 * random_baseline


@pytest.mark.parametrize(
    "model",
    [session_anomaly_scores, product_embeddings],
    ids=lambda model: model.__name__,
)
def test_outputs_are_finite_for_edge_case_data(spark, odd_dir, model):
    result_pdf = model(spark, odd_dir).toPandas()
    assert np.isfinite(
        np.stack(result_pdf.get("embedding", result_pdf.get("anomaly_score")))
    ).all()


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_model_runs_on_single_session(spark, shop, model):
    actions = [
        make_action(
            "s",
            offset,
            search_keyword="tea",
            click_category_id=1,
            click_product_id=offset,
        )
        for offset in range(2)
    ]
    actual = model(
        spark, shop(user_visit_action=actions, user_info=[{"user_id": 1, "age": 30}])
    ).collect()
    assert len(actual) == {product_embeddings: 2, user_category_recommendations: 0}.get(
        model, 1
    )
    assert all(value is not None for row in actual for value in row)


def test_age_estimate_handles_high_cardinality_categories(spark, shop):
    users = [
        {"user_id": user_id, "age": 20 + 40 * (user_id // 10 % 2)}
        for user_id in range(10, 12_010)
    ]
    actions = [
        make_action(
            "s", user_id=user["user_id"], click_category_id=user["user_id"] // 10
        )
        for user in users
    ]
    data_dir = shop(user_visit_action=actions, user_info=users)
    estimates = rows(user_age_estimate(spark, data_dir), "known_age", "estimated_age")
    assert len(estimates) == len(users) and all(
        abs(known - estimated) < 6 for known, estimated in estimates
    )


def test_token_seen_in_many_categories_contributes_to_prediction(spark, shop):
    examples = [("gift", category) for category in [*range(60), 7]] + [("tea", 99)] * 5
    actions = [
        make_action(f"s{n}", search_keyword=keyword, click_category_id=label)
        for n, (keyword, label) in enumerate(examples)
    ]
    predictions_df = keyword_category_classifier(spark, shop(user_visit_action=actions))
    assert rows(predictions_df, "search_keyword", "predicted_category_id") == [
        ("gift", 7),
        ("tea", 99),
    ]


def test_lookalikes_approximate_exact_nearest_neighbours(spark, medium_dir):
    clicks_sql = "SELECT user_id, click_category_id AS id FROM user_visit_action WHERE user_id <> 0 AND id IS NOT NULL"
    click_counts = pd.crosstab(*map(list, zip(*run_query(medium_dir, clicks_sql))))
    unit_vectors = click_counts.div(np.linalg.norm(click_counts, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T
    actual = rows(lookalike_users(spark, medium_dir))
    assert [row[:2] for row in actual] == [
        (user_id, rank) for user_id in click_counts.index for rank in range(1, 11)
    ]
    assert len(
        {
            (user_id, neighbour_id)
            for user_id, _, neighbour_id, _ in actual
            if user_id != neighbour_id
        }
    ) == len(actual)
    assert [row[3] for row in actual] == pytest.approx(
        [
            similarities.at[user_id, neighbour_id]
            for user_id, _, neighbour_id, _ in actual
        ]
    )
    assert (
        sum(row[3] for row in actual)
        >= 0.97 * np.sort(similarities, axis=1)[:, -11:-1].sum()
    )


def test_lookalikes_return_all_pairs_for_small_user_set(spark, shop):
    actions = [
        make_action("s", user_id=user_id, click_category_id=category)
        for user_id, category in [(1, 5), (2, 5), (3, 6), (0, 5)]
    ]
    expected = [
        (1, 1, 2, 1),
        (1, 2, 3, 0),
        (2, 1, 1, 1),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert rows(lookalike_users(spark, shop(user_visit_action=actions))) == expected


def test_forecast_captures_hourly_pattern_and_ignores_outliers_and_future_data(
    spark, shop
):
    clicks_by_day = {**dict.fromkeys(range(-4, 6), 2), 0: 50, 6: 9}
    actions = [
        make_action("s", day * 86_400, click_category_id=5)
        for day, n in clicks_by_day.items()
        for _ in range(n)
    ]
    actions.append(make_action("only later", 7 * 86_400, click_category_id=6))
    actual = rows(category_click_forecast(spark, shop(user_visit_action=actions)))
    assert len(actual) == 96
    expected_nonzero = [
        (5, f"2024-03-{day:02d}_12", 9 * (day == 7), pytest.approx(2))
        for day in range(7, 11)
    ]
    assert [row for row in actual if row[2] or row[3]] == expected_nonzero
