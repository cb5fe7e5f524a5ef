import numpy as np
import pytest

from shoptrail.llm.jobs import document_quality
from shoptrail.llm.quality import (
    fit_bradley_terry,
    classify_quality,
    preferences_from_labels,
    strength_quantile,
)
from tests.llm.support import make_documents, random_words, read_rows, table
from tests.support import rows


def make_labels(spark, label_rows):
    return table(spark, "labels", label_rows).withColumnRenamed("quality", "label")


def test_bradley_terry_recovers_weights_from_simulated_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(diffs)) < 1 / (1 + np.exp(-diffs @ true_weights))
    assert fit_bradley_terry(
        diffs * np.where(first_wins, 1, -1)[:, None], 1.0
    ) == pytest.approx(true_weights, abs=0.1)


@pytest.mark.parametrize("good", [20, 480])
def test_preference_pairs_rank_positives_first_and_scale_linearly(spark, good):
    pairs = rows(
        preferences_from_labels(
            make_labels(spark, [(n, int(n < good)) for n in range(500)]), draws=3
        )
    )
    assert 500 < len(pairs) <= 3 * 480
    assert all(winner < good <= loser for winner, loser in pairs)


def test_strength_quantile_lies_between_adjacent_strengths(spark):
    strengths_df = spark.range(10).selectExpr("2D * id - 7 as strength")
    assert strength_quantile(strengths_df, 0.3) == pytest.approx(-2, abs=0.01)
    assert (
        strength_quantile(strengths_df, 0) < -7
        and strength_quantile(strengths_df, 1) > 11
    )


def test_rejects_spam_at_any_position_and_scores_edge_case_rows(spark):
    clean = [" ".join(random_words(n, 40)) + "." for n in range(32)]
    spam = [f"BUY{n}!! " * 40 for n in range(32)]
    labelled = [*enumerate(clean[:30] + spam[:30])]
    unseen = [
        (100, clean[30]),
        (101, spam[30]),
        (102, clean[31] + spam[31] * 2000),
        (103, None),
        (104, ""),
        (104, ""),
    ]
    labels = [(n, int(n < 30)) for n in range(60)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    scored = rows(
        classify_quality(
            table(spark, "documents", [*labelled, *unseen, (None, "x")]),
            make_labels(spark, labels),
        )
    )
    assert [predicted for *_, predicted in scored[1:64]] == [1] * 30 + [0] * 30 + [
        1,
        0,
        0,
    ]
    assert scored[64][1:] == scored[65][1:] == scored[66][1:]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )


@pytest.mark.parametrize("marks, expected", [([(0, 0)], 0), ([(0, 1)], 1), ([], 1)])
def test_predicts_constant_with_single_class_or_no_labels(spark, marks, expected):
    assert (
        rows(
            classify_quality(
                make_documents(spark, ["a", "b"]), make_labels(spark, marks)
            ),
            "predicted",
        )
        == [(expected,)] * 2
    )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    held_out = [
        row
        for row in document_quality(spark, medium_dir).filter("held_out").collect()
        if row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.9
        )
