import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail.llm import kneser_ney
from shoptrail.llm.corpus import text_as_bytes
from shoptrail.llm.jobs import document_languages
from shoptrail.llm.language import (
    fit_language_identifier,
    identify_languages,
    filter_known_languages,
    drop_rejected,
)
from tests.llm.support import (
    make_documents,
    random_words,
    read_rows,
    has_shuffle,
    table,
)
from tests.support import rows

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"front": "abcdefg", "back": "stuvwxyz", "greek": "αβγδεζ"}
TRAINING_TEXTS = ["the cat sat on the mat", "that hat", "the cat sat on the mat"]


def random_text(lang, seed, num_words=60):
    return " ".join(random_words(seed, num_words, ALPHABETS[lang]))


def reference_probability(ngram):
    ngrams = [
        f"   {text} "[i : i + 4]
        for text in TRAINING_TEXTS
        for i in range(len(text) + 1)
    ]
    counts = Counter(
        ngrams
        if len(ngram) == 4
        else (suffix[1:] for suffix in {g[-len(ngram) - 1 :] for g in ngrams})
    )
    backoff = (
        reference_probability(ngram[1:])
        if len(ngram) > 1
        else 1 / kneser_ney.CODE_POINTS
    )
    next_counts = [count for g, count in counts.items() if g[:-1] == ngram[:-1]]
    return (
        (max(counts[ngram] - 0.75, 0) + 0.75 * len(next_counts) * backoff)
        / sum(next_counts)
        if next_counts
        else backoff
    )


def reference_entropy(training_texts, text):
    def extract_ngrams(doc):
        padded = f"   {doc} "
        return [padded[i : i + 4] for i in range(len(doc) + 1)]

    counts, by_context = Counter(
        ngram for doc in training_texts for ngram in extract_ngrams(doc)
    ), defaultdict(Counter)
    for _ in range(4):
        for ngram, count in counts.items():
            by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)
    bits = []
    for ngram in extract_ngrams(text):
        prob = 1 / kneser_ney.CODE_POINTS
        for next_counts in filter(
            None, (by_context[ngram[start:3]] for start in (3, 2, 1, 0))
        ):
            prob = (
                max(next_counts[ngram[-1]] - 0.75, 0) + 0.75 * len(next_counts) * prob
            ) / next_counts.total()
        bits.append(-math.log2(prob))
    return np.mean(bits)


def trained_model(spark):
    docs = table(spark, "documents", [(0, text, "en") for text in TRAINING_TEXTS])
    (model,) = kneser_ney.train(docs.select("lang", text_as_bytes())).arrays
    return model


def test_cross_entropy_matches_reference_formula(spark):
    normalized = "   the hat sat ß "
    bits = [
        -math.log2(reference_probability(normalized[i : i + 4]))
        for i in range(len(normalized) - 3)
    ]
    entropies, lengths = kneser_ney.cross_entropies(
        ["cat", "1. The HAT, sat\n\nß!"], [trained_model(spark)]
    )
    assert (entropies[1, 0], lengths[1]) == (
        pytest.approx(np.mean(bits), rel=1e-5),
        len(bits),
    )


def test_model_contains_all_ngrams_and_probabilities_sum_to_one(spark):
    model = trained_model(spark)
    four_grams = {
        f"   {text} "[i : i + 4]
        for text in TRAINING_TEXTS
        for i in range(len(text) + 1)
    }
    assert len(model.counts.keys) == len(
        {ngram[start:] for ngram in four_grams for start in range(4)}
    )
    ngrams = np.array(
        [[*map(ord, "he "), code_point] for code_point in range(1, 200)], np.uint32
    )
    (probs,) = kneser_ney.probabilities(ngrams, [model])
    assert probs.sum() + probs[-1] * (
        kneser_ney.CODE_POINTS - len(ngrams)
    ) == pytest.approx(1)


def test_rare_ngrams_are_retained_in_heavily_duplicated_training_data(spark):
    rare_text = random_text("back", 1)
    texts = [random_text("front", 0, 1000)] * 70 + [rare_text]
    assert sum(map(len, texts)) > 500_000
    # Rows with the same doc_id share a fold, so all of them are used for training.
    identifier = fit_language_identifier(
        table(spark, "documents", [(0, text, "front") for text in texts])
    )
    eval_texts = [rare_text, random_text("back", 2), random_text("front", 3)]
    actual = rows(
        identify_languages(make_documents(spark, eval_texts), identifier),
        "doc_id",
        "cross_entropy",
    )
    assert [bits for _, bits in actual] == pytest.approx(
        [reference_entropy(texts, text) for text in eval_texts], rel=1e-5
    )


def test_join_fallback_matches_broadcast_models(spark, monkeypatch):
    languages = [*ALPHABETS] * 45
    labelled = table(
        spark,
        "documents",
        [(n, random_text(lang, n, 1000), lang) for n, lang in enumerate(languages)],
    )
    unseen = [(n, random_text(lang, -n)) for n, lang in enumerate([*ALPHABETS] * 3)]
    unseen += [
        unseen[0],
        (None, "Fade!"),
        (20, None),
        (21, "12"),
        (22, "другой язык " * 9),
        (23, "sty " * 600_000),
    ]
    docs = table(spark, "documents", unseen)
    no_letters = make_documents(spark, ["1 + 2"])
    broadcast_model = fit_language_identifier(labelled)
    monkeypatch.setattr(kneser_ney, "_BROADCAST_ENTRIES", 100)
    join_model = fit_language_identifier(labelled)

    assert broadcast_model.models.arrays and join_model.models.arrays is None
    assert (join_model.limits, join_model.sharpness) == (
        broadcast_model.limits,
        broadcast_model.sharpness,
    )
    assert rows(identify_languages(docs, join_model)) == rows(
        identify_languages(docs, broadcast_model)
    )
    assert rows(drop_rejected(docs, join_model)) == rows(
        drop_rejected(docs, broadcast_model)
    )
    assert rows(identify_languages(no_letters, join_model)) == [
        (0, "und", 0.0, None, True)
    ]


def test_identifies_known_languages_and_rejects_unknown(spark):
    labelled = [
        (n, random_text(lang, n), lang)
        for n, lang in enumerate(["front", "back"] * 60 + ["greek"])
    ]
    labelled += [
        (200, None, "front"),
        (201, "hijk", None),
        (202, "123", "digits"),
        labelled[0],
        (None, "abc", "front"),
    ]
    identifier = fit_language_identifier(table(spark, "documents", labelled))
    unseen = [
        (None, "Fade!"),
        (0, None, "front"),
        (1, "12 + 3"),
        (2, random_text("back", -2).upper(), "front"),
        (3, random_text("greek", -3)),
        (4, random_text("front", -4, 100) + " " + random_text("back", -4, 40_000)),
        (5, "это совсем другой язык и другие буквы"),
    ]
    docs = table(spark, "documents", unseen)
    predictions_df = identify_languages(docs, identifier)
    predictions = rows(predictions_df, "doc_id", "lang_pred", "rejected")
    assert predictions[:3] == [
        (None, "front", False),
        (0, "und", True),
        (1, "und", True),
    ]
    assert predictions[3:6] == [
        (2, "back", False),
        (3, "greek", False),
        (4, "back", False),
    ]
    assert predictions[6][1] in ALPHABETS and predictions[6][2]
    assert all(0 <= score <= 1 for (score,) in rows(predictions_df, "score"))

    accepted_df = drop_rejected(docs, identifier)
    assert not has_shuffle(accepted_df)
    assert rows(accepted_df) == rows(
        docs.filter("doc_id is null or doc_id in (2, 3, 4)")
    )


def test_leave_one_out_entropy_matches_model_trained_without_text(spark):
    texts = sorted(set(TRAINING_TEXTS))
    actual = kneser_ney.leave_one_out_cross_entropies(
        texts, trained_model(spark), np.array([*map(TRAINING_TEXTS.count, texts)])
    )
    expected = [
        reference_entropy([other for other in TRAINING_TEXTS if other != text], text)
        for text in texts
    ]
    assert actual == pytest.approx(expected)


def test_labelled_gibberish_does_not_inflate_rejection_threshold(spark):
    clean = [(n, random_text("front", n), "front") for n in range(1000)]
    # Synthetic documents made of random letters.
    gibberish = [
        (n, " ".join(random_words(n, 200)), "front") for n in range(1000, 1030)
    ]
    identifier = fit_language_identifier(table(spark, "documents", clean + gibberish))
    unseen = make_documents(
        spark, [random_text("front", -1), " ".join(random_words(2000, 200))]
    )
    assert rows(identify_languages(unseen, identifier), "doc_id", "rejected") == [
        (0, False),
        (1, True),
    ]


def test_language_is_undetermined_without_labels(spark):
    docs = table(spark, "documents", [(0, "some text")])
    assert rows(identify_languages(docs, fit_language_identifier(docs))) == [
        (0, "und", 0.0, None, True)
    ]
    assert drop_rejected(docs, fit_language_identifier(docs)).isEmpty()
    assert filter_known_languages(docs).isEmpty()


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir)}
    held_out = document_languages(spark, medium_dir).filter("held_out").collect()
    accuracy = np.mean([true_labels[row.doc_id] == row.lang_pred for row in held_out])
    assert len(held_out) > 200 and accuracy > 0.96
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
    assert np.mean([row.rejected for row in held_out]) < 0.01
