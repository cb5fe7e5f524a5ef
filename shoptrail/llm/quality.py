"""Document quality scoring with a Bradley-Terry model.

A document's strength is a weighted sum of its features, and document A is preferred to document B
with probability sigmoid(strength_A - strength_B). The weights minimise the logistic loss on pairwise
preferences. Strengths are only relative, so the classification threshold is set at a quantile.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import list_array, run_offsets, unpack
from shoptrail.llm.corpus import bounded_sample, doc_id, text_as_bytes
from shoptrail.llm.tasks import Columns, map_slices
from shoptrail.llm.words import WHITESPACE, ngram_hashes, split_words
from shoptrail.sources.scratch import materialize

# Each character class yields one feature: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "bars": "|\t",
    "symbols": "#$%&*^~_\\",
    "markup": "<>{}[]=",
    "line_ends": "\n",
}
_WORD_FEATURES = (
    "repeated_words",
    "doubled_words",
    "commonest_word",
    "repeated_phrases",
    "short_words",
    "long_words",
)
FEATURE_NAMES = (*_CHARACTER_CLASSES, *_WORD_FEATURES, "brevity")

_CHARACTER_CLASS_MATRIX = np.array(
    [
        [chr(code) in chars for chars in _CHARACTER_CLASSES.values()]
        for code in range(256)
    ],
    float,
)
_NEWTON_STEPS = 50
# Quantiles are approximated from a histogram with this many bins per unit of asinh(strength), a few thousand in total.
_BINS_PER_UNIT = 1024


def describe(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `features`: the `FEATURE_NAMES` ratios over the full text, then their square roots.

    Null text is treated as empty, for which every feature except brevity is 0. Null and duplicate
    ids pass through, and other columns are ignored.
    """
    return map_slices(
        docs.select(doc_id(), text_as_bytes()),
        _extract_features,
        "doc_id bigint, features array<float>",
    )


def preferences_from_labels(
    labels: DataFrame, *, draws: int = 8, seed: int = 0
) -> DataFrame:
    """Sample preference pairs of a `winner` with `label` 1 and a `loser` with `label` 0.

    Each draw hashes documents into buckets and pairs every majority-class document with its bucket's
    minority-class representative, if any, so the pair count is linear in the input size. Rows with
    any other label or a null id are ignored. The result is empty unless both classes are present.
    """
    labels = labels.filter("doc_id is not null")
    n_positive, n_negative = labels.agg(
        F.expr("count_if(label = 1)"), F.expr("count_if(label = 0)")
    ).first()
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "draw", "doc_id"),
        F.lit(max(min(n_positive, n_negative), 1)),
    )
    exploded = labels.select(
        doc_id(), "label", F.explode(F.lit(list(range(draws)))).alias("draw")
    )
    bucketed = exploded.withColumn("seat", bucket)
    minority_label = int(n_positive < n_negative)
    representative = F.min_by("doc_id", F.xxhash64("doc_id", "draw")).alias("holder")
    representatives = (
        bucketed.filter(F.col("label") == minority_label)
        .groupBy("draw", "seat")
        .agg(representative)
    )
    pairs = bucketed.filter(F.col("label") == 1 - minority_label).join(
        materialize(representatives), ["draw", "seat"]
    )
    return pairs.select(
        *(("holder", "doc_id") if minority_label else ("doc_id", "holder"))
    ).toDF("winner", "loser")


def fit_ranking(
    doc_features: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 100_000,
    penalty: float = 1.0,
    seed: int = 0,
) -> list[float]:
    """Fit feature weights with Newton's method on a seeded sample of at most `max_pairs` preferences.

    Pairs are deduplicated, and those referencing an unknown document are dropped. With no pairs, all weights are 0.
    """
    pairs = materialize(preferences.select("winner", "loser").distinct())
    sample = materialize(bounded_sample(pairs, max_pairs, pairs.columns, seed))
    for side in ("winner", "loser"):
        sample = sample.join(
            doc_features.selectExpr(f"doc_id as {side}", f"features as of_{side}"), side
        )
    difference = F.max(
        F.zip_with("of_winner", "of_loser", lambda winner, loser: winner - loser)
    ).alias("difference")
    table = sample.groupBy("winner", "loser").agg(difference).toArrow()
    table = table.sort_by([("winner", "ascending"), ("loser", "ascending")])
    differences = (
        table["difference"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2 * len(FEATURE_NAMES))
    )
    return fit_bradley_terry(differences.astype(float), penalty).tolist()


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Return the weights minimising logistic loss on winner-minus-loser rows, with an L2 penalty on scaled features."""
    scale = np.sqrt((differences**2).sum(axis=0) / max(len(differences), 1)) + 0.01
    scaled = differences / scale
    weights = np.zeros(len(scale))

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ candidate).sum()
            + penalty * (candidate @ candidate) / 2
        )

    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        hessian = (
            scaled.T * (error_prob * (1 - error_prob))
        ) @ scaled + penalty * np.eye(len(scale))
        step = np.linalg.solve(hessian, scaled.T @ error_prob - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights / scale


def with_strength(doc_features: DataFrame, weights: list[float]) -> DataFrame:
    """Replace the `features` column with its weighted sum, `strength`."""
    strength = " + ".join(
        f"features[{index}] * {weight!r}D" for index, weight in enumerate(weights)
    )
    return doc_features.withColumn("strength", F.expr(strength)).drop("features")


def strength_quantile(ranked: DataFrame, quantile: float) -> float:
    """Approximate a `strength` quantile as the midpoint between neighbouring bins. Return 0 for empty input."""
    histogram = sorted(
        ranked.groupBy(F.floor(F.asinh("strength") * _BINS_PER_UNIT)).count().collect()
    )
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    split_index = np.argmin(
        np.abs(np.append(0, np.cumsum(counts)) - quantile * counts.sum())
    )
    upper_edges = np.append(bins[0] - 1, bins + 1)
    lower_edges = np.append(bins, bins[-1] + 2)
    return float(
        np.sinh(
            np.array([upper_edges[split_index], lower_edges[split_index]])
            / _BINS_PER_UNIT
        ).mean()
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, *, max_pairs: int = 100_000, seed: int = 0
) -> DataFrame:
    """Return `strength`, a `score` in [0, 1] and `predicted` (1 if score >= 0.5) for each row of `describe`.

    `labels` has `doc_id` and `label`, 1 for good and 0 for bad; duplicate ids use the lowest label.
    The threshold is the quantile that rejects as many labelled documents as are labelled bad, and
    the score is the probability of being preferred to a document at the threshold. Identical texts
    tie. If only one class is labelled, every document gets that class; with no labels, all score 0.5.
    """
    doc_features = materialize(describe(docs))
    labels = (
        labels.filter("label in (0, 1)")
        .groupBy(doc_id())
        .agg(F.min("label").alias("label"))
    )
    labelled = materialize(doc_features.join(labels, "doc_id"))
    weights = fit_ranking(
        labelled,
        preferences_from_labels(labelled, seed=seed),
        max_pairs=max_pairs,
        seed=seed,
    )
    negative_fraction = labelled.agg(F.avg(1 - F.col("label"))).first()[0] or 0.0
    threshold = strength_quantile(with_strength(labelled, weights), negative_fraction)
    scored = with_strength(doc_features, weights).withColumn(
        "score", 1 / (1 + F.exp(threshold - F.col("strength")))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _extract_features(docs: pa.RecordBatch) -> Columns:
    data, offsets = unpack(docs["text"], np.uint8)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets.tolist())
        ]
    )
    char_ratios = (
        byte_counts @ _CHARACTER_CLASS_MATRIX / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = split_words(docs["text"], WHITESPACE)
    hashes = words.hashes()
    lengths = words.lengths
    word_counts = np.maximum(np.diff(words.bounds), 1)
    trigram_hashes = ngram_hashes(hashes, 3)
    feature_counts = [
        _count_word_features(
            hashes[start:end],
            lengths[start:end],
            trigram_hashes[start : max(start, end - 2)],
        )
        for start, end in pairwise(words.bounds.tolist())
    ]
    ratios = np.column_stack(
        [char_ratios, np.array(feature_counts) / word_counts[:, None], 1 / word_counts]
    )
    features = np.hstack([ratios, np.sqrt(ratios)]).astype(np.float32)
    feature_vectors = list_array(
        features.ravel(), np.arange(len(docs) + 1) * features.shape[1]
    )
    return {"doc_id": docs["doc_id"], "features": feature_vectors}


def _count_word_features(
    word_hashes: np.ndarray, lengths: np.ndarray, trigram_hashes: np.ndarray
) -> tuple[int, ...]:
    """Return the raw counts for one text, in `_WORD_FEATURES` order."""
    occurrences = np.diff(run_offsets(np.sort(word_hashes)))
    trigram_hashes = np.sort(trigram_hashes)
    return (
        len(word_hashes) - len(occurrences),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        occurrences.max(initial=1) - 1,
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]),
        np.count_nonzero(lengths <= 3),
        np.count_nonzero(lengths >= 12),
    )
