"""Language identification by lowest character-model cross-entropy, rejecting texts that fit no model."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import kneser_ney
from shoptrail.llm.arrays import list_array
from shoptrail.llm.corpus import doc_id, text_as_bytes
from shoptrail.llm.tasks import Columns, decode_utf8
from shoptrail.operators.bloom import bloom_prefilter, bloom_anti_join
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.scratch import materialize, materialize_if_needed

UNDETERMINED = "und"

# One of this many folds of labelled documents is held out from training for calibration.
_CALIBRATION_FOLDS = 10
_INVERSE_TEMPERATURE_GRID = [2 ** (step / 2) for step in range(-8, 3)]
# Cross-entropy is noisier on short texts, so a text of n characters gets a tolerance of this value / sqrt(n).
_NOISE_ALLOWANCE_BITS = 12.0
# Bits per character under a uniform distribution over all code points.
_UNIFORM_ENTROPY_BITS = math.log2(kneser_ney.CODE_POINTS)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, rejection thresholds in bits per character (`limits`) and inverse temperature (`sharpness`)."""

    models: kneser_ney.LanguageModels
    limits: dict[str, float]
    sharpness: float


def fit_language_identifier(
    docs: DataFrame, *, false_rejection_rate: float = 0.001, margin_bits: float = 1.0
) -> LanguageIdentifier:
    """Train an identifier on the `text` of every row with a non-null `lang`. Rows are not deduplicated.

    A tenth of the rows, selected by a hash of `doc_id`, is held out for calibration. Each language's
    rejection threshold is `margin_bits` above the `1 - false_rejection_rate` quantile of its cross-entropy,
    estimated from the median and median absolute deviation to be robust to outliers. The inverse
    temperature (`sharpness`) is chosen to maximise the likelihood of the holdout labels.
    """
    labelled = docs.select(
        doc_id(), F.col("lang").cast("string"), text_as_bytes()
    ).where("lang is not null")
    labelled = materialize_if_needed(labelled).withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_FOLDS))
    )
    # If all rows of a language fall in the calibration fold, use them for training instead.
    training_languages = labelled.where("fold > 0").select("lang").distinct()
    is_holdout = (F.col("fold") == 0) & F.col("lang").isin(
        training_languages.toArrow()["lang"].to_pylist()
    )
    models = kneser_ney.train(labelled.where(~is_holdout))
    if not models.languages:
        return LanguageIdentifier(models, {}, 1.0)

    holdout_scores = materialize(
        _score_holdout(
            labelled.where(is_holdout & F.col("lang").isin(models.languages)), models
        )
    )
    correct_predictions = (
        holdout_scores.where("best = lang")
        .select("lang", "digest", "excess")
        .distinct()
    )
    thresholds = _compute_rejection_thresholds(
        correct_predictions, models.languages, false_rejection_rate, margin_bits
    )
    losses = holdout_scores.agg(
        *[F.sum(F.col("losses")[i]) for i in range(len(_INVERSE_TEMPERATURE_GRID))]
    ).first()
    inverse_temperature = (
        _INVERSE_TEMPERATURE_GRID[np.argmin(np.round(losses, 6))]
        if losses[0] is not None
        else 1.0
    )
    return LanguageIdentifier(models, thresholds, inverse_temperature)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its probability (`score`), `cross_entropy` and a `rejected` flag for each row.

    A text is rejected if it exceeds the threshold of its predicted language, which is still reported.
    Null texts and texts without letters are rejected as `und` with score 0, as is every text if no
    model was trained. Texts are not truncated, ties go to the first language in code point order,
    null and duplicate ids pass through, and other columns are ignored.
    """
    identify = _make_identify_fn(identifier)
    schema = "doc_id bigint, lang_pred string, score double, cross_entropy double, rejected boolean"

    def identify_batch(
        batch: pa.RecordBatch, models: list[kneser_ney.CharacterModel]
    ) -> Columns:
        return {"doc_id": batch["doc_id"], **identify(batch["text"], models)}

    return kneser_ney.map_with_models(
        docs.select(doc_id(), text_as_bytes()),
        identifier.models,
        identify_batch,
        schema,
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows that `identify_languages` rejects and return the rest unchanged, with all columns.

    As long as the models are small enough to broadcast, this is a map-side filter with no join or
    shuffle, however many rows are dropped. To filter the models' own training data, use
    `filter_known_languages`.
    """
    identify = _make_identify_fn(identifier)

    def filter_batch(
        batch: pa.RecordBatch, models: list[kneser_ney.CharacterModel]
    ) -> Columns:
        accepted = batch.filter(
            ~identify(batch["text"].cast(pa.binary()), models)["rejected"]
        )
        return dict(zip(accepted.column_names, accepted.columns))

    return kneser_ney.map_with_models(
        docs.where("text is not null"),
        identifier.models,
        filter_batch,
        docs.schema.toDDL(),
    )


def filter_known_languages(
    docs: DataFrame, *, false_rejection_rate: float = 0.001, margin_bits: float = 1.0
) -> DataFrame:
    """Keep rows that fit a language model trained on the other rows with a `lang`. Ids must be unique and non-null.

    A model memorises noise in its training data, so each text is scored leave-one-out, also excluding its exact
    duplicates. Thresholds are computed as in `fit_language_identifier`, but from all distinct texts. A text is
    also kept if its score is typical for its label, which preserves languages with too little training data.
    Texts without letters are dropped, as are all rows if no model was trained. All columns are preserved.
    """
    docs = materialize_if_needed(docs)
    texts = docs.select(doc_id(), F.col("lang").cast("string"), text_as_bytes())
    models = kneser_ney.train(texts.where("lang is not null"))
    if not models.languages:
        return docs.limit(0)
    scores = materialize(
        _score_leave_one_out(_with_duplicate_counts(texts, models.languages), models)
    )

    def is_within_threshold(lang_col: str, calibration_filter: str) -> Column:
        thresholds = _compute_rejection_thresholds(
            scores.where("is_first").where(calibration_filter),
            models.languages,
            false_rejection_rate,
            margin_bits,
        )
        threshold = F.try_element_at(
            F.map_from_arrays(
                F.lit(list(thresholds)), F.lit(list(thresholds.values()))
            ),
            F.col(lang_col),
        )
        return F.coalesce(F.col("excess") <= threshold, F.lit(False))

    is_accepted = F.col("has_letter") & (
        is_within_threshold("best", "has_letter and best = lang")
        | is_within_threshold("lang", "has_letter")
    )
    rejected_ids = scores.where(~is_accepted).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    return bloom_anti_join(docs, materialize(rejected_ids), "doc_id")


def _compute_rejection_thresholds(
    scores: DataFrame,
    languages: list[str],
    false_rejection_rate: float,
    margin_bits: float,
) -> dict[str, float]:
    """Compute each language's threshold from the `excess` of its rows, using the highest threshold if it has none."""
    # Rounding to 0.01 bits bounds the histogram at a few thousand bins, regardless of the row count.
    histogram = (
        scores.groupBy("lang", F.round("excess", 2).alias("bits")).count().toArrow()
    )
    mad_multiplier = NormalDist().inv_cdf(
        1 - false_rejection_rate
    ) / NormalDist().inv_cdf(0.75)
    thresholds = {}
    for lang in set(languages).intersection(histogram["lang"].to_pylist()):
        lang_histogram = histogram.filter(pc.equal(histogram["lang"], lang))
        median = partial(
            np.quantile,
            q=0.5,
            weights=lang_histogram["count"].to_numpy(),
            method="inverted_cdf",
        )
        bits = lang_histogram["bits"].to_numpy()
        thresholds[lang] = float(
            median(bits)
            + mad_multiplier * median(np.abs(bits - median(bits)))
            + margin_bits
        )
    fallback = max(thresholds.values(), default=_UNIFORM_ENTROPY_BITS / 2)
    return {lang: thresholds.get(lang, fallback) for lang in languages}


def _with_duplicate_counts(texts: DataFrame, languages: list[str]) -> DataFrame:
    """Add `copies`, the text's occurrence count per language, and `is_first`, true for its lowest `doc_id`."""
    lang_indicators = [
        F.col("lang").eqNullSafe(lang).cast("bigint") for lang in languages
    ]
    digests = materialize(
        texts.select("doc_id", "lang", F.sha2("text", 256).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.array(*map(F.sum, lang_indicators)).alias("copies"),
        F.min("doc_id").alias("first"),
        F.count("*").alias("size"),
    )
    duplicates = lookup_join(digests, materialize(groups.where("size > 1")), "digest")
    duplicates = materialize(
        duplicates.selectExpr("doc_id", "copies", "doc_id = first as is_first")
    )
    unique_texts = bloom_anti_join(texts, duplicates, "doc_id").withColumns(
        {"copies": F.array(*lang_indicators), "is_first": F.lit(True)}
    )
    return unique_texts.unionByName(
        bloom_prefilter(texts, duplicates, "doc_id").join(duplicates, "doc_id")
    )


def _score_leave_one_out(
    texts: DataFrame, models: kneser_ney.LanguageModels
) -> DataFrame:
    """Compute each text's `best` language and `excess`, with its `copies` excluded from the model counts."""
    languages = models.languages

    def score_batch(
        batch: pa.RecordBatch, char_models: list[kneser_ney.CharacterModel]
    ) -> Columns:
        batch_texts = decode_utf8(batch["text"])
        copies = batch["copies"].flatten().to_numpy().reshape(len(batch), -1)
        entropies, lengths = kneser_ney.cross_entropies(batch_texts, char_models)
        for lang_index in np.flatnonzero(copies.any(axis=0)):
            train_rows = np.flatnonzero(copies[:, lang_index])
            train_texts = [batch_texts[i] for i in train_rows]
            entropies[train_rows, lang_index] = (
                kneser_ney.leave_one_out_cross_entropies(
                    train_texts, char_models[lang_index], copies[train_rows, lang_index]
                )
            )
        return {
            **{name: batch[name] for name in ("doc_id", "lang", "is_first")},
            "has_letter": list(map(_has_letter, batch_texts)),
            "best": [languages[i] for i in entropies.argmin(axis=1)],
            "excess": _excess_cross_entropy(entropies, np.maximum(lengths, 1)),
        }

    schema = "doc_id bigint, lang string, is_first boolean, has_letter boolean, best string, excess double"
    return kneser_ney.map_with_models(texts, models, score_batch, schema)


def _make_identify_fn(
    identifier: LanguageIdentifier,
) -> Callable[[pa.Array, list[kneser_ney.CharacterModel]], Columns]:
    """Bind the identifier's settings to `_identify`. The models are shipped to tasks separately."""
    return partial(
        _identify,
        np.array(identifier.models.languages, object),
        identifier.limits,
        identifier.sharpness,
    )


def _identify(
    languages: np.ndarray,
    limits: dict[str, float],
    sharpness: float,
    encoded: pa.Array,
    models: list[kneser_ney.CharacterModel],
) -> Columns:
    texts = decode_utf8(encoded)
    valid_rows = np.flatnonzero(
        [len(languages) > 0 and _has_letter(text) for text in texts]
    )
    predicted = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    min_entropies = np.full(len(texts), np.nan)
    rejected = np.ones(len(texts), bool)
    if len(valid_rows):
        entropies, lengths = kneser_ney.cross_entropies(
            [texts[i] for i in valid_rows], models
        )
        predicted[valid_rows], min_entropies[valid_rows] = languages[
            entropies.argmin(axis=1)
        ], entropies.min(axis=1)
        scores[valid_rows] = np.exp(
            _log_posteriors(entropies, lengths, sharpness).max(axis=1)
        )
        rejected[valid_rows] = _excess_cross_entropy(entropies, lengths) > [
            limits[lang] for lang in predicted[valid_rows]
        ]
    return {
        "lang_pred": predicted,
        "score": scores,
        "cross_entropy": pa.array(min_entropies, from_pandas=True),
        "rejected": rejected,
    }


def _score_holdout(holdout: DataFrame, models: kneser_ney.LanguageModels) -> DataFrame:
    """Compute the `best` language, `excess` and log loss per inverse temperature (`losses`) for texts with letters."""
    languages = models.languages

    def score_batch(
        batch: pa.RecordBatch, char_models: list[kneser_ney.CharacterModel]
    ) -> Columns:
        batch = batch.filter(
            pa.array([_has_letter(text) for text in decode_utf8(batch["text"])])
        )
        entropies, lengths = kneser_ney.cross_entropies(
            decode_utf8(batch["text"]), char_models
        )
        label_indices = np.arange(len(batch)), np.array(
            [languages.index(lang) for lang in batch["lang"].to_pylist()], int
        )
        losses = np.stack(
            [
                -_log_posteriors(entropies, lengths, inverse_temperature)[label_indices]
                for inverse_temperature in _INVERSE_TEMPERATURE_GRID
            ],
            axis=1,
        )
        return {
            "lang": batch["lang"],
            "digest": batch["digest"],
            "best": [languages[i] for i in entropies.argmin(axis=1)],
            "excess": _excess_cross_entropy(entropies, lengths),
            "losses": list_array(
                losses.ravel(),
                np.arange(len(batch) + 1) * len(_INVERSE_TEMPERATURE_GRID),
            ),
        }

    schema = (
        "lang string, digest bigint, best string, excess double, losses array<double>"
    )
    texts = holdout.select("lang", "text", F.xxhash64("text").alias("digest"))
    return kneser_ney.map_with_models(texts, models, score_batch, schema)


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return log posteriors over languages. Logits scale with sqrt(length) because characters are not independent."""
    logits = (
        (entropies.min(axis=1, keepdims=True) - entropies)
        * sharpness
        * np.sqrt(lengths)[:, None]
    )
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _excess_cross_entropy(entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's lowest cross-entropy minus the noise allowance for its length."""
    return entropies.min(axis=1) - _NOISE_ALLOWANCE_BITS / np.sqrt(lengths)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
