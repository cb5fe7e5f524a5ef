"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

    P(c | context) = (count(context c) - D) / count(context *) + backoff(context) * P(c | shorter context)

The highest order uses raw counts; lower orders use continuation counts (distinct preceding characters).
No n-grams are pruned. Small models are broadcast, and larger ones are joined to the n-grams of the input texts.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import offsets_from_counts, concat_ranges, row_sums
from shoptrail.llm.tasks import (
    Columns,
    decode_utf8,
    map_groups,
    map_partitions,
    map_slices,
)
from shoptrail.sources.scratch import materialize, release

ORDER = 4
CODE_POINTS = sys.maxunicode + 1

_DISCOUNT = 0.75
_SPACE = ord(" ")
# The odd multiplier of the rolling hash: 2**64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Broadcast the models up to this many total entries. At 16 bytes each, that is at most 64 MB per worker.
_BROADCAST_ENTRIES = 4_000_000
_ENTRY_SCHEMA = "lang string, kind tinyint, key bigint, value bigint"
_CHUNK_BYTES = 4096


class SortedTable(NamedTuple):
    """A binary-search lookup table keyed by 64-bit hash. Missing keys return 0."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


class CharacterModel(NamedTuple):
    """N-gram counts, plus each context's total count and number of distinct following characters."""

    counts: SortedTable
    totals: SortedTable
    followers: SortedTable


class LanguageModels(NamedTuple):
    """One model per language, stored in `entries` and, if small enough to broadcast, also in `arrays`.

    The `kind` column of `entries` is the index of the `CharacterModel` table that a row belongs to.
    """

    languages: list[str]
    entries: DataFrame
    arrays: list[CharacterModel] | None


ModelStep = Callable[[pa.RecordBatch, list[CharacterModel]], Columns]


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: `distinct` holds rows of code points, and `sequence` a row index per character."""

    distinct: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray


def train(labelled_docs: DataFrame) -> LanguageModels:
    """Train an unpruned model for each `lang` whose UTF-8 `text` contains letters."""
    partial_counts = map_partitions(
        labelled_docs.select("lang", "text"),
        _count,
        "lang string, gram string, count bigint",
    )
    raw_counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    suffixes = raw_counts.select(
        "lang",
        F.explode(F.array(*[F.expr(f"right(gram, {n})") for n in range(2, ORDER + 1)])),
    )
    continuations = (
        suffixes.distinct().groupBy("lang", F.expr("substring(col, 2) as gram")).count()
    )
    counts = raw_counts.unionByName(continuations).withColumn(
        "context", F.expr("left(gram, length(gram) - 1)")
    )
    counts = materialize(counts)
    contexts = counts.groupBy("lang", "context").agg(
        F.sum("count").alias("total"), F.count("*").alias("followers")
    )
    values = counts.selectExpr("lang", "gram", "0Y as kind", "count as value")
    values = values.union(
        contexts.selectExpr("lang", "context", "stack(2, 1Y, total, 2Y, followers)")
    )
    entries = materialize(map_slices(values, _hash_entries, _ENTRY_SCHEMA, by="gram"))
    release(raw_counts, counts)

    model_sizes = dict(entries.groupBy("lang").count().collect())
    languages = sorted(model_sizes)
    can_broadcast = sum(model_sizes.values()) <= _BROADCAST_ENTRIES
    return LanguageModels(
        languages,
        entries,
        _collect_models(entries.toArrow(), languages) if can_broadcast else None,
    )


def map_with_models(
    df: DataFrame, models: LanguageModels, batch_fn: ModelStep, schema: str
) -> DataFrame:
    """Apply `batch_fn` to each slice of `df`, passing in the models needed to score its `text`.

    Small models are broadcast to avoid a shuffle. Otherwise each slice is joined to the entries for its distinct
    n-grams, which gives the same results without loading a full model in any process. `text` must not be null.
    """
    if models.arrays is None:
        return _map_with_joined_models(df, models, batch_fn, schema)
    broadcast_models = df.sparkSession.sparkContext.broadcast(models.arrays)
    return map_slices(df, lambda part: batch_fn(part, broadcast_models.value), schema)


def cross_entropies(
    texts: list[str], models: list[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character for each text (row) and model (column), and each text's character count."""
    ngrams = extract_ngrams(texts)
    lengths = np.diff(ngrams.bounds)
    surprisals = (-np.log2(probabilities(ngrams.distinct, models))).astype(np.float32)
    total_bits = np.array(
        [
            row_sums(model_surprisals.take(ngrams.sequence), ngrams.bounds)
            for model_surprisals in surprisals
        ]
    )
    return (
        total_bits.reshape(len(models), len(texts)) / np.maximum(lengths, 1)
    ).T, lengths


def leave_one_out_cross_entropies(
    texts: list[str], model: CharacterModel, copies: np.ndarray
) -> np.ndarray:
    """Return each text's bits per character as if it had been excluded from training.

    `copies` gives the number of times each text occurs in the training data.
    """
    ngrams = extract_ngrams(texts)
    lengths = np.diff(ngrams.bounds)
    num_distinct = len(ngrams.distinct)
    pair_keys, pair_counts = np.unique(
        np.repeat(np.arange(len(texts)) * num_distinct, lengths) + ngrams.sequence,
        return_counts=True,
    )
    text_ids, ngram_ids = np.divmod(pair_keys, num_distinct)
    probs = _leave_one_out_probabilities(
        model, ngrams.distinct, text_ids, ngram_ids, pair_counts * copies[text_ids]
    )
    return np.bincount(
        text_ids, -np.log2(probs) * pair_counts, len(texts)
    ) / np.maximum(lengths, 1)


def probabilities(ngrams: np.ndarray, models: list[CharacterModel]) -> np.ndarray:
    """Return the probability of each n-gram's last code point given its context, with one row per model."""
    probs = np.full((len(models), len(ngrams)), 1 / CODE_POINTS)
    for order in range(1, ORDER + 1):
        ngram_keys, ngram_inverse = np.unique(
            _hash_rows(ngrams[:, -order:]), return_inverse=True
        )
        context_keys, context_inverse = np.unique(
            _hash_rows(ngrams[:, -order:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            totals = model.totals.get(context_keys)[context_inverse]
            followers = model.followers.get(context_keys)[context_inverse]
            model_probs[:] = _interpolate(
                model.counts.get(ngram_keys)[ngram_inverse],
                totals,
                followers,
                model_probs,
            )
    return probs


def extract_ngrams(texts: list[str]) -> Ngrams:
    """Extract the n-gram ending at each character, after lowercasing and collapsing non-letter runs to one space."""
    pad_length = ORDER - 1
    padded_text = "".join(f"{' ' * pad_length}{text} " for text in texts)
    code_points = _build_case_folding_table().take(
        np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    )
    text_offsets = offsets_from_counts([len(text) + ORDER for text in texts])
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[concat_ranges(text_offsets[:-1], np.full(len(texts), pad_length))] = True
    code_points = code_points[keep_mask]
    text_offsets = offsets_from_counts(row_sums(keep_mask, text_offsets))

    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(code_points, np.full(ORDER, _SPACE, np.uint32)), ORDER
    )
    within_text = np.ones(len(code_points), bool)
    within_text[
        concat_ranges(text_offsets[1:] - pad_length, np.full(len(texts), pad_length))
    ] = False
    encoded = pa.array(
        _hash_rows(windows[: len(code_points)])[within_text]
    ).dictionary_encode()
    sequence = encoded.indices.to_numpy().astype(np.intp)
    window_indices = np.empty(len(encoded.dictionary), np.intp)
    window_indices[sequence] = np.flatnonzero(within_text)
    return Ngrams(
        windows[window_indices],
        sequence,
        text_offsets - pad_length * np.arange(len(text_offsets)),
    )


def _interpolate(
    counts: np.ndarray,
    totals: np.ndarray,
    followers: np.ndarray,
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    mass = np.maximum(counts - _DISCOUNT, 0) + _DISCOUNT * followers * lower_order_probs
    return np.where(totals > 0, mass / np.maximum(totals, 1), lower_order_probs)


def _leave_one_out_probabilities(
    model: CharacterModel,
    ngrams: np.ndarray,
    text: np.ndarray,
    ngram_ids: np.ndarray,
    held_out_counts: np.ndarray,
) -> np.ndarray:
    """Return the probability of each distinct (text, n-gram) pair with that text's counts removed from the model.

    `ngram_ids` indexes the rows of `ngrams`, and `held_out_counts` is the text's contribution to each count.
    An n-gram that occurs in no other text is also removed from its suffix's continuation count.
    """
    if not ngrams.size:
        return np.full(len(ngram_ids), 1 / CODE_POINTS)
    counts = model.counts.get(_hash_rows(ngrams))[ngram_ids] - held_out_counts
    is_removed = counts == 0

    context_keys, context_inverse = np.unique(
        _hash_rows(ngrams[:, :-1]), return_inverse=True
    )
    context_ids = context_inverse[ngram_ids]
    _, group_ids = _factorize(text * len(context_keys) + context_ids)
    totals = (
        model.totals.get(context_keys)[context_ids]
        - np.bincount(group_ids, held_out_counts)[group_ids]
    )
    followers = (
        model.followers.get(context_keys)[context_ids]
        - np.bincount(group_ids, is_removed)[group_ids]
    )

    _, first_indices, suffix_inverse = np.unique(
        _hash_rows(ngrams[:, 1:]), return_index=True, return_inverse=True
    )
    pair_keys, pair_ids = _factorize(
        text * len(first_indices) + suffix_inverse[ngram_ids]
    )
    lower_order_probs = _leave_one_out_probabilities(
        model,
        ngrams[first_indices, 1:],
        *np.divmod(pair_keys, len(first_indices)),
        np.bincount(pair_ids, is_removed),
    )
    return _interpolate(counts, totals, followers, lower_order_probs[pair_ids])


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for part in parts:
        for lang in part["lang"].unique():
            ngrams = extract_ngrams(
                decode_utf8(part["text"].filter(pc.equal(part["lang"], lang)))
            )
            ngram_strings = pa.array(
                np.ascontiguousarray(ngrams.distinct).view(f"U{ORDER}").ravel(),
                pa.string(),
            )
            yield {
                "lang": pa.repeat(lang, len(ngram_strings)),
                "gram": ngram_strings,
                "count": np.bincount(ngrams.sequence),
            }


def _hash_entries(part: pa.RecordBatch) -> Columns:
    # Left-padding with zeros does not change the hash, so n-grams of all orders fit in one matrix.
    padded = "".join(gram.rjust(ORDER, "\0") for gram in part["gram"].to_pylist())
    keys = _hash_rows(
        np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, ORDER)
    )
    return {
        "lang": part["lang"],
        "kind": part["kind"],
        "key": keys.view(np.int64),
        "value": part["value"],
    }


def _collect_models(entries: pa.Table, languages: list[str]) -> list[CharacterModel]:
    def build_table(lang: str, kind: int) -> SortedTable:
        table_entries = entries.filter(
            pc.and_(pc.equal(entries["lang"], lang), pc.equal(entries["kind"], kind))
        )
        keys = table_entries["key"].to_numpy().view(np.uint64)
        sort_order = np.argsort(keys)
        return SortedTable(
            keys[sort_order], table_entries["value"].to_numpy()[sort_order]
        )

    return [
        CharacterModel(
            *[build_table(lang, kind) for kind in range(len(CharacterModel._fields))]
        )
        for lang in languages
    ]


def _map_with_joined_models(
    df: DataFrame, models: LanguageModels, batch_fn: ModelStep, schema: str
) -> DataFrame:
    languages = models.languages
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    slices = map_slices(df, _serialize_slice, "pieces array<binary>").withColumn(
        "slice", F.monotonically_increasing_id()
    )
    # Materialize so that both downstream reads see the same slices with the same ids.
    slices = materialize(
        slices.select("slice", F.posexplode("pieces").alias("place", "piece"))
    )
    # Lookup keys are deduplicated within each slice, so even a hot key has at most one row per slice.
    lookup_keys = map_groups(
        slices, ["slice"], _extract_lookup_keys, "slice bigint, key bigint"
    )
    matched_entries = lookup_keys.join(models.entries.hint("merge"), "key")

    def process_slice(pieces: pa.Table, entries: pa.Table) -> pa.Table:
        return pa.table(
            batch_fn(_deserialize_slice(pieces), _collect_models(entries, languages)),
            arrow_schema,
        )

    return (
        slices.toDF(*slices.columns)
        .groupBy("slice")
        .cogroup(matched_entries.groupBy("slice"))
        .applyInArrow(process_slice, schema)
    )


def _serialize_slice(part: pa.RecordBatch) -> Columns:
    """Serialize a slice to Arrow IPC, split into chunks small enough for Spark to read thousands at a time."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, part.schema) as writer:
        writer.write_batch(part)
    payload = sink.getvalue().to_pybytes()
    return {
        "pieces": [
            [
                payload[start : start + _CHUNK_BYTES]
                for start in range(0, len(payload), _CHUNK_BYTES)
            ]
        ]
    }


def _deserialize_slice(pieces: pa.Table) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        b"".join(pieces.sort_by("place")["piece"].to_pylist())
    ).read_next_batch()


def _extract_lookup_keys(pieces: pa.Table) -> Columns:
    """Return the hashes of all n-grams and contexts that `probabilities` looks up for a slice."""
    ngrams = extract_ngrams(
        decode_utf8(_deserialize_slice(pieces)["text"].cast(pa.binary()))
    ).distinct
    hashes = [
        np.unique(_hash_rows(ngrams[:, start:end]))
        for start in range(ORDER)
        for end in (ORDER - 1, ORDER)
    ]
    keys = np.unique(np.concatenate(hashes))
    return {
        "slice": pa.repeat(pieces["slice"][0], len(keys)),
        "key": keys.view(np.int64),
    }


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes += column
        hashes *= _HASH_BASE
    return hashes


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point table that lowercases letters, keeps combining marks and maps everything else to a space."""
    table = np.full(CODE_POINTS, _SPACE, np.uint32)
    # All letters are in the first four Unicode planes.
    for character in map(chr, range(4 * 2**16)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
