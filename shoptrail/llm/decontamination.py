"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of each window of words is its k-gram with the smallest hash. Identical windows
select the same k-gram, so a join on fingerprints has no false negatives. Each fingerprint includes
its context words, so full texts are never shuffled. A match is expanded in both directions to the
windows containing its k-gram, which are then joined on their words. This makes hits exact, and a
phrase common to many items pairs a document only with the items it shares a full window with.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    offsets_from_counts,
    list_array,
    is_run_start,
    concat_ranges,
)
from shoptrail.llm.corpus import deduplicate_by_id, text_as_bytes
from shoptrail.llm.tasks import Columns, map_slices
from shoptrail.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes, split_words
from shoptrail.sources.scratch import materialize

# Each entry is a fingerprint for one window length, with its k-gram's context `words` and their `start` position.
_FINGERPRINTS_SCHEMA = "array<struct<window: int, fingerprint: bigint, start: bigint, words: array<binary>>>"
# Size of the broadcast Bloom filter of benchmark fingerprints, in 64-bit words (8 MiB).
_BLOOM_FILTER_WORDS = 2**20
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return `n_words`, the contaminated word count `n_hit`, and the matched `spans` and `item_ids` per `doc_id`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    any `window` consecutive words of a benchmark item, or the whole item if it is shorter. Spans are
    zero-based, end-exclusive word ranges. Item ids are distinct and sorted as strings.

    Null and empty texts have no words, and long texts are not truncated. Items with a null id still
    match but are not listed. Document ids are handled as in `deduplicate_by_id`, other columns are ignored,
    and an empty benchmark matches nothing. The k-gram length `gram` affects only performance.
    """
    items = benchmark.select(F.col("item_id").cast("string"), text_as_bytes())
    fingerprinted_items = map_slices(
        items,
        lambda batch: _fingerprint_items(batch, window, gram),
        f"item_id string, marks {_FINGERPRINTS_SCHEMA}",
    )
    item_fingerprints = materialize(
        fingerprinted_items.selectExpr("item_id", "inline(marks)")
    )
    fingerprints = materialize(
        item_fingerprints.select("window", "fingerprint").distinct()
    )
    window_lengths = [
        row.window for row in fingerprints.select("window").distinct().collect()
    ]
    bloom_filter = _build_bloom_filter(fingerprints)
    fingerprinted_docs = materialize(
        map_slices(
            deduplicate_by_id(docs, text_as_bytes()),
            lambda batch: _fingerprint_documents(
                batch, window_lengths, gram, bloom_filter.value
            ),
            f"doc_id bigint, n_words bigint, marks {_FINGERPRINTS_SCHEMA}",
        )
    )

    candidates = fingerprinted_docs.selectExpr("doc_id", "inline(marks)").join(
        fingerprints, fingerprints.columns, "left_semi"
    )
    item_windows = materialize(
        _expand_to_windows(item_fingerprints).select("passage", "item_id").distinct()
    )
    hit_positions_sql = "flatten(transform(runs, run -> sequence(run.start, run.start + run.window - 1)))"
    hits = (
        _expand_to_windows(candidates)
        .join(item_windows, "passage")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("start", "window")).alias("runs"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .withColumn("hit", F.expr(f"sort_array(array_distinct({hit_positions_sql}))"))
        .withColumn(
            "start",
            F.expr("filter(hit, (word, i) -> not get(hit, i - 1) <=> word - 1)"),
        )
        .withColumn(
            "last", F.expr("filter(hit, (word, i) -> not get(hit, i + 1) <=> word + 1)")
        )
        .selectExpr(
            "doc_id",
            "bigint(size(hit)) as n_hit",
            "zip_with(start, last, (s, l) -> named_struct('start', s, 'end', l + 1)) as spans",
            "sort_array(item_ids) as item_ids",
        )
    )
    return fingerprinted_docs.join(hits, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) as n_hit",
        "coalesce(spans, array()) as spans",
        "coalesce(item_ids, array()) as item_ids",
    )


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each window's minimum-hash k-gram (leftmost on ties); return the distinct positions and their hashes."""
    gram = min(gram, window)
    gram_hashes = ngram_hashes(hashes, gram)
    # Rank by the upper 32 bits of the hash and store the position in the lower 32, so the minimum also gives the argmin.
    sort_keys = gram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    rolling_min = sort_keys[: max(len(hashes) - window + 1, 0)].copy()
    for shift in range(1, window - gram + 1):
        np.minimum(
            rolling_min, sort_keys[shift : shift + len(rolling_min)], out=rolling_min
        )
    selected = rolling_min[window_starts]
    positions = (selected[is_run_start(selected)] & _LOW_32_BITS_MASK).astype(np.int64)
    return positions, gram_hashes[positions]


def _fingerprint_items(items: pa.RecordBatch, window: int, gram: int) -> Columns:
    words = split_words(items["text"], NOT_ALPHANUMERIC)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    window_lengths = np.minimum(word_counts, window)
    fingerprints_by_length = {}
    for length in set(window_lengths.tolist()) - {0}:
        starts = concat_ranges(
            words.bounds[:-1],
            np.where(window_lengths == length, word_counts - length + 1, 0),
        )
        fingerprints_by_length[length] = winnow(hashes, starts, length, gram)
    return {
        "item_id": items["item_id"],
        "marks": _build_fingerprint_array(words, fingerprints_by_length, gram),
    }


def _fingerprint_documents(
    docs: pa.RecordBatch, window_lengths: list[int], gram: int, bloom_filter: np.ndarray
) -> Columns:
    words = split_words(docs["text"], NOT_ALPHANUMERIC)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    fingerprints_by_length = {}
    for length in window_lengths:
        positions, fingerprints = winnow(
            hashes,
            concat_ranges(words.bounds[:-1], np.maximum(word_counts - length + 1, 0)),
            length,
            gram,
        )
        bitmasks = np.uint64(1) << (fingerprints & 63) | np.uint64(1) << (
            fingerprints >> 6 & 63
        )
        is_candidate = (
            bloom_filter[(fingerprints >> 12) % _BLOOM_FILTER_WORDS] & bitmasks
            == bitmasks
        )
        fingerprints_by_length[length] = (
            positions[is_candidate],
            fingerprints[is_candidate],
        )
    return {
        "doc_id": docs["doc_id"],
        "n_words": word_counts,
        "marks": _build_fingerprint_array(words, fingerprints_by_length, gram),
    }


def _build_fingerprint_array(
    words: Words,
    fingerprints_by_length: dict[int, tuple[np.ndarray, np.ndarray]],
    gram: int,
) -> pa.Array | list:
    """Build each text's list of fingerprints, with enough context words to cover every window containing the k-gram."""
    if not fingerprints_by_length:
        return [[]] * (len(words.bounds) - 1)
    positions, fingerprints = map(np.concatenate, zip(*fingerprints_by_length.values()))
    window_lengths = np.repeat(
        list(fingerprints_by_length),
        [len(gram_positions) for gram_positions, _ in fingerprints_by_length.values()],
    )
    order = np.argsort(positions)
    positions = positions[order]
    fingerprints = fingerprints[order]
    window_lengths = window_lengths[order]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    context_starts = np.maximum(
        positions - np.maximum(window_lengths - gram, 0), words.bounds[text_indices]
    )
    context_lengths = (
        np.minimum(positions + window_lengths, words.bounds[text_indices + 1])
        - context_starts
    )
    fields = {
        "window": pa.array(window_lengths, pa.int32()),
        "fingerprint": pa.array(fingerprints.view(np.int64)),
        "start": pa.array(context_starts - words.bounds[text_indices]),
        "words": list_array(
            words.take(concat_ranges(context_starts, context_lengths)),
            offsets_from_counts(context_lengths),
        ),
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(entries, np.searchsorted(positions, words.bounds))


def _build_bloom_filter(fingerprints: DataFrame) -> Broadcast:
    """Build and broadcast the fixed-size Bloom filter that `_fingerprint_documents` probes."""
    bitmask_sql = "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(shiftright(fingerprint, 6) & 63))"
    word_index = (F.shiftrightunsigned("fingerprint", 12) % _BLOOM_FILTER_WORDS).alias(
        "word"
    )
    nonzero_words = (
        fingerprints.groupBy(word_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode fingerprints into one row per window containing the k-gram, with its `start` and its words as `passage`."""
    exploded = fingerprints.withColumn(
        "shift", F.expr("explode(sequence(0, size(words) - window))")
    )
    window_columns = {
        "start": F.expr("start + shift"),
        "passage": F.expr("slice(words, shift + 1, window)"),
    }
    return exploded.withColumns(window_columns).drop("words", "shift")
