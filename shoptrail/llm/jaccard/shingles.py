"""Represent documents as sets of shingles: word n-grams identified by 64-bit hashes."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shoptrail.llm.arrays import offsets_from_counts, list_array, is_run_start
from shoptrail.llm.tasks import Columns, map_slices
from shoptrail.llm.words import WHITESPACE, ngram_hashes, split_words

PARITY_WORDS = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity for a match, evaluated with integer arithmetic."""

    similarity: Fraction

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the threshold."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return overlap * (denominator + numerator) >= (size + other_size) * numerator

    def may_link(self, overlap: Column, size: Column) -> Column:
        """Check whether the overlap meets the threshold in the best case, where the other set is a subset."""
        return self.links(overlap, size, overlap)


def shingle_sets(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array with per-text offsets.

    A text with fewer than `ngram_size` words is treated as a single n-gram.
    """
    words = split_words(texts, WHITESPACE)
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, ngram_size)
    hash_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= ngram_size:
            doc_hashes = np.sort(ngrams[start : end - ngram_size + 1])
            hash_sets.append(doc_hashes[is_run_start(doc_hashes)])
        else:
            hash_sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
    return np.concatenate(hash_sets), offsets_from_counts(
        [len(doc_hashes) for doc_hashes in hash_sets]
    )


def to_shingle_sets(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Return each `doc_id` with its `shingles`, their count (`size`) and a `parity` bitmap.

    Each shingle flips one of the 512 parity bits, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], ngram_size)
        num_bits = 64 * PARITY_WORDS
        bit_indices = np.repeat(np.arange(len(batch)) * num_bits, np.diff(offsets)) + (
            shingles % num_bits
        ).astype(np.int64)
        parity = np.packbits(
            np.bincount(bit_indices, minlength=len(batch) * num_bits) & 1
        ).view(np.int64)
        return {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "shingles": list_array(shingles.view(np.int64), offsets),
            "parity": list_array(parity, np.arange(len(batch) + 1) * PARITY_WORDS),
        }

    return map_slices(
        docs,
        shingle_batch,
        "doc_id bigint, size bigint, shingles array<bigint>, parity array<bigint>",
    )
