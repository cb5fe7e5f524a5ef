"""Vectorized word splitting and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import offsets_from_counts, pack, concat_ranges

# Word separator bytes. Non-ASCII bytes are always part of a word.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The odd constants of the SplitMix64 generator: its increment and its two multipliers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The ASCII-lowercased words of a batch of texts. Text `i` spans word indices `bounds[i] : bounds[i + 1]`."""

    data: bytes
    edges: np.ndarray  # interleaved start and end offsets of each word in `data`
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.edges[1::2] - self.edges[::2]

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        words_and_gaps = pack(
            np.frombuffer(self.data, np.uint8), np.append(self.edges, len(self.data))
        )
        return words_and_gaps.take(2 * indices).cast(pa.binary())

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        starts, lengths = self.edges[::2], self.lengths

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix_bits(
                (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _GOLDEN_RATIO_64
            )

        hashes = hash_blocks(starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_indices] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(long_indices), n_tail_blocks)
        tail_hashes = hash_blocks(
            np.repeat(starts[long_indices], n_tail_blocks) + block_offsets,
            np.repeat(lengths[long_indices], n_tail_blocks) - block_offsets,
        )
        hashes[long_indices] = mix_bits(
            hashes[long_indices]
            + np.add.reduceat(tail_hashes, offsets_from_counts(n_tail_blocks)[:-1])
        )
        return hashes


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split UTF-8 texts into words on `separators`, which must include the space character."""
    text_bytes = texts.to_pylist()
    data = b" ".join([b"", *text_bytes, b" " * 8]).lower()
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    text_starts = offsets_from_counts([len(text) + 1 for text in text_bytes]) + 1
    return Words(data, edges, np.searchsorted(edges, text_starts) // 2)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` values. The caller must skip n-grams that cross text boundaries."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].astype(np.uint64)
    for offset in range(1, ngram_size):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix_bits(combined)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place to avalanche the bits of each 64-bit value."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
