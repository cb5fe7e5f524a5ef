"""Tokenize texts using a `tokenizers` definition file, with caching to avoid re-encoding repeated words."""

import hashlib
import json
import os
from array import array
from functools import lru_cache
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm.arrays import pack, unpack

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker cache limits: the number of pieces and the maximum bytes per piece.
_REMEMBERED_PIECES = 2**20
_MAX_CACHED_PIECE_LENGTH = 48
# Capacity of each cache buffer, one for pieces and one for token ids. The cache is reset when full.
_SHELF_BYTES = 16 * 2**20
_SLOTS_PER_PIECE = 4


class SharedTokenizer:
    """A tokenizer whose definition is read once and broadcast, so executors need no local copy of the file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load `path`, defaulting to `DEFAULT_TOKENIZER` under the TOKENIZER_DIR environment variable."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        )
        self.largest_id = _max_token_id(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets for UTF-8 texts, without adding special tokens, truncating or padding."""
        return _get_cached_encoder(self._definition.value).encode(texts)


class PieceEncoder:
    """Splits texts into pieces at pre-tokenizer boundaries and tokenizes only the uncached pieces."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._cuts_words = _can_split_on_whitespace(config)
        added_token_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._is_free_mark = np.isin(
            np.arange(256),
            [ord(char) for char in punctuation if char not in added_token_chars],
        )
        self._known = _PieceCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            # Split before a space or line feed only if the preceding character cannot be whitespace:
            # printable ASCII, or a two-byte character at or above U+00C0.
            ends_word = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
                (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
            )
            is_boundary[2:-1] = ends_word & (
                (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
            )
            # Also split punctuation from a preceding letter, so "tea", "tea," and "tea." share a cache entry.
            is_boundary[1:-1] |= (
                (data[:-1] | 0x20) - ord("a") < 26
            ) & self._is_free_mark[data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pack(data, boundaries).dictionary_encode()
        ids, piece_offsets = unpack(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), np.uint32
        )
        return ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct piece, encoding only cache misses."""
        if self._known.is_full:
            self._known = _PieceCache()
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, piece_bytes), np.int64, len(piece_bytes))
        cached_ids = self._known.get(pieces, hashes)
        is_miss = cached_ids.is_null()
        miss_indices = np.flatnonzero(is_miss)
        new_ids = pa.array(
            map(self._encode_piece, piece_bytes[miss_indices]), pa.large_binary()
        )
        cacheable = np.flatnonzero(
            pc.binary_length(pieces).to_numpy()[miss_indices]
            <= _MAX_CACHED_PIECE_LENGTH
        )
        self._known.add(
            pieces.take(miss_indices[cacheable]),
            hashes[miss_indices[cacheable]],
            new_ids.take(cacheable),
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = self._tokenizer.encode(
            piece.decode("utf-8", "replace"), add_special_tokens=False
        ).ids
        return array("I", ids).tobytes()


class _PieceCache:
    """Fixed-size hash table mapping pieces to packed token ids. On collision, the newer entry evicts the older."""

    def __init__(self):
        self._pieces = _BinaryArena()
        self._ids = _BinaryArena()
        self._places = np.zeros(_SLOTS_PER_PIECE * _REMEMBERED_PIECES, np.int32)
        self.is_full = False

    def get(self, pieces: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return each piece's token ids, or null on a miss. Bytes are compared to rule out hash collisions."""
        indices = self._places[hashes % len(self._places)]
        return self._ids.take(
            pc.if_else(pc.equal(self._pieces.take(indices), pieces), indices, None)
        )

    def add(self, pieces: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache as many of the pieces as fit in the remaining capacity."""
        count = min(self._pieces.room_for(pieces), self._ids.room_for(ids))
        indices = self._pieces.extend(pieces[:count])
        self._ids.extend(ids[:count])
        self._places[hashes[:count] % len(self._places)] = indices
        self.is_full = count < len(pieces)


class _BinaryArena:
    """Preallocated storage for binary values, so appends never copy existing data. Index 0 is an empty value."""

    def __init__(self):
        self._data = np.empty(_SHELF_BYTES, np.uint8)
        self._bounds = np.zeros(_REMEMBERED_PIECES + 1, np.int32)
        self._count = 1

    def room_for(self, values: pa.Array) -> int:
        """Return how many leading values fit in the remaining capacity."""
        end_offsets = unpack(values, np.uint8)[1][1:] + self._bounds[self._count]
        return min(
            np.count_nonzero(end_offsets <= len(self._data)),
            len(self._bounds) - 1 - self._count,
        )

    def extend(self, values: pa.Array) -> np.ndarray:
        """Append values and return their indices. The caller must ensure they fit."""
        data, offsets = unpack(values, np.uint8)
        start_index = self._count
        start_offset = self._bounds[self._count]
        self._data[start_offset : start_offset + len(data)] = data
        self._bounds[start_index : start_index + len(offsets)] = start_offset + offsets
        self._count += len(values)
        return np.arange(start_index, self._count)

    def take(self, indices: np.ndarray | pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return (
            pa.Array.from_buffers(pa.binary(), self._count, buffers)
            .take(indices)
            .cast(pa.large_binary())
        )


_get_cached_encoder = lru_cache(maxsize=2)(PieceEncoder)


def _max_token_id(definition: dict) -> int:
    vocabulary = definition["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([*ids, *(token["id"] for token in definition.get("added_tokens", []))])


def _can_split_on_whitespace(definition: dict) -> bool:
    """Return True if no token or rule can span the boundary between a word and the whitespace after it."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(
            token.get("rstrip") or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", [])
        )
    )
