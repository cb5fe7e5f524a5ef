"""Count how many of each document's shingles also occur in other documents, one fragment at a time.

This is the only step that shuffles every shingle in the corpus, so each is encoded in six bytes: a
truncated hash and its document's row index within a slice. Each slice sends one block per fragment,
with shingles deduplicated across the slice's documents. Collisions between truncated hashes can only
overestimate the shared count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import is_run_start, pack, run_offsets, unpack
from shoptrail.llm.jaccard.shingles import shingle_sets
from shoptrail.llm.tasks import (
    SLICE_ROWS,
    Columns,
    map_group_chunks,
    map_groups,
    map_slices,
)

# Sentinel row index for an entry whose documents have all been counted already.
_ALREADY_COUNTED = SLICE_ROWS


def shared_shingle_counts(
    docs: DataFrame, ngram_size: int, fragments: int
) -> DataFrame:
    """Return each `doc_id` with its shingle set `size` and an upper bound on its `shared` shingle count.

    `docs` must be read from files so that a retried task produces the same slices.
    """
    blocks = map_slices(
        docs,
        lambda batch: _partition_shingles(batch, ngram_size, fragments),
        "slice bigint, fragment bigint, hashes binary, holders binary, roster binary",
    )
    replies = map_group_chunks(
        blocks,
        ["fragment"],
        _find_shared_shingles,
        "slice bigint, holders binary, roster binary",
    )
    non_empty_replies = replies.filter(
        "octet_length(holders) > 0 or roster is not null"
    )
    return map_groups(
        non_empty_replies,
        ["slice"],
        _sum_fragment_counts,
        "doc_id bigint, size bigint, shared bigint",
    )


def _partition_shingles(
    docs: pa.RecordBatch, ngram_size: int, fragments: int
) -> Columns:
    """Build one block per fragment, plus a metadata block of the slice's ids, set sizes and local shared counts."""
    shingles, offsets = shingle_sets(docs["text"], ngram_size)
    ids = docs["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    entries = np.sort(
        shingles >> 16 << 16 | np.repeat(np.arange(len(ids), dtype=np.uint64), sizes)
    )
    hashes = entries >> 16
    doc_indices = entries.astype(np.uint16)
    is_shared = _has_equal_neighbour(hashes)
    metadata = np.stack(
        [ids, sizes, np.bincount(doc_indices[is_shared], minlength=len(ids))]
    )
    doc_indices[is_shared] = _ALREADY_COUNTED
    is_first = is_run_start(hashes)
    hashes = hashes[is_first]
    doc_indices = doc_indices[is_first]

    fragment_ids = ((hashes >> 16) * np.uint64(fragments) >> 32).astype(np.int64)
    fragment_offsets = run_offsets(fragment_ids)
    block_offsets = np.append(fragment_offsets, len(hashes))
    return {
        "slice": np.full(len(fragment_offsets), ids[0]),
        "fragment": np.append(
            fragment_ids[fragment_offsets[:-1]], hash(tuple(ids.tolist())) % fragments
        ),
        "hashes": pack(hashes.astype(np.uint32), block_offsets),
        "holders": pack(doc_indices, block_offsets),
        "roster": [None] * (len(fragment_offsets) - 1) + [metadata.tobytes()],
    }


def _find_shared_shingles(chunks: Iterator[pa.Table]) -> Iterator[Columns]:
    """Yield, per slice, the document indices for the fragment's shingles that also occur in other slices.

    Only one entry per shingle is kept between chunks, so frequent shingles need no extra memory.
    """
    hashes = np.empty(0, np.uint32)
    doc_indices = np.empty(0, np.uint16)
    slice_ids = np.empty(0, np.int64)
    for blocks in chunks:
        metadata_blocks = blocks.filter(blocks["roster"].is_valid())
        yield {name: metadata_blocks[name] for name in ("slice", "holders", "roster")}

        new_hashes, offsets = unpack(blocks["hashes"], np.uint32)
        hashes = np.append(hashes, new_hashes)
        doc_indices = np.append(doc_indices, unpack(blocks["holders"], np.uint16)[0])
        slice_ids = np.append(
            slice_ids, np.repeat(blocks["slice"].to_numpy(), np.diff(offsets))
        )
        entries = np.sort(
            hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        )
        sorted_hashes = (entries >> 32).astype(np.uint32)
        sort_order = entries.astype(np.uint32)
        shared_indices = np.sort(sort_order[_has_equal_neighbour(sorted_hashes)])
        slice_offsets = run_offsets(slice_ids[shared_indices])
        target_slices = slice_ids[shared_indices[slice_offsets[:-1]]]
        yield {
            "slice": target_slices,
            "holders": pack(doc_indices[shared_indices], slice_offsets),
            "roster": pa.nulls(len(target_slices)),
        }

        doc_indices[shared_indices] = _ALREADY_COUNTED
        unique_indices = np.sort(sort_order[is_run_start(sorted_hashes)])
        hashes = hashes[unique_indices]
        doc_indices = doc_indices[unique_indices]
        slice_ids = slice_ids[unique_indices]


def _sum_fragment_counts(replies: pa.Table) -> Columns:
    ids, sizes, local_counts = np.frombuffer(
        replies["roster"].drop_null()[0].as_py(), np.int64
    ).reshape(3, -1)
    doc_indices, _ = unpack(replies["holders"], np.uint16)
    return {
        "doc_id": ids,
        "size": sizes,
        "shared": local_counts
        + np.bincount(doc_indices, minlength=len(ids))[: len(ids)],
    }


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    run_starts = is_run_start(values)
    return ~(run_starts & np.roll(run_starts, -1))
