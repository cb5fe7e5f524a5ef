"""Partial overlap counts for document pairs, computed per fragment (hash range) of the rare shingles."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import is_run_start, pack, row_sums, run_offsets, unpack
from shoptrail.llm.tasks import Columns, map_group_chunks, map_slices
from shoptrail.sources.scratch import materialize


class _Postings(NamedTuple):
    """Shingles and their document ids (`holders`). Weight is 1, or the document frequency of a collapsed common shingle."""

    shingles: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    def condensed(self, rare_limit: int) -> "_Postings":
        """Sort by shingle, collapsing each shingle found in more than `rare_limit` documents into one posting."""
        order = np.argsort(self.shingles)
        shingles = self.shingles[order]
        offsets = run_offsets(shingles)
        doc_frequency = row_sums(self.weights[order], offsets)
        weights = np.repeat(
            np.where(doc_frequency > rare_limit, doc_frequency, 1), np.diff(offsets)
        )
        keep_mask = (weights == 1) | is_run_start(shingles)
        return _Postings(
            shingles[keep_mask], self.holders[order[keep_mask]], weights[keep_mask]
        )


def count_fragment_overlaps(
    shingle_sets: DataFrame, fragments: int, rare_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the partial overlaps on rare shingles, and the common shingles, which are deferred to the last fragment.

    The first DataFrame has document ids `low` and `high` and their `overlap`, once per fragment in which they
    share rare shingles. The second has each `shingle` found in more than `rare_limit` documents, with its `frequency`.
    """
    blocks = map_slices(
        shingle_sets.select("doc_id", "shingles"),
        lambda batch: _partition_postings(batch, fragments, rare_limit),
        "fragment bigint, shingles binary, holders binary, weights binary",
        by="shingles",
    )
    schema = "low bigint, high bigint, shingle bigint, count bigint"
    counts = materialize(
        map_group_chunks(
            blocks, ["fragment"], lambda chunks: _count(chunks, rare_limit), schema
        )
    )
    return (
        counts.filter("shingle is null").selectExpr("low", "high", "count as overlap"),
        counts.filter("shingle is not null").selectExpr(
            "shingle", "count as frequency"
        ),
    )


def _partition_postings(
    shingle_sets: pa.RecordBatch, fragments: int, rare_limit: int
) -> Columns:
    """Partition a batch's postings into one packed block per hash range."""
    shingles = shingle_sets["shingles"].flatten().to_numpy()
    doc_ids = np.repeat(
        shingle_sets["doc_id"].to_numpy(),
        shingle_sets["shingles"].value_lengths().to_numpy(),
    )
    postings = _Postings(shingles, doc_ids, np.ones_like(doc_ids)).condensed(rare_limit)
    fragment_ids = ((postings.shingles >> 32) + 2**31) * fragments >> 32
    offsets = run_offsets(fragment_ids)
    return {
        "fragment": fragment_ids[offsets[:-1]],
        **{name: pack(values, offsets) for name, values in postings._asdict().items()},
    }


def _count(chunks: Iterator[pa.Table], rare_limit: int) -> Iterator[Columns]:
    """Yield a fragment's common shingle frequencies, then the overlap of each pair that shares its rare shingles."""
    postings = _Postings(*np.empty((3, 0), np.int64))
    for chunk in chunks:
        merged = (
            np.append(values, unpack(chunk[name], np.int64)[0])
            for name, values in postings._asdict().items()
        )
        postings = _Postings(*merged).condensed(rare_limit)
    shingles, doc_ids, weights = postings
    is_common = weights > 1
    null_ids = pa.nulls(is_common.sum())
    yield {
        "low": null_ids,
        "high": null_ids,
        "shingle": shingles[is_common],
        "count": weights[is_common],
    }
    low, high, overlaps = _pair_counts(
        shingles[~is_common], doc_ids[~is_common], rare_limit
    )
    yield {"low": low, "high": high, "shingle": pa.nulls(len(low)), "count": overlaps}


def _pair_counts(
    shingles: np.ndarray, doc_ids: np.ndarray, rare_limit: int
) -> tuple[np.ndarray, ...]:
    """Count shared shingles per document pair. Postings must be sorted by shingle, at most `rare_limit` per shingle."""
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    pair_keys = [np.empty(0, np.int64)]
    for lag in range(1, rare_limit):
        matches = np.flatnonzero(shingles[lag:] == shingles[:-lag])
        left = doc_indices[matches]
        right = doc_indices[matches + lag]
        pair_keys.append(
            np.minimum(left, right) * len(unique_ids) + np.maximum(left, right)
        )
    pair_keys = np.sort(np.concatenate(pair_keys))
    offsets = run_offsets(pair_keys)
    low, high = np.divmod(pair_keys[offsets[:-1]], max(len(unique_ids), 1))
    return unique_ids[low], unique_ids[high], np.diff(offsets)
