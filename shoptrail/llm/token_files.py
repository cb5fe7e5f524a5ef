"""Read and write token ids as flat binary files that training jobs can memory-map.

A folder holds shards in ascending order of `doc_id`. Each has three little-endian files:

    NAME.tokens    concatenated token ids: uint16 if the vocabulary fits, otherwise uint32
    NAME.offsets   uint64: each document's start offset in the shard, then the final end offset
    NAME.ids       int64: each document's `doc_id`

The Parquet table `manifest` lists each shard with its `base`, the token count of all preceding
shards. Every task attempt writes to a unique name and only shards in the manifest are committed,
so executor loss and duplicate task attempts are safe.
"""

import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import chain, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import list_array, run_offsets
from shoptrail.llm.corpus import doc_id, text_as_bytes
from shoptrail.llm.tasks import Columns, resolve_filesystem, map_partitions
from shoptrail.llm.tokenizing import SharedTokenizer
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources import files
from shoptrail.sources.scratch import materialize

_SHARD_SCHEMA = (
    "shard int, name string, id_bytes int, n_documents bigint, n_tokens bigint"
)
_TOKENS_PER_READ = 2**20


class Shard(NamedTuple):
    """One shard's arrays. Document `doc_ids[i]` has the token ids `tokens[offsets[i] : offsets[i + 1]]`."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: SharedTokenizer, *, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the shards to a shared folder and return the manifest.

    Null or empty text yields only `end_id`, and long texts are not truncated. Rows with a null
    `doc_id` are dropped. Rows with duplicate ids are all written, ordered by text, since a data mix
    repeats documents on purpose. Other columns are ignored, and empty input gives an empty manifest.
    Raises `FileExistsError` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if any(
        name.endswith(".parquet")
        for name in files.list_folder(spark, f"{folder}/manifest")
    ):
        raise FileExistsError(f"{folder} holds token files already")
    id_bytes = 2 if max(tokenizer.largest_id, end_id) < 2**16 else 4
    valid_docs = docs.select(doc_id(), text_as_bytes()).filter("doc_id is not null")
    sorted_docs = valid_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = map_partitions(
        sorted_docs,
        lambda batches: _write_shard(batches, folder, tokenizer, end_id, id_bytes),
        _SHARD_SCHEMA,
    )
    # The unpartitioned window sees only one row per shard, and yields a single file that is published atomically.
    base = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = materialize(shards).withColumn("base", base)
    manifest.write.mode("append").parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )


def open_shard(folder: str, name: str, id_bytes: int) -> Shard:
    """Open a shard, memory-mapping local files and reading remote files into memory."""

    def load_array(suffix: str, dtype: str) -> np.ndarray:
        filesystem, path = resolve_filesystem(f"{folder}/{name}.{suffix}")
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return Shard(
        load_array("ids", "<i8"),
        load_array("offsets", "<u8"),
        load_array("tokens", f"<u{id_bytes}"),
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's `doc_id`, global token offset `start`, `n_tokens` and token `ids`."""
    return _read_shards(
        spark,
        folder,
        "ids",
        "array<bigint>",
        lambda ids, offsets: list_array(ids.astype(np.int64), offsets),
    )


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_tokens`, but replace `ids` with `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
        ids_uint32 = ids.astype("<u4")
        return [
            zlib.crc32(ids_uint32[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

    return _read_shards(spark, folder, "ids_crc32", "bigint", compute_checksums)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    id_bytes: int,
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    name, (filesystem, path) = (
        f"shard-{partition_id:06d}-{uuid4().hex[:12]}",
        resolve_filesystem(folder),
    )
    filesystem.create_dir(path)
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{suffix}")
            )
            for suffix in ("tokens", "offsets", "ids")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids, offsets = tokenizer.encode(batch["text"])
            end_offsets = n_tokens + offsets[1:] + np.arange(1, len(batch) + 1)
            token_file.write(
                np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            )
            offset_file.write(end_offsets.astype("<u8"))
            id_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch), int(end_offsets[-1])
    yield {
        "shard": [partition_id],
        "name": [name],
        "id_bytes": [id_bytes],
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
    }


def _read_shards(
    spark: SparkSession,
    folder: str,
    column: str,
    data_type: str,
    build_column: Callable,
) -> DataFrame:
    """Return one row per document, computing `column` with `build_column(ids, offsets)` on batches of documents."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = open_shard(folder, entry["name"], entry["id_bytes"])
            for start, end in pairwise(
                run_offsets(shard.offsets[:-1] // _TOKENS_PER_READ).tolist()
            ):
                offsets = shard.offsets[start : end + 1].astype(np.int64)
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": entry["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    column: build_column(
                        shard.tokens[offsets[0] : offsets[-1]], offsets - offsets[0]
                    ),
                }

    shards = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, {column} {data_type}"
    return map_partitions(shards, read_partition, schema, by="name")
