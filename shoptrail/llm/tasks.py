"""Run NumPy functions in Spark tasks. Each function returns its rows as a mapping from column name to values."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import run_offsets
from shoptrail.sources import files
from shoptrail.sources.scratch import create_scratch_folder

Columns = Mapping[str, object]

# Approximate slice size, excluding its first row. Bounds the size of the arrays built per call.
_SLICE_BYTES = 2 * 2**20
# Maximum rows per slice, regardless of row size.
SLICE_ROWS = 2**15
# Approximate chunk size when a group is read in chunks.
_CHUNK_BYTES = 32 * 2**20

_ship_code_lock = Lock()
_shipped_app_ids: set[str] = set()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply `func` to record batch slices, sized by the binary or array column `by`."""
    return map_partitions(df, lambda slices: map(func, slices), schema, by)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Like `map_slices`, but pass `func` an iterator over all slices of a partition."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            func(
                batch_slice for batch in batches for batch_slice in _slices(batch, by)
            ),
            arrow_schema,
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller must choose keys whose groups are of bounded size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def map_group_chunks(
    df: DataFrame,
    keys: list[str],
    func: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but stream each group to `func` in chunks so that it need not fit in memory."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    chunk_bytes = _CHUNK_BYTES

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            func(_chunk_batches(batches, chunk_bytes)), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode a binary column to strings, substituting the replacement character for invalid UTF-8."""
    return [text.decode("utf-8", "replace") for text in texts.to_pylist()]


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared path to a PyArrow filesystem that tasks can use, and the path within it."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), str(
        Path(path.removeprefix("file://").removeprefix("file:")).absolute()
    )


def _to_record_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield results as record batches, then release unused memory to the OS, as workers are reused across tasks."""
    for columns in results:
        yield from pa.table(columns, arrow_schema).to_batches()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _slices(batch: pa.RecordBatch, by: str) -> Iterator[pa.RecordBatch]:
    column = batch[by]
    is_list = pa.types.is_list(column.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(column)
        .to_numpy()
        .astype(np.int64)
    )
    row_sizes = lengths * (8 if is_list else 1) + _SLICE_BYTES // SLICE_ROWS
    for start, end in pairwise(
        run_offsets(np.cumsum(row_sizes) // _SLICE_BYTES).tolist()
    ):
        yield batch.slice(start, end - start)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffered)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_code(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_code(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless it was already loaded from an archive."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    with _ship_code_lock:
        if context.applicationId in _shipped_app_ids or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark)}/{package.name}-code.zip"
        files.create_file_atomically(spark, path, content.getvalue())
        context.addPyFile(path)
        _shipped_app_ids.add(context.applicationId)
