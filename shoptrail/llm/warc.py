"""Write WARC web archives (ISO 28500) with one gzip member per record, and index them by offset."""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.arrays import offsets_from_counts
from shoptrail.llm.tasks import Columns, resolve_filesystem, map_partitions
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.sources.scratch import materialize

INDEX_SCHEMA = "file string, ordinal bigint, offset bigint, length bigint, url string"

_TARGET_URI = re.compile(rb"\r\nWARC-Target-URI: *([^\r\n]*)", re.IGNORECASE)
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 2**14
_RECORDS_PER_BATCH = 10_000


def write_archives(pages: DataFrame, folder: str, captured_at: datetime) -> DataFrame:
    """Write each row's `html` as a resource record, one file per task, and return the index with `page_id`.

    Null HTML gives an empty record, a null `url` omits the target URI, and duplicate rows are kept.
    Other columns are ignored, and empty input writes no files. Each task attempt writes its own
    file; only files listed in the index are committed. `captured_at` is interpreted as UTC.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
        filesystem, path = resolve_filesystem(folder)
        filesystem.create_dir(path)
        records_written = 0
        with filesystem.open_output_stream(
            f"{path}/{name}", compression=None
        ) as archive:
            for batch in chain([first_batch], batches):
                records = [
                    _build_record(**page, captured_at=captured_at)
                    for page in batch.to_pylist()
                ]
                lengths, offset = list(map(len, records)), archive.tell()
                archive.write(b"".join(records))
                yield {
                    "file": [name] * len(batch),
                    "ordinal": range(records_written, records_written + len(batch)),
                    "offset": offset + offsets_from_counts(lengths)[:-1],
                    "length": lengths,
                    "url": batch["url"],
                    "page_id": batch["page_id"],
                }
                records_written += len(batch)

    typed_pages = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(coalesce(string(html), '')) as html"
    )
    return materialize(
        map_partitions(
            typed_pages, write_partition, f"{INDEX_SCHEMA}, page_id bigint", by="html"
        )
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index of the `.warc.gz` files in a folder, for archives that come without one.

    Each file is indexed up to its first unreadable gzip member. An audit treats the remainder as one byte range.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            filesystem, path = resolve_filesystem(f"{folder}/{name}")
            with filesystem.open_input_stream(path, compression=None) as archive:
                entries = (
                    (name, ordinal, *member)
                    for ordinal, member in enumerate(_iter_gzip_members(archive))
                )
                while entry_batch := list(islice(entries, _RECORDS_PER_BATCH)):
                    yield dict(
                        zip(
                            ("file", "ordinal", "offset", "length", "url"),
                            zip(*entry_batch),
                        )
                    )

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    file_names = archive_files.select(F.substring_index("path", "/", -1).alias("file"))
    return materialize(
        map_partitions(
            file_names.repartition(get_shuffle_partitions(spark), "file"),
            index_partition,
            INDEX_SCHEMA,
            by="file",
        )
    )


def _build_record(
    page_id: int | None, url: str | None, html: bytes, captured_at: datetime
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {captured_at} {url}').urn}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url and quote(url, _URL_PUNCTUATION),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + html + b"\r\n\r\n",
        compresslevel=3,
        mtime=0,
    )


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, str | None]]:
    """Yield each gzip member's offset, length and target URI, buffering only a prefix of the current member."""
    offset, pending = 0, b""
    while True:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        length = 0
        prefix = b""
        while not decompressor.eof:
            pending = pending or archive.read(_READ_BYTES)
            if not pending:
                return
            try:
                content = decompressor.decompress(pending)
            except zlib.error:
                return
            prefix += content[: _READ_BYTES - len(prefix)]
            length = length + len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        uri_match = _TARGET_URI.search(prefix.partition(b"\r\n\r\n")[0])
        yield offset, length, uri_match and uri_match[1].decode("utf-8", "replace")
        offset += length
