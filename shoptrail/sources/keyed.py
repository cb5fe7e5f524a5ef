"""A Parquet table that supports upserts, applying each named load exactly once."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shoptrail.frames import estimate_input_bytes
from shoptrail.operators.bloom import bloom_prefilter
from shoptrail.operators.joins import lookup_join
from shoptrail.runtime import broadcast_limit
from shoptrail.sources import files

_LOAD_NAME = re.compile(r"[\w.-]+")
_LOG_ENTRY = re.compile(
    rf"(\d+)-(\d+)-(\d+)-(shoptrail-[0-9a-f]+)-({_LOAD_NAME.pattern})"
)
_MAX_HASH_BITS = 16


class _Segment(NamedTuple):
    """A folder holding the latest rows from loads `first` through `last`; `name` is the last load's name.

    If `hash_bits` is nonzero, it is partitioned by that many leading bits of the first key column's hash.
    """

    first: int
    last: int
    hash_bits: int
    folder: str
    name: str


class KeyedTable:
    """A single-writer, merge-on-read table with one current row per key.

    Each load writes only its own rows to a new segment and is committed by an entry in `_log`, so
    loads are atomic even if the job is interrupted. Reads return the latest row for each key.

    When there are more than `max_deltas` segments, the newest are compacted. An older segment is included
    only if it is not much larger than their total size, so small loads do not rewrite most of the table.
    Segments that reach `partition_bytes` are hash-partitioned by key so lookups can prune partitions.

    A superseded segment is deleted at the start of the next load if this application wrote it. A
    DataFrame from `read` therefore stays valid for one more load, but not necessarily two.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: StructType,
        max_deltas: int = 16,
        partition_bytes: int = 2**29,
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._schema = schema
        self._max_deltas = max_deltas
        self._partition_bytes = partition_bytes
        self._names: dict[str, None] = {}
        self._live: list[_Segment] = []
        self._superseded: list[_Segment] = []
        entries = filter(
            None, map(_LOG_ENTRY.fullmatch, files.list_folder(spark, f"{path}/_log"))
        )
        segments = [
            _Segment(*map(int, entry.group(1, 2, 3)), *entry.group(4, 5))
            for entry in entries
        ]
        for segment in sorted(
            segments,
            key=lambda segment: (segment.last, -segment.first, segment.hash_bits),
        ):
            self._admit(segment)

    @property
    def loads(self) -> list[str]:
        """The names of the committed loads, oldest first."""
        return list(self._names)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching`, whose columns must be a key prefix."""
        return self._rows_of(self._live, matching)

    def changes(self, load_name: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows upserted by `load_name`, which must be the latest load, and the rows they replaced."""
        if self.loads[-1:] != [load_name]:
            raise ValueError(f"{load_name!r} is not the latest load")
        upserted_df = self._rows_of(self._live[-1:])
        return upserted_df, self._rows_of(
            self._live[:-1], upserted_df.select(*self._keys)
        )

    def upsert(self, load_name: str, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key, unless `load_name` is already committed."""
        if self._begin(load_name):
            if len(self._live) > self._max_deltas:
                self._rewrite(self._newest_of_like_size())
            self._add(len(self._names), load_name, df)

    def replace(self, load_name: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless `load_name` is already committed."""
        if self._begin(load_name):
            self._add(0, load_name, df)

    def _begin(self, load_name: str) -> bool:
        """Return whether the load is new and, if so, clean up previously superseded segments."""
        if not _LOAD_NAME.fullmatch(load_name):
            raise ValueError(
                f"a load's name takes letters, digits, '_', '.' and '-' only: {load_name!r}"
            )
        if load_name in self._names:
            return False
        while self._superseded:
            files.remove_folder_if_owned(
                self._spark, self._folder(self._superseded.pop())
            )
        return True

    def _add(self, first_load: int, load_name: str, df: DataFrame) -> None:
        """Write a load unpartitioned, then rewrite it with hash partitioning if it reaches `partition_bytes`."""
        self._write(first_load, len(self._names), 0, load_name, df)
        if self._size(self._live[-1]) >= self._partition_bytes:
            self._rewrite(self._live[-1:])

    def _newest_of_like_size(self) -> list[_Segment]:
        sizes = list(map(self._size, self._live))
        count = 2
        while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
            count += 1
        return self._live[-count:]

    def _rewrite(self, segments: list[_Segment]) -> None:
        hash_bits = min(
            (sum(map(self._size, segments)) // self._partition_bytes).bit_length(),
            _MAX_HASH_BITS,
        )
        self._write(
            segments[0].first,
            segments[-1].last,
            hash_bits,
            segments[-1].name,
            self._rows_of(segments),
        )

    def _write(
        self,
        first_load: int,
        last_load: int,
        hash_bits: int,
        load_name: str,
        df: DataFrame,
    ) -> None:
        folder = files.create_unique_folder(self._spark, self._path)
        df = df.select(*self._schema.names, F.lit(last_load).alias("_version"))
        if hash_bits:
            df = df.withColumn("key_hash", self._key_hash(hash_bits)).hint(
                "rebalance", "key_hash"
            )
        df.write.parquet(folder, "append", ["key_hash"] if hash_bits else None)
        segment = _Segment(
            first_load, last_load, hash_bits, folder.rpartition("/")[2], load_name
        )
        files.create_file_atomically(
            self._spark,
            f"{self._path}/_log/{first_load:08d}-{last_load:08d}-{hash_bits}-{segment.folder}-{load_name}",
        )
        self._admit(segment)

    def _admit(self, segment: _Segment) -> None:
        while self._live and self._live[-1].first >= segment.first:
            self._superseded.append(self._live.pop())
        self._live.append(segment)
        self._names[segment.name] = None

    def _rows_of(
        self, segments: list[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType([*self._schema, StructField("_version", IntegerType())])
        df = self._spark.read.schema(schema).parquet(
            *self._folders_for(segments, matching), recursiveFileLookup=True
        )
        if matching is not None and len(matching.columns) == 1 < len(self._keys):
            # A join on a key prefix can be skewed, since one value may match any share of the rows.
            df = lookup_join(df, matching, self._keys[0], "left_semi", selective=True)
        elif matching is not None:
            if estimate_input_bytes(df) > broadcast_limit(self._spark):
                df = bloom_prefilter(df, matching, self._keys[0])
            df = df.join(matching, matching.columns, "left_semi")
        if len(segments) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1")
        return df.select(*self._schema.names)

    def _folders_for(
        self, segments: list[_Segment], matching: DataFrame | None
    ) -> list[str]:
        """Return the folders to scan for `segments`, pruning partitions that cannot contain a matching key."""
        if matching is None or not any(segment.hash_bits for segment in segments):
            return list(map(self._folder, segments))
        hashes = [
            row[0]
            for row in matching.select(self._key_hash(_MAX_HASH_BITS))
            .distinct()
            .collect()
        ]
        folders = [
            self._folder(segment) for segment in segments if not segment.hash_bits
        ]
        for segment in (segment for segment in segments if segment.hash_bits):
            candidate_partitions = {
                f"key_hash={value >> _MAX_HASH_BITS - segment.hash_bits}"
                for value in hashes
            }
            existing_partitions = files.list_folder(self._spark, self._folder(segment))
            folders += [
                f"{self._folder(segment)}/{name}"
                for name in sorted(candidate_partitions & existing_partitions)
            ]
        return folders

    def _key_hash(self, bits: int) -> Column:
        key = F.col(self._keys[0]).cast(self._schema[self._keys[0]].dataType)
        return F.shiftrightunsigned(F.xxhash64(key), 64 - bits)

    def _folder(self, segment: _Segment) -> str:
        return f"{self._path}/{segment.folder}"

    def _size(self, segment: _Segment) -> int:
        return files.get_size_in_bytes(self._spark, self._folder(segment))
