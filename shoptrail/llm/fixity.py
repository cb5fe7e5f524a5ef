"""Fixity (integrity) audit of archive replicas using Merkle trees.

Each record in a file is a leaf, with one extra leaf for trailing bytes. An internal node hashes the
byte range it covers and its children's digests in offset order. Replicas with matching roots need no
further checks; otherwise only the children of mismatched nodes are compared, down to the records.
Trees are plain tables, so a saved tree can be used as a replica in later audits.
"""

import hashlib
import io
import struct
from collections.abc import Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.frames import union_all
from shoptrail.llm.tasks import Columns, resolve_filesystem, map_groups
from shoptrail.operators.bloom import bloom_prefilter
from shoptrail.sources.scratch import materialize

# Maximum records read from a file per call, so hashing a large file is spread across tasks.
_RECORDS_PER_READ = 1024
_READ_BYTES = 2**22
_NODE_KEYS = ["file", "position"]
_LEAF_SCHEMA = "replica string, file string, position bigint, offset bigint, length bigint, present bigint, digest binary"


def build_merkle_trees(
    index: DataFrame, replicas: Mapping[str, str], *, fanout: int = 16
) -> DataFrame:
    """Build a Merkle tree per file in each named replica folder, with nodes from `level` 0 (records) to the root.

    `index` provides each record's `file`, zero-based `ordinal`, `offset` and `length`. Byte ranges come
    from the index, so a corrupt record does not affect the next. Each node has its expected `length` and
    the number of bytes `present` (0 for a missing file). Index rows with nulls are dropped, duplicates
    count once, other columns are ignored, and an empty index produces no nodes.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    records = index.select(
        "file", F.col("ordinal").alias("position"), "offset", "length"
    ).dropna()
    trailing_range_aggs = [
        F.expr("max(position) + 1 as position"),
        F.expr("max(offset + length) as offset"),
    ]
    ranges = records.unionByName(
        records.groupBy("file").agg(*trailing_range_aggs), allowMissingColumns=True
    )
    ranges = ranges.withColumn("run", F.expr(f"position div {_RECORDS_PER_READ}"))
    levels = [
        materialize(
            map_groups(
                ranges,
                ["file", "run"],
                lambda group: _hash_leaves(group, replicas),
                _LEAF_SCHEMA,
            )
        )
    ]
    max_position = levels[0].agg(F.max("position")).first()[0]
    while max_position:
        levels.append(materialize(_build_parent_nodes(levels[-1], fanout)))
        max_position //= fanout
    nodes = union_all(
        level.withColumn("level", F.lit(height)) for height, level in enumerate(levels)
    )
    return nodes.withColumn("parent", F.expr(f"position div {fanout}"))


def find_corrupt_ranges(trees: DataFrame) -> DataFrame:
    """Return one row per corrupt range in each replica: `replica`, `file`, `ordinal`, `offset`, `length`, `finding`.

    The finding is `changed`, `truncated`, `missing` or, after the last record, `appended`. A range is corrupt
    unless a strict majority of replicas share its digest, so without a majority all replicas are reported.
    """
    root_level = trees.agg(F.max("level")).first()[0] or 0
    nodes = trees.filter(F.col("level") == root_level)
    for level in reversed(range(root_level)):
        mismatched = (
            nodes.groupBy(*_NODE_KEYS)
            .agg(F.expr("min(digest) <> max(digest) as differs"))
            .filter("differs")
        )
        mismatched = materialize(
            mismatched.selectExpr("struct(file, position as parent) as branch")
        )
        children = trees.filter(F.col("level") == level).withColumn(
            "branch", F.struct("file", "parent")
        )
        nodes = bloom_prefilter(children, mismatched, "branch").join(
            mismatched, "branch", "left_semi"
        )

    votes = F.collect_set(F.struct("replica", "present", "digest")).alias("votes")
    votes_by_range = nodes.groupBy(*_NODE_KEYS, "offset", "length").agg(votes)
    non_majority_sql = "filter(votes, own -> 2 * size(filter(votes, other -> other.digest = own.digest)) <= size(votes))"
    finding = (
        F.when(F.expr("present > length"), "appended")
        .when(F.expr("present = length"), "changed")
        .when(F.expr("present > 0"), "truncated")
        .otherwise("missing")
    )
    return votes_by_range.select("*", F.inline(F.expr(non_majority_sql))).select(
        "replica",
        "file",
        F.col("position").alias("ordinal"),
        "offset",
        "length",
        finding.alias("finding"),
    )


def _hash_leaves(ranges: pa.Table, replicas: Mapping[str, str]) -> Columns:
    """Hash byte ranges of one file into leaf nodes for every replica. A range with a null length extends to EOF."""
    file_name, leaves = ranges["file"][0].as_py(), []
    distinct_ranges = sorted(
        set(
            zip(
                *(
                    ranges[column].to_pylist()
                    for column in ("position", "offset", "length")
                )
            )
        )
    )
    for replica, folder in replicas.items():
        filesystem, path = resolve_filesystem(f"{folder}/{file_name}")
        file_info = filesystem.get_file_info(path)
        with (
            filesystem.open_input_file(path)
            if file_info.type == fs.FileType.File
            else io.BytesIO()
        ) as archive:
            for position, offset, length in distinct_ranges:
                bytes_available = max((file_info.size or 0) - offset, 0)
                bytes_present = (
                    bytes_available if length is None else min(length, bytes_available)
                )
                # The prefix byte distinguishes leaves from internal nodes (domain separation).
                hasher = hashlib.sha256(struct.pack(">Bq", 0, offset))
                for bytes_read in range(0, bytes_present, _READ_BYTES):
                    archive.seek(offset + bytes_read)
                    hasher.update(
                        archive.read(min(_READ_BYTES, bytes_present - bytes_read))
                    )
                leaves.append(
                    (
                        replica,
                        file_name,
                        position,
                        offset,
                        length or 0,
                        bytes_present,
                        hasher.digest(),
                    )
                )
    return dict(
        zip(
            ("replica", "file", "position", "offset", "length", "present", "digest"),
            zip(*leaves),
        )
    )


def _build_parent_nodes(nodes: DataFrame, fanout: int) -> DataFrame:
    parents = nodes.groupBy(
        "replica", "file", F.expr(f"position div {fanout}").alias("position")
    ).agg(
        F.min("offset").alias("offset"),
        F.sum("length").alias("length"),
        F.sum("present").alias("present"),
        F.expr("sort_array(collect_list(struct(position, digest))).digest as children"),
    )
    header_sql = "concat(X'01', unhex(format_string('%016x%016x', offset, length)))"
    digest_sql = f"unhex(sha2(aggregate(children, {header_sql}, (so_far, child) -> concat(so_far, child)), 256))"
    return parents.withColumn("digest", F.expr(digest_sql)).drop("children")
