"""Tests for archive fixity checks. All corruption is simulated."""

import gzip
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.fixity import build_merkle_trees, find_corrupt_ranges
from shoptrail.llm.warc import index_archives, write_archives
from tests.llm.support import random_words, table
from tests.support import rows

CAPTURED_AT = datetime(2024, 3, 1)
PAGES = [
    (page_id, f"https://example.org/{page_id}", f"<p>é {page_id}</p>")
    for page_id in range(60)
]
PAGES += [
    (None, None, None),
    (60, "", ""),
    PAGES[0],
    (61, "https://example.org/long", " ".join(random_words(0, 50_000))),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    return folder, write_archives(
        table(spark, "pages", PAGES), str(folder), CAPTURED_AT
    )


@pytest.fixture
def replicas(archive, tmp_path):
    return {name: str(shutil.copytree(archive[0], tmp_path / name)) for name in "abc"}


def corrupt_byte(path, offset):
    content = bytearray(path.read_bytes())
    content[offset] ^= 1
    path.write_bytes(content)


def test_records_contain_page_bodies_and_index_can_be_rebuilt(spark, archive):
    folder, index = archive
    bodies = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert index.count() == len(PAGES)
    for entry in index.collect():
        record = gzip.decompress(
            (folder / entry.file).read_bytes()[
                entry.offset : entry.offset + entry.length
            ]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        assert header.endswith(b"Content-Length: %d" % len(bodies[entry.page_id]))
        assert block == bodies[entry.page_id] + b"\r\n\r\n"
    assert rows(index_archives(spark, str(folder))) == rows(index.drop("page_id"))


def test_identifies_replica_and_record_for_each_corruption_type(archive, replicas):
    entries = rows(archive[1], "file", "ordinal", "offset", "length")
    first, second, third = (
        [entry for entry in entries if entry[0] == name]
        for name in sorted({entry[0] for entry in entries})
    )
    corrupt_byte(Path(replicas["a"], first[0][0]), 0)
    corrupt_byte(Path(replicas["b"], first[0][0]), first[12][2] - 1)
    truncated_path = Path(replicas["c"], second[0][0])
    appended_path = Path(replicas["a"], second[0][0])
    truncated_path.write_bytes(truncated_path.read_bytes()[: second[-2][2] + 1])
    appended_path.write_bytes(appended_path.read_bytes() + b"more")
    Path(replicas["b"], third[0][0]).unlink()

    eof_entry = (second[0][0], len(second), second[-1][2] + second[-1][3], 0)
    expected = [
        ("a", *first[0], "changed"),
        ("a", *eof_entry, "appended"),
        ("b", *first[11], "changed"),
    ]
    expected += [("b", *entry, "missing") for entry in third]
    expected += [("c", *second[-2], "truncated"), ("c", *second[-1], "missing")]
    dirty_index = (
        archive[1].union(archive[1]).union(archive[1].withColumn("file", F.lit(None)))
    )
    assert (
        rows(find_corrupt_ranges(build_merkle_trees(dirty_index, replicas, fanout=4)))
        == expected
    )


def test_reports_both_replicas_on_tie_and_skips_trees_with_matching_roots(
    archive, replicas
):
    entry = archive[1].first()
    corrupt_byte(Path(replicas["a"], entry.file), entry.offset)
    trees = build_merkle_trees(archive[1], {name: replicas[name] for name in "ab"})
    assert rows(find_corrupt_ranges(trees), "replica", "ordinal") == [
        ("a", entry.ordinal),
        ("b", entry.ordinal),
    ]
    assert find_corrupt_ranges(
        trees.withColumn("digest", F.expr("if(level = 2, X'00', digest)"))
    ).isEmpty()


def test_empty_input_has_no_corrupt_ranges(spark, output_dir):
    index = write_archives(table(spark, "pages", []), output_dir, CAPTURED_AT)
    assert find_corrupt_ranges(
        build_merkle_trees(index, {"a": output_dir, "b": output_dir})
    ).isEmpty()
