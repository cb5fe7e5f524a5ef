import os
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import tokenizing
from shoptrail.llm.token_files import (
    open_shard,
    read_checksums,
    read_tokens,
    write_token_files,
)
from shoptrail.llm.tokenizing import DEFAULT_TOKENIZER, PieceEncoder, SharedTokenizer
from tests.llm.support import to_binary_array, make_documents, random_words, table
from tests.support import rows

TEXT_FRAGMENTS = [*"a'  \n\r\t \u0085 é茶7!.<|", "It", "'s", "<|endoftext|>"]


@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join),
        min_size=1,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encode, texts):
    ids, offsets = tokenizer.encode(to_binary_array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize(
    "pieces, shelf_bytes", [(1, 0), (4, 4096), (60, 4096), (4096, 50), (4096, 1000)]
)
def test_cache_collisions_and_overflow_do_not_change_token_ids(
    encode, monkeypatch, pieces, shelf_bytes
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", pieces)
    monkeypatch.setattr(tokenizing, "_SHELF_BYTES", shelf_bytes)
    encoder = PieceEncoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(encoding="utf-8")
    )
    words = random_words(0, 200)
    for start in range(0, len(words), 3):
        text = " ".join([*words[start : start + 20], "é" * 40])
        assert encoder.encode(to_binary_array([text, ""]))[0].tolist() == encode(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Two  Words,\nand more"
    ids, _ = SharedTokenizer(spark, path).encode(to_binary_array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_round_trip_with_edge_case_rows(
    spark, tokenizer, encode, output_dir, many_partitions
):
    docs = [
        (-(2**63), None),
        (-1, ""),
        (7, "again"),
        (7, "again"),
        (7, "other"),
        (8, "long é " * 400_000),
    ]
    docs += [
        (doc_id, " ".join(random_words(doc_id, 20))) for doc_id in range(10, 200)
    ] + [(2**63 - 1, "!")]
    manifest = write_token_files(
        table(spark, "documents", [*docs, (None, "no id")]), output_dir, tokenizer
    )

    ids = [[*encode(text), 0] for _, text in docs]
    index_entries = list(
        zip(
            [doc_id for doc_id, _ in docs],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
        )
    )
    checksums = [zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)) for tokens in ids]
    assert rows(read_tokens(spark, output_dir)) == [
        (*entry, tokens) for entry, tokens in zip(index_entries, ids)
    ]
    assert rows(read_checksums(spark, output_dir)) == [
        (*entry, crc) for entry, crc in zip(index_entries, checksums)
    ]

    shard_names = [name for _, name in rows(manifest, "shard", "name")]
    all_tokens = np.concatenate(
        [np.memmap(f"{output_dir}/{name}.tokens", "<u2", "r") for name in shard_names]
    )
    assert len(shard_names) > 1 and all_tokens.tolist() == [
        token for tokens in ids for token in tokens
    ]


def test_large_ids_use_32_bits_and_completed_output_is_not_overwritten(
    spark, tokenizer, encode, output_dir
):
    docs = make_documents(spark, ["tea"])
    (shard,) = write_token_files(docs, output_dir, tokenizer, end_id=70_000).collect()
    assert open_shard(output_dir, shard.name, shard.id_bytes).tokens.tolist() == [
        *encode("tea"),
        70_000,
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer)


def test_ignores_orphaned_shard_from_failed_task(spark, tokenizer, encode, tmp_path):
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"half a shard")
    write_token_files(make_documents(spark, ["tea"]), str(tmp_path), tokenizer)
    assert rows(read_tokens(spark, str(tmp_path)), "ids") == [([*encode("tea"), 0],)]
