import re
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.words import NOT_ALPHANUMERIC, WHITESPACE, ngram_hashes, split_words
from tests.llm.support import to_binary_array

PATTERNS = {
    WHITESPACE: rb"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(
    st.lists(st.text("aA\0_. \n\x1c\x85É\U0001f375")), st.sampled_from(list(PATTERNS))
)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_and_hashes_identify_words(texts, separators):
    words = split_words(to_binary_array(texts), separators)
    actual = words.take(np.arange(words.bounds[-1])).to_pylist()
    expected = [
        re.findall(PATTERNS[separators], text.encode().lower()) for text in texts
    ]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte_and_chunk_order():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    variants += ["x" * 8 + "y" * 8 + "z" * 8, "x" * 8 + "z" * 8 + "y" * 8, "x", "x\0"]
    assert len(set(split_words(to_binary_array(variants), WHITESPACE).hashes())) == len(
        variants
    )


def test_ngram_hashes_depend_on_word_order():
    first_ab, ba, second_ab = ngram_hashes(
        split_words(to_binary_array(["a b a b"]), WHITESPACE).hashes(), 2
    )
    assert first_ab == second_ab != ba
