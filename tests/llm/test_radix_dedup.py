import random
import re
from collections import defaultdict

from shoptrail.llm.radix_dedup import find_exact_duplicates
from tests.llm.support import make_documents, table
from tests.support import rows


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    assignments = sorted(
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    )
    return [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, keep_id, size in assignments
    ]


def test_edge_case_texts_match_brute_force(spark):
    long_text = "tea " * 60_000
    texts = [
        None,
        "",
        " \t\v\f\r\n",
        "ab",
        "a b",
        "a\nb",
        "a\u00a0b",
        "AB",
        "é" * 16 + "x",
        "é" * 16 + "y",
        "a\0",
        "a",
    ]
    texts += [
        "x" * 32,
        "x" * 32,
        long_text + "a",
        long_text + "b",
        long_text + " a",
        long_text,
    ]
    texts += ["é" * 128 + "x", "é" * 128 + "y", "x" * 256, "x" * 256]
    assert rows(find_exact_duplicates(make_documents(spark, texts))) == brute_force(
        texts
    )


def test_narrow_radix_digits_distinguish_texts_differing_at_any_byte(
    spark, no_broadcast
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaaaaaé ", k=rng.randint(0, 12))) for _ in range(600)
    ] + ["crowd"] * 300
    assert rows(
        find_exact_duplicates(make_documents(spark, texts), first_digit=1, growth=2)
    ) == brute_force(texts)


def test_handles_null_and_duplicate_ids(spark):
    docs = table(
        spark,
        "documents",
        [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (3, "a"), (3, "b")],
    )
    assert rows(find_exact_duplicates(docs)) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
    ]
