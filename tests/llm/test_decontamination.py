import random
import re

import pytest

from shoptrail.llm.decontamination import find_contamination
from tests.llm.support import make_documents, random_words, table
from tests.support import rows


def brute_force(texts, items, window):
    def split_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    for doc_id, doc_words in enumerate(map(split_words, texts)):
        matched_positions, matched_ids = set(), set()
        for item_id, item_words in (
            (item_id, split_words(text)) for item_id, text in items if split_words(text)
        ):
            width = min(window, len(item_words))
            ngrams = {
                tuple(item_words[i : i + width])
                for i in range(len(item_words) - width + 1)
            }
            for start in (
                i
                for i in range(len(doc_words))
                if tuple(doc_words[i : i + width]) in ngrams
            ):
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            matched_ids - {"None"}
        )


@pytest.mark.parametrize("window, gram", [(10, 5), (7, 2)])
def test_matches_brute_force_on_small_vocabulary(spark, no_broadcast, window, gram):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("aaabB", k=rng.randint(0, 70))) for _ in range(200)
    ] + ["a " * 300]
    items = [
        (n, " ".join(rng.choices("ab", k=length)))
        for n, length in enumerate([4, 6, 7, 8, 9, 10, 11, *[25] * 6])
    ]
    items.append((99, "a " * 15))
    result_df = find_contamination(
        make_documents(spark, texts),
        table(spark, "benchmark", items),
        window=window,
        gram=gram,
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == list(
        brute_force(texts, items, window)
    )


def test_reports_spans_and_handles_edge_case_rows(spark):
    item_words = random_words(1, 30)
    passage = " ".join(item_words)
    items = [
        (2, passage),
        (2, passage),
        (10, " ".join(item_words[:10])),
        (None, "Lone-É"),
        (3, None),
        (4, "?!"),
    ]
    docs = [
        (0, None),
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:12])),
        (
            3,
            "x, "
            + ";\n".join(item_words[:12]).upper()
            + " y "
            + " ".join(item_words[20:]),
        ),
        (4, "filler " * 100_000 + passage),
        (5, "lone É lone é"),
        (5, "lone É lone é"),
        (None, passage),
    ]
    assert rows(
        find_contamination(
            table(spark, "documents", docs), table(spark, "benchmark", items)
        )
    ) == [
        (0, 0, 0, [], []),
        (1, 9, 0, [], []),
        (2, 3, 0, [], []),
        (3, 24, 22, [(1, 13), (14, 24)], ["10", "2"]),
        (4, 100_030, 30, [(100_000, 100_030)], ["10", "2"]),
        (5, 4, 2, [(0, 2)], []),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert rows(
        find_contamination(
            make_documents(spark, ["a b"]), table(spark, "benchmark", [])
        )
    ) == [(0, 2, 0, [], [])]
