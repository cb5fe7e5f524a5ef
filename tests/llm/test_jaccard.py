import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import tasks
from shoptrail.llm.corpus import text_as_bytes
from shoptrail.llm.jaccard import join
from shoptrail.llm.jaccard.fragments import count_fragment_overlaps
from shoptrail.llm.jaccard.join import near_duplicate_groups, similar_pairs
from shoptrail.llm.jaccard.sharing import shared_shingle_counts
from shoptrail.llm.jaccard.shingles import to_shingle_sets
from tests.llm.support import make_documents, random_words, table
from tests.support import overridden, rows


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}
        if words
        else set()
    )


def brute_force(texts, length, percent):
    shingle_sets, component_ids = [shingles(text, length) for text in texts], list(
        range(len(texts))
    )
    for i, j in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def apply_random_edits(words, rng, num_edits, vocabulary):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choices(vocabulary, k=rng.randint(0, 2))
    return words


@pytest.mark.parametrize(
    "length, percent, rare_limit", [(4, 85, 8), (5, 80, 2), (1, 85, 1)]
)
def test_groups_match_brute_force_near_threshold(spark, length, percent, rare_limit):
    rng = random.Random(length)
    vocabulary = random_words(0, 60)
    boilerplate = random_words(1, 25)
    variants = [
        rng.choices(vocabulary, k=rng.randint(20, 90)) + boilerplate * (i % 2)
        for i in range(8)
    ]
    for _ in range(400):
        variants.append(
            apply_random_edits(rng.choice(variants), rng, rng.randint(0, 3), vocabulary)
        )
    texts = [" ".join(words) for words in rng.sample(variants, len(variants))]
    expected = brute_force(texts, length, percent)
    assert 8 <= len({component_id for *_, component_id in expected}) < 300
    docs = make_documents(spark, texts)
    assert (
        rows(
            near_duplicate_groups(
                docs, words=length, similarity=percent / 100, rare_limit=rare_limit
            )
        )
        == expected
    )


def test_groups_handle_edge_case_texts_and_exact_threshold(spark, no_broadcast):
    short = random_words(2, 23)
    medium = random_words(3, 103)
    long = random_words(4, 60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a",
    ]
    # Sharing 17 of 20 shingles meets the 0.85 threshold exactly; 84 of 100 falls just below it.
    texts += map(
        " ".join,
        [short, short[:20], medium, medium[:87], long, long[:52_000], long[20_000:]],
    )
    expected = brute_force(texts, 4, 85)
    assert [component_id for *_, component_id in expected[12:]] == [
        12,
        12,
        14,
        15,
        16,
        16,
        18,
    ]
    docs = table(spark, "documents", [*enumerate(texts), (5, "A b"), (None, "a b")])
    assert rows(near_duplicate_groups(docs, words=4, similarity=0.85)) == expected


def test_similar_pairs_and_degrees_match_brute_force(spark, no_broadcast):
    rng = random.Random(7)
    vocabulary = random_words(7, 60)
    variants = [rng.choices(vocabulary, k=length) for length in (30, 60, 90)]
    for _ in range(400):
        variants.append(
            apply_random_edits(rng.choice(variants), rng, rng.randint(0, 2), vocabulary)
        )
    texts = [None, None, "", " ", "A b", "a\tB", *map(" ".join, variants)]
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = [
        texts.index(text) if shingle_sets[doc_id] else doc_id
        for doc_id, text in enumerate(texts)
    ]
    edges = [
        (low, high, len(left & right), len(left & right) / len(left | right))
        for (low, left), (high, right) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if left & right and 5 * len(left & right) >= 4 * len(left | right)
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    canonical_edges = [edge for edge in edges if {*edge[:2]} <= {*canonical_ids}]
    assert 100 < len(canonical_edges) < len(edges)

    docs = table(spark, "documents", [*enumerate(texts), (4, "A b"), (None, "a b")])
    result = similar_pairs(docs, rare_limit=2)
    assert rows(result.links) == canonical_edges
    assert rows(result.members) == [
        (n, canonical_ids[n], len(s), degrees[n]) for n, s in enumerate(shingle_sets)
    ]


def test_empty_input_returns_no_pairs(spark):
    assert [df.collect() for df in similar_pairs(make_documents(spark, []))] == [[], []]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    original = random_words(5, 150)
    texts = [
        " ".join(apply_random_edits(original, rng, i % 4, random_words(-i, 2)))
        for i in range(1500)
    ]
    candidate_counts = []
    original_linked = join.linked

    def spy_linked(pairs, tails, threshold):
        candidate_counts.append(pairs.count())
        return original_linked(pairs, tails, threshold)

    monkeypatch.setattr(join, "linked", spy_linked)
    groups = near_duplicate_groups(
        make_documents(spark, texts), words=4, similarity=Fraction(17, 20)
    )
    assert groups.filter(F.col("doc_id") % 4 < 3).filter("component_id <> 0").isEmpty()
    assert sum(candidate_counts) < 10 * len(texts)


def test_fragment_counts_are_exact_across_arrow_batches(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = random_words(6, 400)
    word_sets = [{"everywhere", *rng.choices(vocabulary, k=20)} for _ in range(50)]
    frequency = Counter(word for words in word_sets for word in words)
    rare = {word for word, count in frequency.items() if count <= 3}
    docs = make_documents(spark, map(" ".join, word_sets)).select(
        "doc_id", text_as_bytes()
    )
    monkeypatch.setattr(tasks, "_CHUNK_BYTES", 1)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        counts = rows(shared_shingle_counts(docs, 1, fragments=5))
        partial_overlaps, common = count_fragment_overlaps(
            to_shingle_sets(docs, 1), fragments=5, rare_limit=3
        )

    assert counts == [
        (n, len(words), sum(frequency[word] > 1 for word in words))
        for n, words in enumerate(word_sets)
    ]
    overlaps = [
        (a, b, len(word_sets[a] & word_sets[b] & rare))
        for a, b in itertools.combinations(range(len(word_sets)), 2)
    ]
    assert rows(partial_overlaps.groupBy("low", "high").sum("overlap")) == [
        pair for pair in overlaps if pair[2]
    ]
    assert rows(common, "frequency") == sorted(
        (count,) for count in frequency.values() if count > 3
    )
