"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.corpus import read_corpus
from shoptrail.llm.jobs import personal_data
from shoptrail.llm.pii import crf
from shoptrail.llm.pii.examples import Example, bootstrap_examples
from shoptrail.llm.pii.graph import EDGE_KINDS
from shoptrail.llm.pii.rules import Span, find_rule_spans
from shoptrail.llm.pii.tagger import find_personal_data, fit_tagger, redact, tag
from tests.llm.support import read_rows, table
from tests.support import rows

FILLER = " and so the story goes on for a while." * 50 + "\n"
TEXT_FRAGMENTS = [
    *"aZé@.-+ ()1",
    "255",
    "256",
    "4111111111111111",
    "@b.c",
    "Dr ",
    "1.2.3",
]


def find_regex_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(get_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(get_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return fit_tagger(bootstrap_examples(read_corpus(spark, small_dir)))


def tag_and_redact(text, weights):
    return redact(text, tag([text], weights, 0.7)[0]).replace(FILLER, " … ")


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=500, deadline=None, database=None)
def test_rule_spans_match_reference_regexes_and_are_preserved_by_crf(weights, text):
    rule_spans = [
        span for span, by_rule in tag([text], weights, 0.7)[0].items() if by_rule
    ]
    assert find_rule_spans(text) == rule_spans == find_regex_spans(text)


@pytest.mark.parametrize("closing_edges, tolerance", [([], 1e-3), ([(2, 3)], 0.03)])
def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph(
    closing_edges, tolerance
):
    rng = np.random.default_rng(0)
    edges = [(0, 1), (1, 2), (1, 3), *closing_edges]
    weights = crf.Weights(rng.normal(size=(4, 3)), rng.normal(size=(1, 3, 3)) / 2)
    fixed_labels = np.array([2, crf.UNLABELLED, crf.UNLABELLED, crf.UNLABELLED])
    graph = crf.Graph(
        fixed_labels,
        np.array([(node, node) for node in range(4)]),
        np.array([(*edge, 0) for edge in edges]),
    )
    exact = np.zeros((4, 3))
    for labels in itertools.product([2], *[range(3)] * 3):
        score = weights.unary[range(4), labels].sum() + sum(
            weights.pairwise[0, labels[a], labels[b]] for a, b in edges
        )
        exact[range(4), labels] += np.exp(score)
    assert crf.compute_marginals(graph, weights)[0] == pytest.approx(
        exact / exact[0].sum(), abs=tolerance
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            f"Ask Dr. Ilse Quandt first{FILLER}so Quandt left Paris",
            "Ask Dr. [NAME] first … so [NAME] left Paris",
        ),
        (f"from Finch{FILLER}at orla.finch@example.com", "from [NAME] … at [EMAIL]"),
        (
            f"+1 (212) 555-0147{FILLER}or 2125550147 not 9125550999",
            "[PHONE] … or [PHONE] not 9125550999",
        ),
        (
            f"4539 1488 0343 6467{FILLER}the one with 6467, not 1999",
            "[CARD] … the one with [CARD], not 1999",
        ),
    ],
)
def test_skip_edges_propagate_labels_to_distant_mentions(weights, text, expected):
    assert tag_and_redact(text, weights) == expected
    chain_only = (
        weights.pairwise
        * np.isin(EDGE_KINDS, ["adjacent", "punctuated"])[:, None, None]
    )
    assert tag_and_redact(text, weights._replace(pairwise=chain_only)) != expected


def test_non_pii_numbers_and_words_are_not_redacted(weights):
    text = "Dear Customer, order 5550123456 of 2024-03-01 ships with Version 2.0 to each Customer in Spring."
    assert tag_and_redact(text, weights) == text


def test_annotated_names_are_learned_without_title_or_email(spark):
    examples = []
    for first, last in itertools.product(
        ["Ilse", "Orla", "Tomas", "Wen"], ["Quandt", "Finch", "Berg", "Okoro"]
    ):
        text = f"{first} {last} signed. {last} left. It rained."
        repeat_start = text.rindex(last)
        spans = [
            Span("name", 0, text.index(" signed")),
            Span("name", repeat_start, repeat_start + len(last)),
        ]
        examples.append(Example(text, spans))
    docs = table(
        spark, "documents", [(0, "Maria Lopez signed. Lopez left. It rained.")]
    )
    result_df = find_personal_data(docs, fit_tagger(examples))
    assert rows(result_df, "redacted") == [("[NAME] signed. [NAME] left. It rained.",)]


def test_find_personal_data_handles_edge_case_rows(spark, weights):
    long_text = "x" * 300_000 + " " + "1" * 300_000 + " a@b.example"
    docs = table(
        spark,
        "documents",
        [(None, "\U0001f375 10.0.0.1"), (0, None), (1, ""), (1, ""), (2, long_text)],
    )
    assert rows(find_personal_data(docs, weights)) == [
        (None, [("ip", 2, 10, True)], "\U0001f375 [IP]"),
        (0, [], None),
        (1, [], None),
        (1, [], None),
        (2, [("email", 600_002, 600_013, True)], long_text[:600_002] + "[EMAIL]"),
    ]


def test_report_counts_rule_matches_and_has_no_spans_for_clean_documents(
    spark, medium_dir
):
    expected = {
        row["doc_id"]: find_regex_spans(row["text"]) for row in read_rows(medium_dir)
    }
    report = personal_data(spark, medium_dir).collect()
    assert len(report) == len(expected) and any(expected.values())
    for row in report:
        spans = expected[row.doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (
            set(serialized_spans) <= set(row.spans.split(","))
            if spans
            else row.spans == ""
        )
