"""PII tagging and redaction. Texts are processed independently, in a single scan with no shuffle."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.corpus import doc_id, text_as_bytes
from shoptrail.llm.pii import crf
from shoptrail.llm.pii.examples import Example
from shoptrail.llm.pii.graph import (
    EDGE_KINDS,
    NUM_FEATURE_BUCKETS,
    LABELS,
    Token,
    graph_of,
    extract_tokens,
)
from shoptrail.llm.pii.rules import RULE_KINDS, Span, find_rule_spans
from shoptrail.llm.tasks import Columns, decode_utf8, map_slices

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
)


def fit_tagger(examples: Iterable[Example]) -> crf.Weights:
    """Jointly train the feature, chain-edge and skip-edge weights on one or more annotated texts."""
    graphs, labels = [], []
    for text, spans in examples:
        tokens = extract_tokens(text, find_rule_spans(text))
        graphs.append(graph_of(text, tokens))
        labels += [LABELS.index(_true_label(token, spans)) for token in tokens]
    initial_weights = crf.Weights(
        np.zeros((NUM_FEATURE_BUCKETS, len(LABELS))),
        np.zeros((len(EDGE_KINDS), len(LABELS), len(LABELS))),
    )
    tied_kinds = [EDGE_KINDS.index(kind) for kind in ("same_word", "same_number")]
    return crf.fit(
        crf.merge_graphs(graphs),
        np.array(labels, np.int64),
        initial_weights,
        tied_kinds,
    )


def find_personal_data(
    docs: DataFrame, weights: crf.Weights, *, min_confidence: float = 0.7
) -> DataFrame:
    """Return each row's `doc_id`, PII `spans` ordered by kind and then start, and `redacted` text (null if no spans).

    Every rule match becomes a span flagged `by_rule`. The CRF adds tokens whose PII label has a
    probability of at least `min_confidence`. Null texts are treated as empty and have no spans, and texts
    are not truncated. Null and duplicate ids pass through, and other columns are ignored.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def tag_batch(batch: pa.RecordBatch) -> Columns:
        spans = [[]] * len(batch)
        redacted = [None] * len(batch)
        texts = decode_utf8(batch["text"])
        for i, text_spans in enumerate(
            tag(texts, broadcast_weights.value, min_confidence)
        ):
            if text_spans:
                spans[i] = [(*span, by_rule) for span, by_rule in text_spans.items()]
                redacted[i] = redact(texts[i], text_spans)
        return {"doc_id": batch["doc_id"], "spans": spans, "redacted": redacted}

    return map_slices(
        docs.select(doc_id(), text_as_bytes()),
        tag_batch,
        f"doc_id bigint, spans {_SPANS_SCHEMA}, redacted string",
    )


def tag(
    texts: list[str], weights: crf.Weights, min_confidence: float
) -> list[dict[Span, bool]]:
    """Return each text's PII spans, ordered by kind and then start, each mapped to whether a rule matched it."""
    if not texts:
        return []
    tokens_per_text = [extract_tokens(text, find_rule_spans(text)) for text in texts]
    marginals, _ = crf.compute_marginals(
        crf.merge_graphs(list(map(graph_of, texts, tokens_per_text))), weights
    )
    labels = iter(
        np.where(
            marginals.max(axis=1) >= min_confidence, marginals.argmax(axis=1), 0
        ).tolist()
    )
    return [
        _build_spans(text, [(token, LABELS[next(labels)]) for token in tokens])
        for text, tokens in zip(texts, tokens_per_text)
    ]


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans are merged and take the first span's kind."""
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            pieces += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*pieces, text[cursor:]])


def _build_spans(
    text: str, labelled_tokens: list[tuple[Token, str]]
) -> dict[Span, bool]:
    """Convert PII tokens to spans, merging names separated by a single space."""
    spans = []
    for token, label in labelled_tokens:
        prev_span = spans[-1][0] if spans else None
        if (
            label == "name"
            and prev_span
            and prev_span.kind == "name"
            and text[prev_span.end : token.start] == " "
        ):
            spans[-1] = prev_span._replace(end=token.end), False
        elif label != "plain":
            spans.append(
                (Span(label, token.start, token.end), token.form in RULE_KINDS)
            )
    return dict(
        sorted(spans, key=lambda entry: (LABELS.index(entry[0].kind), entry[0].start))
    )


def _true_label(token: Token, spans: list[Span]) -> str:
    if token.form in RULE_KINDS:
        return token.form
    return next(
        (
            span.kind
            for span in spans
            if span.start < token.end and token.start < span.end
        ),
        "plain",
    )
