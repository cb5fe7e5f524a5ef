"""Build the skip-chain CRF graph for a text.

Nodes are candidate PII tokens: rule matches (whose labels are fixed), numbers, and capitalised words,
for which a title or an e-mail address is evidence. All other tokens are treated as plain and serve
only as context features. Chain edges connect adjacent nodes. Skip edges connect repeated or similar
tokens at any distance, so evidence at one mention propagates to the others.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shoptrail.llm.pii.crf import UNLABELLED, Graph
from shoptrail.llm.pii.rules import RULE_KINDS, Span, extract_digits

LABELS = ("plain", *RULE_KINDS, "name")
EDGE_KINDS = (
    "adjacent",
    "punctuated",
    "same_word",
    "same_number",
    "mailbox_word",
    "card_ending",
)
NUM_FEATURE_BUCKETS = 2**14

# Titles and phrases that may introduce a name, in English, German, French and Spanish.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Mme",
    "Señor",
    "Señora",
)
NAME_CUES = (*TITLES, "Dear", "name is", "Name:")

_WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
_NOT_LOWER = re.compile(r"[^\W\d_a-z](?<!\w.)[^\W\d_]*(?!\w)")
_WORDS_AFTER_CUE = re.compile(
    rf"(?:{'|'.join(NAME_CUES)})\.?(?=((?: [^\W\d_]+\.?){{1,4}}))"
)
_NUMBER = re.compile(r"(?<!\w)(?:\([0-9]+\) ?)?[0-9]+(?:[ ./-][0-9]+)*(?!\w)")
_CONTEXT_CHARS = 40
# Two numbers are similar if they share this many trailing digits, ignoring prefixes and punctuation.
_MIN_IDENTIFYING_DIGITS = 7


class Token(NamedTuple):
    start: int
    end: int
    form: str  # "number", "word" or the kind of the rule that matched


def extract_tokens(text: str, rule_spans: list[Span]) -> list[Token]:
    """Return the candidate tokens in text order. Number and word tokens never overlap a rule match."""
    masked_text = _mask_spans(text, rule_spans)
    tokens = [Token(span.start, span.end, span.kind) for span in rule_spans]
    tokens += [
        Token(*number.span(), "number") for number in _NUMBER.finditer(masked_text)
    ]
    tokens += [
        Token(*word.span(), "word")
        for word in _NOT_LOWER.finditer(masked_text)
        if word[0][0].isupper()
    ]
    return sorted(tokens)


def graph_of(text: str, tokens: list[Token]) -> Graph:
    masked_text = _mask_spans(
        text, [token for token in tokens if token.form in RULE_KINDS]
    )
    lowercase_words = _find_lowercase_words(masked_text)
    mailbox_words = {
        word
        for token in tokens
        if token.form == "email"
        for word in _mailbox_words(text, token)
    }
    cued_words = (mailbox_words - lowercase_words).union(
        _find_words_after_cues(masked_text)
    )
    # Words that follow a name cue or appear in an e-mail local part get separate weights for every feature.
    forms = [
        "cued" if text[token.start : token.end].lower() in cued_words else token.form
        for token in tokens
    ]
    features = [
        (node, zlib.crc32(f"{forms[node]} {feature}".encode()) % NUM_FEATURE_BUCKETS)
        for node, token in enumerate(tokens)
        if token.form not in RULE_KINDS
        for feature in _extract_features(text, token, lowercase_words)
    ]
    edges = [
        (src, dst, EDGE_KINDS.index(kind))
        for src, dst, kind in _build_edges(text, tokens)
    ]
    return Graph(
        np.array(
            [
                LABELS.index(token.form) if token.form in RULE_KINDS else UNLABELLED
                for token in tokens
            ],
            np.int64,
        ),
        np.array(features, np.int64).reshape(-1, 2),
        np.array(edges, np.int64).reshape(-1, 3),
    )


def _extract_features(
    text: str, token: Token, lowercase_words: set[str]
) -> Iterator[str]:
    token_text = text[token.start : token.end]
    left_context = text[max(token.start - _CONTEXT_CHARS, 0) : token.start]
    prev_words = _WORD.findall(left_context.rpartition("\n")[2])[-3:]
    yield "bias"
    yield from (f"near {word.lower()}" for word in prev_words)
    yield f"after {prev_words[-1].lower() if prev_words else ''}"
    if token.form == "number":
        yield f"digits {min(len(extract_digits(token_text)), 20)}"
        yield f"shape {re.sub('[0-9]', '0', token_text[:_CONTEXT_CHARS])}"
    else:
        yield f"is {token_text.lower()}"
        yield f"titled {bool(prev_words) and prev_words[-1] in TITLES}"
        yield f"ordinary {token_text.lower() in lowercase_words}"
        yield f"shouted {token_text.isupper()}"
        yield (
            "opens sentence"
            if left_context.rstrip(" ")[-1:] in ".!?\n"
            else "within sentence"
        )


def _build_edges(text: str, tokens: list[Token]) -> Iterator[tuple[int, int, str]]:
    for node, (left, right) in enumerate(pairwise(tokens)):
        if 0 < right.start - left.end <= 2:
            yield node, node + 1, (
                "adjacent" if text[left.end : right.start] == " " else "punctuated"
            )

    # Connect each mention to a single hub node, preferring a rule match, to keep the edge count linear.
    mentions = defaultdict(list)
    for node, token in enumerate(tokens):
        for key in _coreference_keys(text, token):
            mentions[key].append(node)
    for key, nodes in mentions.items():
        hub = next(
            (node for node in nodes if tokens[node].form in RULE_KINDS), nodes[0]
        )
        if key.isdigit():
            kind = (
                "card_ending"
                if len(key) == 4 and tokens[hub].form == "card"
                else "same_number"
            )
        else:
            kind = "mailbox_word" if tokens[hub].form == "email" else "same_word"
        yield from (
            (hub, node, kind)
            for node in nodes
            if node != hub and tokens[node].form not in RULE_KINDS
        )


def _coreference_keys(text: str, token: Token) -> list[str]:
    """Return the token's match keys. Tokens that share a key are treated as mentions of the same entity."""
    token_text = text[token.start : token.end]
    if token.form == "email":
        return _mailbox_words(text, token)
    if token.form == "word":
        return [token_text.lower()]
    digits = extract_digits(token_text)
    return (
        [
            digits[-_MIN_IDENTIFYING_DIGITS:],
            *([digits[-4:]] if token.form == "card" else []),
        ]
        if len(digits) >= 4
        else []
    )


def _mailbox_words(text: str, email: Token) -> list[str]:
    local_part = text[email.start : email.end].partition("@")[0]
    return sorted(set(re.findall("[a-z]{3,}", local_part.lower())))


def _find_lowercase_words(text: str) -> set[str]:
    """Return the words that appear in lowercase, which are unlikely to be names."""
    return set(filter(str.islower, _WORD.findall(text)))


def _find_words_after_cues(text: str) -> Iterator[str]:
    """Yield, lowercased, the capitalised words directly after a name cue, stopping at the end of the sentence."""
    for match in _WORDS_AFTER_CUE.finditer(text):
        for word in match[1].split():
            if word.rstrip(".") in TITLES:
                continue
            if word[0].isupper():
                yield word.rstrip(".").lower()
            if not word[0].isupper() or word.endswith("."):
                break


def _mask_spans(text: str, spans: list[Span] | list[Token]) -> str:
    """Replace the spans with NUL characters, preserving the text's length and offsets."""
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        pieces += [
            text[cursor : span.start],
            "\0" * (span.end - max(span.start, cursor)),
        ]
        cursor = max(cursor, span.end)
    return "".join([*pieces, text[cursor:]])
