"""Rule-based detection of fixed-format PII: e-mail addresses, IPv4 addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches. It avoids retrying at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


class Span(NamedTuple):
    """A labelled range of text. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start.

    Invalid matches are dropped without retrying their substrings. Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield e-mail spans by scanning back from each @, since a regex would rescan a long word from every position."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARACTERS))
        if start < at_index:
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < at_index else at_index


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15
