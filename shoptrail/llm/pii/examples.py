"""Generate training examples for an unannotated corpus by injecting synthetic PII into its documents.

The documents supply in-domain background text. The synthetic sentences supply names, numbers in
alternative formats and repeated mentions of a person, along with non-PII numbers as negatives.
"""

import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoptrail.llm.corpus import bounded_sample, text_as_bytes
from shoptrail.llm.pii.graph import TITLES
from shoptrail.llm.pii.rules import Span, passes_luhn
from shoptrail.llm.tasks import decode_utf8

# Sentence templates. A placeholder of the form {field:kind} is annotated as PII of that kind.
_NAME_TEMPLATES = (
    "{title} {last:name} agreed.",
    "We met {title} {first:name} {last:name} there.",
    "Dear {first:name},",
    "My name is {first:name} {last:name}.",
    "Name: {first:name} {last:name}",
    "Write to {email:email} soon.",
    "{email:email}",
)
_PHONE_TEMPLATES = (
    "Call {local:phone} today.",
    "Please call me at {local:phone}.",
    "Phone: {local:phone}",
    "Tel. {local:phone}",
    "My mobile is {local:phone}.",
    "Fax {local:phone}",
    "Telefon {local:phone}",
    "Téléphone : {local:phone}",
    "Teléfono {local:phone}",
    "It is {phone:phone} now.",
    "Use {phone:phone}.",
    "{phone:phone}",
)
_CARD_TEMPLATES = (
    "Paid with {card:card}.",
    "{card:card}",
    "Card number: {mistyped:card}",
    "Visa {mistyped:card} was declined.",
)
_NEGATIVE_NAME_TEMPLATES = (
    "Dear {role},",
    "Dear {role} {unit},",
    "The file name is {thing}.",
    "The product name is {thing} {model}.",
    "The host name is {thing}.",
    "Product Name: {thing} {model}",
    "Project Name: {thing}",
    "For {topic} matters there is {desk:email}.",
    "All {topic} mail goes to {desk:email}",
)
_NEGATIVE_NUMBER_TEMPLATES = (
    "Order {number} has shipped.",
    "Invoice no. {number}",
    "ISBN {number}",
    "It cost {number} in all.",
    "Since {year} it has grown.",
    "Updated on {date}.",
)
# Templates with no contextual cues, so the mention's label can only be inferred through a skip edge.
_NEUTRAL_TEMPLATES = (
    "Then {} came up again.",
    "It was {} after all.",
    "We asked about {} twice.",
    "{} is on the list.",
    "Nothing from {} so far.",
    "See {} above.",
    "Again: {}",
)
# Hard negatives: capitalised words that appear in name positions but are not personal names.
_ROLES = (
    "All",
    "Colleagues",
    "Customer",
    "Editor",
    "Friends",
    "Madam",
    "Members",
    "Reader",
    "Sales",
    "Sir",
    "User",
)
_UNITS = ("Committee", "Department", "Office", "Service", "Team")
_PHONE_FORMATS = ("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "{}{}{}")


class Example(NamedTuple):
    """A text and its PII spans. Rule matches count as annotated even if they are not listed."""

    text: str
    spans: list[Span]


def bootstrap_examples(
    docs: DataFrame, *, count: int = 1000, max_bytes: int = 20_000, seed: int = 0
) -> list[Example]:
    """Generate `count` examples from a seeded sample of up to `count` texts, each at most `max_bytes` long.

    If the corpus has too few such texts, the remaining examples contain only synthetic sentences.
    """
    sample_df = bounded_sample(
        docs.select("doc_id", text_as_bytes()),
        count,
        ["doc_id"],
        seed,
        f"len(text) <= {max_bytes:d}",
    )
    texts = decode_utf8(sample_df.toArrow()["text"])
    rng = random.Random(seed)
    return [
        _inject_synthetic_pii(text, rng) for text in texts + [""] * (count - len(texts))
    ]


def _inject_synthetic_pii(text: str, rng: random.Random) -> Example:
    lines = [line.replace("{", "{{").replace("}", "}}") for line in text.split("\n")]
    for sentence in _generate_sentences(rng):
        lines.insert(rng.randint(0, len(lines)), sentence)
    values = _generate_fake_values(rng)
    rendered = ""
    spans = []
    for literal, field, kind, _ in string.Formatter().parse("\n".join(lines)):
        rendered += literal
        if kind:
            spans.append(Span(kind, len(rendered), len(rendered) + len(values[field])))
        rendered += values.get(field, "")
    return Example(rendered, spans)


def _generate_sentences(rng: random.Random) -> list[str]:
    """Return templates for one informative mention, repeats of it in neutral contexts, and non-PII distractors."""
    template = rng.choice(
        rng.choice(
            [
                _NAME_TEMPLATES,
                _PHONE_TEMPLATES,
                _CARD_TEMPLATES,
                _NEGATIVE_NAME_TEMPLATES,
            ]
        )
    )
    if template in _NAME_TEMPLATES:
        coreferences = [
            placeholder
            for placeholder in ("{first:name}", "{last:name}")
            if placeholder in template or "{email" in template
        ]
        coreferences.append(" ".join(coreferences))
    elif template in _NEGATIVE_NAME_TEMPLATES:
        coreferences = [
            placeholder
            for placeholder in ("{role}", "{unit}", "{thing}", "{model}")
            if placeholder in template
        ] or ["{thing}"]
        coreferences.append(" ".join(coreferences))
    elif template in _PHONE_TEMPLATES:
        coreferences = ["{relaid:phone}", "{bare:phone}"]
    else:
        coreferences = ["{ending:card}" if "{card" in template else "{mistyped:card}"]
    mentions = [
        *rng.choices(coreferences, k=rng.randint(0, 2)),
        *[rng.choice(["{other}", "{year}"])] * rng.randint(1, 3),
    ]
    return [
        template,
        rng.choice(_NEGATIVE_NUMBER_TEMPLATES),
        *(rng.choice(_NEUTRAL_TEMPLATES).format(mention) for mention in mentions),
    ]


def _generate_fake_values(rng: random.Random) -> dict[str, str]:
    def random_digits(length: int) -> str:
        return "".join(rng.choices(string.digits, k=length))

    def random_name() -> str:
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    first_name = random_name()
    last_name = random_name()
    phone_parts = [random_digits(3), random_digits(3), random_digits(4)]
    card_prefix = "4" + random_digits(14)
    topic = random_name()
    check_digit = next(
        digit for digit in range(10) if passes_luhn(f"{card_prefix}{digit}")
    )
    return {
        "title": rng.choice(TITLES) + rng.choice(["", "."]),
        "first": first_name.title(),
        "last": last_name.title(),
        "role": rng.choice(_ROLES),
        "unit": rng.choice(_UNITS),
        "thing": topic.title(),
        "model": random_name().title(),
        "topic": topic,
        "desk": f"{topic}@example.org",
        "email": f"{first_name}{rng.choice('._')}{last_name}@example.org",
        "phone": "+1 " + rng.choice(_PHONE_FORMATS).format(*phone_parts),
        "local": rng.choice(_PHONE_FORMATS).format(*phone_parts),
        "relaid": rng.choice(_PHONE_FORMATS).format(*phone_parts),
        "bare": "".join(phone_parts),
        "card": f"{card_prefix}{check_digit}",
        "mistyped": f"{card_prefix}{(check_digit + 1) % 10}",
        "ending": f"{card_prefix[-3:]}{check_digit}",
        "number": random_digits(rng.randint(1, 16)),
        "other": random_digits(rng.choice([4, 7, 10, 10, 16])),
        "year": str(rng.randint(1900, 2030)),
        "date": f"{rng.randint(1900, 2030)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
    }
