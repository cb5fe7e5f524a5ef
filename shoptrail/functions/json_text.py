"""Strict JSON parsing that returns null instead of partial results."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(
    text: Column, fields: Iterable[str], *, single_quotes: bool = False
) -> Column:
    """Parse JSON into a struct of the given string fields; null unless it is exactly one well-formed object."""
    return _parse_json_strict(text, fields, in_array=False, single_quotes=single_quotes)


def parse_objects(text: Column, fields: Iterable[str]) -> Column:
    """Parse JSON into an array of string-field structs; null unless it is exactly one well-formed array of objects."""
    return _parse_json_strict(text, fields, in_array=True, single_quotes=False)


def _parse_json_strict(
    text: Column, fields: Iterable[str], in_array: bool, single_quotes: bool
) -> Column:
    """Parse the input inside a JSON envelope, between two sentinels that contain its digest.

    On its own, `from_json` stops after the first value, returns partial results on error and accepts
    a single object as an array. The input cannot contain its own digest, so closing the envelope
    early fails the trailing sentinel check, and reopening it fails the leading one.
    """
    digest = F.sha2(text, 256)
    sentinel = F.format_string(
        '[{"_seal":"%s"}]' if in_array else '{"_seal":"%s"}', digest
    )
    envelope = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    struct_type = (
        f"struct<{', '.join(f'{name}: string' for name in [*fields, '_seal'])}>"
    )
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "corrupt",
    }
    schema = f"values array<{f'array<{struct_type}>' if in_array else struct_type}>, corrupt string"

    def validate_and_unwrap(parsed: Column) -> Column:
        first, payload, last = (F.get(parsed["values"], i) for i in range(3))
        is_well_formed = parsed["corrupt"].isNull() & (F.size(parsed["values"]) == 3)
        if in_array:
            first = F.get(first, 0)
            last = F.get(last, 0)
            is_well_formed = is_well_formed & F.forall(payload, F.isnotnull)
        return F.when(
            is_well_formed
            & (first["_seal"] == digest)
            & (last["_seal"] == first["_seal"]),
            payload,
        )

    # Bind the result to a lambda variable so the envelope is parsed once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(envelope, schema, options)), validate_and_unwrap
    )[0]
