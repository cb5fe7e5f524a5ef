"""Column expressions for pipe-delimited `name=value|name=value` records. The format has no escaping."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_field(record: Column, name: str) -> Column:
    """Return a field's first value that is non-empty and contains no '=', after stripping any trailing '='."""
    pattern = rf"\|{re.escape(name)}=([^=|]++)=*+(?:\||\z)"
    return F.nullif(
        F.regexp_extract(F.concat(F.lit("|"), record), pattern, 1), F.lit("")
    )


def has_field(record: Column, name: str) -> Column:
    """Return whether the record contains the field, regardless of its value."""
    return record.isNotNull() & (F.size(_split_around_field(record, name)) == 2)


def set_field(record: Column, name: str, value: str) -> Column:
    """Overwrite the field's first occurrence and strip trailing pipes from the record."""
    return F.substr(
        F.array_join(_split_around_field(record, name), f"|{name}={value}"), F.lit(2)
    )


def build_record(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as a record, writing nulls as the string "null"."""
    pairs = [
        F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("null")))
        for name, value in fields.items()
    ]
    return F.concat_ws("|", *pairs)


def _split_around_field(record: Column, name: str) -> Column:
    """Return the text before and after the field's first occurrence, with every field prefixed by a pipe."""
    normalized = F.concat(F.lit("|"), F.regexp_replace(record, r"(?<!\|)\|++\z", ""))
    return F.split(normalized, rf"\|{re.escape(name)}(?:=[^|]*+)?(?=\||\z)", 2)
