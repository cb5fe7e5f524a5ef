"""Column expressions for integer parsing, comma-separated id lists and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits. A plain cast would also accept tabs and line breaks.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_INTEGER_ENTRY = r"(?:^|,) *([+-]?[0-9]+) *(?=,|\z)"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string as an integer; null if it is invalid or overflows `data_type`."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def numeric_entries(text: Column) -> Column:
    """Extract the integer entries of a comma-separated list, with null for those that overflow 64 bits.

    Explode this and filter the rows rather than exploding `list_ids`: filtering inside an
    array requires a lambda, which disables whole-stage code generation.
    """
    return F.regexp_extract_all(text, F.lit(_INTEGER_ENTRY), 1).try_cast(
        "array<bigint>"
    )


def list_ids(text: Column) -> Column:
    """Parse comma-separated 64-bit ids, preserving order and duplicates and skipping invalid entries."""
    return F.array_compact(numeric_entries(text))


def id_count(text: Column) -> Column:
    """Count the ids that `list_ids` returns. Joining the entries skips nulls without needing a lambda."""
    return F.regexp_count(join_with_commas(numeric_entries(text)), F.lit("[0-9]+"))


def has_bad_entry(text: Column) -> Column:
    """Return whether a comma-separated list has an invalid or empty id. False for null input."""
    return text.isNotNull() & (id_count(text) < F.size(F.split(text, ",")))


def strip_end_commas(text: Column) -> Column:
    """Strip at most one leading and one trailing comma."""
    return F.regexp_replace(text, r"^,|,\z", "")


def join_with_commas(values: Column) -> Column:
    """Join an array of strings or numbers into a comma-separated string."""
    return F.array_join(values.cast("array<string>"), ",")


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, rounded half up to two decimals, or 0 if the denominator is 0.

    Integer arithmetic keeps ties such as 57/200 exact, which a double would not.
    """
    return F.expr(
        f"if({denominator} = 0, 0D, ((200 * {numerator} + {denominator}) div (2 * {denominator})) / 100D)"
    )
