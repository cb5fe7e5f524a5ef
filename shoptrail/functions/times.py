"""Wall-clock times, held as whole seconds since 1970-01-01 00:00:00.

The log has no time zone. Nothing here passes through Spark's zoned timestamp type, so
neither the session's zone nor a daylight-saving gap can move a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# yyyy-MM-dd HH:mm:ss in ASCII digits, allowing a single-digit hour. Year 0 is not a valid calendar year.
_TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d?:\d\d:\d\d\z"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss string to epoch seconds; null for other formats or invalid dates."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.unix_timestamp(text.try_cast("timestamp_ntz"))
    )


def to_decimal_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to decimal epoch seconds with microsecond precision."""
    return (timestamp - F.expr(_EPOCH)).cast("decimal(20,6)")


def start_of_day(day: str) -> Column:
    """Return the start of a yyyy-MM-dd day in epoch seconds."""
    return F.unix_date(F.lit(day).cast("date")).cast("bigint") * DAY


def floor_to(epoch_seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of `interval_seconds`."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))


def seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def format_date(epoch_seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd."""
    return seconds_to_date(epoch_seconds).cast("string")


def format_timestamp(epoch_seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss, with a zero-padded hour."""
    return (F.expr(_EPOCH) + epoch_seconds * F.expr("interval '1' second")).cast(
        "string"
    )


def format_date_hour(epoch_seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd_HH."""
    return F.replace(
        F.substring(format_timestamp(epoch_seconds), 1, 13), F.lit(" "), F.lit("_")
    )
