"""Date parsing and day counts. All timestamps are ``timestamp_ntz``, so the session time zone has no effect."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d or yyyy/M/d, optionally followed by a space and HH:mm:ss. Year 0 is rejected.
DATE_TEXT = r"\A(?!0000)\d{4}([-/])\d\d?\1\d\d?(?: \d\d:\d\d:\d\d)?\z"


def midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def is_blank(text: Column) -> Column:
    """Check whether the string is null or empty, which is how the extracts represent a missing date."""
    return text.isNull() | (text == "")


def parse_date_text(text: Column, strict: bool = False) -> Column:
    """Parse a date string as a timestamp.

    Malformed strings, padded strings and invalid dates return null, or fail the job if ``strict``.
    """
    parsed = F.when(
        text.rlike(DATE_TEXT),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )
    if not strict:
        return parsed
    parse_error = F.raise_error(F.format_string("unreadable date text: '%s'", text))
    return F.when(~is_blank(text), F.coalesce(parsed, parse_error))


def is_unparseable_date(text: Column) -> Column:
    """Check whether the string is non-blank but cannot be parsed as a valid date."""
    return ~is_blank(text) & parse_date_text(text).isNull()


def null_outside(timestamp: Column, earliest: Column, latest: Column) -> Column:
    """Return the timestamp if it is within the inclusive bounds, otherwise null."""
    return F.when(timestamp.between(earliest, latest), timestamp)


def whole_days_before(timestamp: Column, day: Column) -> Column:
    """Count days from ``timestamp`` to the start of ``day``, rounded down: six hours before is 0, six after is -1."""
    # Subtract a microsecond so that midnight falls on the same calendar day as the preceding 24 hours.
    adjusted_date = (timestamp - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    return (F.datediff(day.cast("date"), adjusted_date) - 1).cast("bigint")
