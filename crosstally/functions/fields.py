"""Parse and normalize the string fields of raw records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_format,
    floor,
    lit,
    lower,
    nullif,
    regexp_replace,
    timestamp_seconds,
    trim,
    when,
)

# Accepted formats. A plain cast is too lenient: it reads "1d" as 1 and "10:00" as today at 10:00.
AMOUNT_PATTERN = r"^\s*+(?:[0-9.eE+-]++|[+-]?Infinity|NaN)\s*+$"
TIMESTAMP_PATTERN = (
    r"^\s*\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\s*$"
)
_ZONE_AFTER_MINUTES = r"(?<=[T ]\d\d:\d\d)(?=[Z+-])"

# Epoch seconds at the start of year 1 and the end of year 9999.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def to_amount(text: Column) -> Column:
    """Parse decimal or scientific notation, ``NaN`` or signed ``Infinity`` as a double.

    Return null for any other input.
    """
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def to_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, or return null. Time defaults to midnight and zone to UTC."""
    # Spark only parses a time zone after seconds, so retry "10:00Z" as "10:00:00Z".
    with_seconds = regexp_replace(text, _ZONE_AFTER_MINUTES, ":00")
    timestamp = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(TIMESTAMP_PATTERN), timestamp)


def epoch_to_iso(epoch_seconds: Column) -> Column:
    """Format epoch seconds as ISO-8601, truncated to microseconds; null outside years 1 to 9999."""
    # Decimals are exact, but a direct cast would round long fractions and expand huge exponents.
    magnitude = F.abs(epoch_seconds.try_cast("double"))
    decimal_seconds = regexp_replace(epoch_seconds, r"(\.\d{6})\d+$", "$1").try_cast(
        "decimal(38, 25)"
    )
    seconds = when(magnitude < 1e-7, 0).when(magnitude < 1e12, decimal_seconds)
    truncated = when(seconds < 0, ceil(seconds, 6)).otherwise(floor(seconds, 6))
    timestamp = when(
        (truncated >= _FIRST_SECOND) & (truncated < _END_SECOND),
        timestamp_seconds(truncated),
    )
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def normal_source(source: Column | str = "source_system") -> Column:
    """Lowercase a source system name and trim spaces. Tabs and other whitespace are preserved."""
    return lower(trim(source))


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, matching how Spark reads back empty partition values."""
    return nullif(text, lit(""))


def is_non_empty(column_name: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    text = col(column_name)
    return text.isNotNull() & (text != "")
