"""Fixed-length periods (tumbling windows), indexed from the Unix epoch."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, timestamp_seconds, unix_seconds


def period_index(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the index of the period containing ``timestamp`` (start inclusive, end exclusive)."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(index: Column, period_seconds: Column | int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(index * period_seconds)
