"""Processing timestamp for a run's output."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, lit


def timestamp_or_now(now: datetime | None) -> Column:
    """Return ``now`` as a literal (UTC if naive), or the query start time if it is ``None``."""
    if now is None:
        return current_timestamp()
    return lit(now if now.tzinfo else now.replace(tzinfo=timezone.utc))
