"""Estimate clock skew between source systems.

Deduplication keeps the latest report per event, so a system whose clock runs fast, or that writes
local timestamps without a time zone, overrides the reports from all other systems.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    median,
    percentile_approx,
    unix_micros,
)

_QUARTILES = {"offset_q1": 0.25, "offset_median": 0.5, "offset_q3": 0.75}


def clock_offsets(latest_reports: DataFrame, min_reports: int = 3) -> DataFrame:
    """Compute each system's offset in seconds from the median timestamp of each event.

    Positive offsets are later than the median. Only events with at least ``min_reports``
    timestamped reports are used, since two reports cannot show which clock is wrong. Quartiles are
    approximate. ``newest_share`` is the fraction of the system's events for which no other system
    has a later report.
    """
    micros = col("micros")
    event_window = Window.partitionBy("event_id")
    event_metrics = {
        "reports": count("*").over(event_window),
        "offset": (micros - median(micros).over(event_window)) / 1e6,
        "is_newest": micros == F.max(micros).over(event_window),
    }
    quartiles = percentile_approx("offset", list(_QUARTILES.values()))
    return (
        latest_reports.select(
            "event_id", "source_system", unix_micros("event_ts").alias("micros")
        )
        .filter(micros.isNotNull())
        .withColumns(event_metrics)
        .filter(col("reports") >= min_reports)
        .groupBy("source_system")
        .agg(
            count("*").alias("events"),
            *(quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)),
            avg(col("is_newest").cast("int")).alias("newest_share"),
        )
    )
