"""Health metrics for each source system's silver data.

Data is first aggregated to one row per system and day, so window partitions are bounded by the
number of systems or calendar days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    get,
    grouping_id,
    lead,
    lit,
    row_number,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from crosstally.functions.fields import empty_as_null, is_non_empty
from crosstally.functions.numbers import (
    OUTLIER_LIMIT,
    finite_or_null,
    percent,
    round_reported,
)
from crosstally.operators.ordered import streak_id
from crosstally.schemas import CRITICAL, OK, WARNING

SOURCE_DAY = ("source_system", "event_date")

# A day is critical when at least this percentage of its rows have negative values.
CRITICAL_PERCENT = 5.0

HEALTH_COLUMNS = (
    *SOURCE_DAY,
    "record_count",
    "avg_value",
    "min_value",
    "max_value",
    "negative_count",
    "outlier_count",
    "issues_pct",
    "health_status",
)


def filter_dated_rows(silver: DataFrame, day: date | None = None) -> DataFrame:
    """Filter to ``day`` (by default any non-null date) and normalize empty sources to null."""
    event_date = col("event_date")
    filtered = silver.filter(
        event_date.isNotNull() if day is None else event_date == day
    )
    return filtered.withColumn("source_system", empty_as_null("source_system"))


def daily_totals(
    silver: DataFrame, day: date | None = None, *, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts, sums, min and max per system and day as the basis for health metrics."""
    value = col("metric_value")
    finite_value = finite_or_null(value)
    return (
        filter_dated_rows(silver, day)
        .groupBy(*SOURCE_DAY, *also_by)
        .agg(
            F.count("*").alias("record_count"),
            F.count(value).alias("value_count"),
            F.sum(value).alias("value_sum"),
            F.count(finite_value).alias("finite_count"),
            F.sum(finite_value).alias("finite_sum"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            count_if(value < 0).alias("negative_count"),
            count_if(value > OUTLIER_LIMIT).alias("outlier_count"),
        )
    )


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Return the mean rounded for reporting, or null if there are no values."""
    return round_reported(try_divide(total, count))


def health_status(
    negative_count: Column,
    record_count: Column,
    critical_percent: float = CRITICAL_PERCENT,
) -> Column:
    """Derive the status from the unrounded negative percentage (``OK`` at 0), ignoring outliers."""
    negative_pct = percent(negative_count, record_count)
    return (
        when(negative_pct == 0, OK)
        .when(negative_pct < critical_percent, WARNING)
        .when(negative_pct >= critical_percent, CRITICAL)
    )


def daily_health(
    silver: DataFrame,
    day: date | None = None,
    *,
    critical_percent: float = CRITICAL_PERCENT
) -> DataFrame:
    """Compute volume, value statistics, anomaly counts and a status per system and day."""
    return (
        _with_health_status(daily_totals(silver, day), critical_percent)
        .withColumn("avg_value", rounded_mean("value_sum", "value_count"))
        .select(*HEALTH_COLUMNS)
    )


def rank_health(health: DataFrame, *, worst_first: bool = False) -> DataFrame:
    """Add ``report_rank``, ranking each date's rows by status, then by record count descending.

    Statuses sort in reverse alphabetical order (WARNING, OK, CRITICAL) unless ``worst_first``.
    """
    status = col("health_status")
    sort_key = (
        array_position(lit([OK, WARNING, CRITICAL]), status) if worst_first else status
    )
    window = Window.partitionBy("event_date").orderBy(
        sort_key.desc(), desc("record_count"), asc_nulls_last("source_system")
    )
    return health.withColumn("report_rank", row_number().over(window))


def monthly_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate health metrics by system and month, with subtotals for each and a grand total."""
    sum_cols = (
        "record_count",
        "finite_count",
        "finite_sum",
        "negative_count",
        "outlier_count",
    )
    levels = lit(["source_month", "source", "month", "total"])
    totals = (
        daily_totals(silver)
        .withColumn("month_start", trunc("event_date", "month"))
        .cube("source_system", "month_start")
        .agg(
            grouping_id().cast("int").alias("level"),
            *(F.sum(c).alias(c) for c in sum_cols),
        )
    )
    return _with_health_status(totals).select(
        get(levels, "level").alias("report_level"),
        "source_system",
        "month_start",
        "record_count",
        rounded_mean("finite_sum", "finite_count").alias("finite_avg"),
        "negative_count",
        "outlier_count",
        "issues_pct",
        "health_status",
    )


def find_incidents(health: DataFrame) -> DataFrame:
    """Group each system's consecutive unhealthy days into incidents with a recovery date."""
    day = col("event_date")
    status = col("health_status")
    worst_status = when(bool_or(status == CRITICAL), CRITICAL).otherwise(WARNING)
    date_desc_window = Window.partitionBy("source_system").orderBy(day.desc())
    return (
        health.withColumn(
            "next_ok", F.min(when(status == OK, day)).over(date_desc_window)
        )
        .filter(status != OK)
        .withColumn("incident", streak_id(["source_system"], unix_date(day)))
        .groupBy("source_system", "incident")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count("*").alias("incident_days"),
            worst_status.alias("worst_status"),
            F.sum("record_count").alias("record_count"),
            F.sum("negative_count").alias("negative_count"),
            F.min("next_ok").alias("recovered_on"),
        )
        .drop("incident")
    )


def compare_to_baseline(silver: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each system's daily volume and mean with its trailing calendar-day baseline."""
    window = (
        Window.partitionBy("source_system")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    record_count, finite_sum, finite_count = (
        F.sum(name).over(window)
        for name in ("record_count", "finite_sum", "finite_count")
    )
    return (
        daily_totals(silver)
        .select(
            *SOURCE_DAY,
            "record_count",
            rounded_mean("finite_sum", "finite_count").alias("finite_avg"),
            (zeroifnull(record_count) / baseline_days).alias("baseline_count"),
            rounded_mean(finite_sum, finite_count).alias("baseline_avg"),
        )
        .withColumn("count_ratio", try_divide("record_count", "baseline_count"))
    )


def find_data_gaps(silver: DataFrame) -> DataFrame:
    """Find date ranges in which a known system has no data, up to the last complete day."""
    day = col("event_date")
    cutoff = col("cut_off")
    last_complete_day = silver.select(
        date_sub(to_date(F.max("processed_at")), 1)
    ).scalar()
    next_event_date = lead(day).over(Window.partitionBy("source_system").orderBy(day))
    return (
        silver.filter(is_non_empty("source_system"))
        .select(*SOURCE_DAY)
        .distinct()
        .withColumn("cut_off", last_complete_day)
        .filter(day <= cutoff)
        .withColumn("gap_end", coalesce(date_sub(next_event_date, 1), cutoff))
        .filter(col("gap_end") > day)
        .select(
            "source_system",
            date_add(day, 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", day).alias("silent_days"),
            (col("gap_end") == cutoff).alias("still_silent"),
        )
    )


def _with_health_status(
    totals: DataFrame, critical_percent: float = CRITICAL_PERCENT
) -> DataFrame:
    negative_count = col("negative_count")
    record_count = col("record_count")
    return totals.withColumns(
        {
            "issues_pct": round_reported(percent(negative_count, record_count)),
            "health_status": health_status(
                negative_count, record_count, critical_percent
            ),
        }
    )
