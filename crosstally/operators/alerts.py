"""Build, format and route outgoing alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, min_by, struct, to_json, when

from crosstally.functions.fields import empty_as_null, is_non_empty
from crosstally.schemas import ALERT_FIELDS, ALL_SOURCES, CRITICAL, WARNING
from crosstally.support.sizing import broadcast_if_small

ALERT_EVENT = "INCONSISTENCY_DETECTED"

# An alert is critical above this issue count, regardless of rule severity.
CRITICAL_ISSUE_THRESHOLD = 100


def alert_severity(
    issue_count: Column, critical_above: int = CRITICAL_ISSUE_THRESHOLD
) -> Column:
    """Return the alert severity for an issue count, or null if there are no issues."""
    return when(issue_count > critical_above, CRITICAL).when(issue_count > 0, WARNING)


def build_alerts(
    run_counts: DataFrame, source: str | Column = ALL_SOURCES
) -> DataFrame:
    """Build one alert per ``execution_date`` with a positive ``issues_count``.

    ``source`` is the run's source filter, not the system that caused the issues.
    """
    return run_counts.filter("issues_count > 0").select(
        lit(ALERT_EVENT).alias("event"),
        col("execution_date").cast("string"),
        lit(source).alias("source_system"),
        col("issues_count").cast("bigint"),
        alert_severity(col("issues_count")).alias("severity"),
    )


def with_messages(alerts: DataFrame) -> DataFrame:
    """Add a ``subject`` line and a JSON ``message`` with all five alert fields, including nulls."""
    subject = format_string(
        "%d issues in the run of %s", "issues_count", "execution_date"
    )
    message = to_json(struct(*ALERT_FIELDS), {"ignoreNullFields": "false"})
    return alerts.withColumns({"subject": subject, "message": message})


def alerts_by_source(issues: DataFrame) -> DataFrame:
    """Build one alert per run and source system with issues, including its most violated rule."""
    count = col("count")
    return (
        issues.withColumn("source_system", empty_as_null("source_system"))
        .groupBy("execution_date", "source_system", "rule_id")
        .count()
        .groupBy("execution_date", "source_system")
        .agg(
            F.sum(count).alias("issues_count"),
            alert_severity(F.sum(count)).alias("severity"),
            min_by("rule_id", struct(-count, "rule_id")).alias("top_rule_id"),
        )
    )


def route(
    alerts: DataFrame, subscribers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one delivery per received alert and subscriber matching its environment and severity.

    ``keep`` lists additional alert columns to pass through.
    """
    columns = (
        "envelope_id",
        "record_pos",
        "subscriber_id",
        "severity",
        "endpoint",
        "channel",
    )
    severity_filter = col("severity_filter")
    protocol = col("protocol")
    handler_channel = when(is_non_empty("webhook_url"), "chat").otherwise("log")
    return (
        alerts.join(broadcast_if_small(subscribers), "environment")
        .filter(severity_filter.isNull() | (severity_filter == col("severity")))
        .withColumn(
            "channel", when(protocol == "handler", handler_channel).otherwise(protocol)
        )
        .select(*columns, *keep)
    )
