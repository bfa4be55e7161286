"""Build the handler's outputs for accepted alerts: audit records, metrics and notifications."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_string,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from crosstally.operators.envelopes import RECORD_KEY
from crosstally.schemas import ALERT_FIELDS, CRITICAL

ISSUES_METRIC = "IssuesCount"
NAMESPACE_PREFIX = "quality/"

# Maps each metric dimension to its source column.
DIMENSIONS = {
    "SourceSystem": "source_system",
    "Severity": "severity",
    "Environment": "environment",
}

# Maps each notification field label to its source column, in display order.
NOTICE_FIELDS = {
    "System": "source_system",
    "Run date": "execution_date",
    "Issues": "issues_count",
    "Severity": "severity",
    "Environment": "environment",
}

# Notification marker and colour: red for critical alerts, otherwise yellow and orange.
RED_MARKER, RED = "\N{LARGE RED CIRCLE}", "#FF0000"
YELLOW_MARKER, ORANGE = "\N{LARGE YELLOW CIRCLE}", "#FFA500"


def build_audit_records(alerts: DataFrame) -> DataFrame:
    """Return the original alert fields with the environment and handling timestamp."""
    handled_at = col("received_at").alias("handled_at")
    return alerts.select(*RECORD_KEY, *ALERT_FIELDS, "environment", handled_at)


def metric_points(alerts: DataFrame) -> DataFrame:
    """Build one issue-count metric point per alert, in the schema that the alarms expect."""
    dimensions = (
        struct(lit(name).alias("dim_name"), col(column).alias("dim_value"))
        for name, column in DIMENSIONS.items()
    )
    return alerts.select(
        *RECORD_KEY,
        concat(lit(NAMESPACE_PREFIX), "environment").alias("metric_namespace"),
        lit(ISSUES_METRIC).alias("metric_name"),
        col("issues_count").cast("double").alias("point_value"),
        lit("Count").alias("unit"),
        array(*dimensions).alias("dimensions"),
        col("received_at").alias("point_ts"),
        col("received_at").alias("arrived_at"),
    )


def notices(alerts: DataFrame, label: str = "Data quality") -> DataFrame:
    """Build a channel-agnostic notification per alert. Null values are rendered as ``None``."""
    is_critical = col("severity") == CRITICAL
    marker = when(is_critical, RED_MARKER).otherwise(YELLOW_MARKER)
    rendered = {
        name: expr(f"coalesce(string({name}), 'None')")
        for name in NOTICE_FIELDS.values()
    }
    summary = format_string(
        "%s issues found for %s in the run of %s",
        rendered["issues_count"],
        rendered["source_system"],
        rendered["execution_date"],
    )
    return alerts.select(
        *RECORD_KEY,
        "environment",
        "received_at",
        marker.alias("marker"),
        when(is_critical, RED).otherwise(ORANGE).alias("color"),
        concat(marker, lit(f" {label}: "), rendered["severity"]).alias("title"),
        summary.alias("summary"),
        array(*rendered.values()).alias("field_values"),
        unix_seconds("received_at").alias("epoch_seconds"),
    )


def with_chat_payloads(
    notifications: DataFrame, footer: str = "crosstally"
) -> DataFrame:
    """Add a ``payload`` column containing the JSON request body for a chat webhook."""
    values = col("field_values")
    fields = (
        struct(
            lit(title).alias("title"),
            values[i].alias("value"),
            lit(True).alias("short"),
        )
        for i, title in enumerate(NOTICE_FIELDS)
    )
    attachment = struct(
        "color",
        "title",
        col("summary").alias("text"),
        array(*fields).alias("fields"),
        lit(footer).alias("footer"),
        col("epoch_seconds").alias("ts"),
    )
    body = struct(array(attachment).alias("attachments"))
    return notifications.withColumn("payload", to_json(body))


def with_channels(
    notifications: DataFrame, chat_environments: Collection[str]
) -> DataFrame:
    """Add a ``channel`` column: ``chat`` for environments with a webhook, otherwise ``log``."""
    channel = when(col("environment").isin(list(chat_environments)), "chat").otherwise(
        "log"
    )
    return notifications.withColumn("channel", channel)
