"""Queries for alert generation, handling and history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import (
    alerts,
    cleaning,
    envelopes,
    handler_logs,
    issues,
    reactions,
    rules,
)
from crosstally.operators.envelopes import RECORD_KEY
from crosstally.operators.metrics import get_dimension
from crosstally.plans import routing
from crosstally.plans.handler import AlertHandler
from crosstally.runs import Run
from crosstally.schemas import ALERT_FIELDS
from crosstally.sources.outbox import Outbox
from crosstally.sources.tables import read_table
from crosstally.support.frames import count_rows_by_key, collect_distinct_dates
from crosstally.support.scratch import new_scratch_path
from crosstally.support.sizing import spread


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert to an outbox for each run with issues and return the outbox contents."""
    events_df = read_table(spark, data_dir, "metric_events")
    messages_df = alerts.with_messages(
        alerts.build_alerts(issues.run_counts(events_df))
    )
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    outbox.publish(messages_df, [Run(day) for day in collect_distinct_dates(events_df)])
    return outbox.read()


def alerts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one alert per run and source system with issues, so its owners get their own count."""
    cleaned_df = cleaning.clean(read_table(spark, data_dir, "metric_events"))
    return alerts.alerts_by_source(rules.find_issues(cleaned_df))


def unpack_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode envelopes into one row per record, with its message id and message text."""
    return envelopes.explode_records(_read_envelopes(spark, data_dir))


def parse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into a typed alert or a rejection reason."""
    records_df = envelopes.parse_envelopes(_read_envelopes(spark, data_dir))
    return records_df.select(*RECORD_KEY, "outcome", "missing_keys", *ALERT_FIELDS)


def alert_handler(
    spark: SparkSession, data_dir: str, on_chat: Collection[str] = ("prod",)
) -> DataFrame:
    """Process all envelopes and return the success, error and stored row counts for each."""
    handler = AlertHandler(spark, new_scratch_path(spark, "handler"), on_chat)
    outcomes_df = handler.handle(_read_envelopes(spark, data_dir))
    stored_counts_df = count_rows_by_key(
        ["envelope_id"],
        audit_rows=handler.table("audit").read(),
        point_rows=handler.table("points").read(),
        notice_rows=handler.table("notices").read(),
    )
    return outcomes_df.join(stored_counts_df, "envelope_id", "left").fillna(0)


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one delivery per alert and matching subscriber, with its channel."""
    subscribers_df = read_table(spark, data_dir, "alert_subscribers")
    path = new_scratch_path(spark, "deliveries")
    routing.store_deliveries(_read_envelopes(spark, data_dir), subscribers_df, path)
    return routing.get_delivery_table(spark, path).read().drop("received_at")


def alert_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every accepted alert to the audit table, and return the table."""
    audit_table = _create_scratch_handler(spark).table("audit")
    audit_table.append(
        reactions.build_audit_records(_read_accepted_alerts(spark, data_dir))
    )
    return audit_table.read()


def alert_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an issue-count point per accepted alert; return them with a column per dimension."""
    points_table = _create_scratch_handler(spark).table("points")
    points_table.append(reactions.metric_points(_read_accepted_alerts(spark, data_dir)))
    return points_table.read().select(
        *RECORD_KEY,
        "metric_namespace",
        "metric_name",
        "point_value",
        "unit",
        *(
            get_dimension(name).alias(f"dim_{column}")
            for name, column in reactions.DIMENSIONS.items()
        ),
        "point_ts",
    )


def format_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each accepted alert as a notice with a title, a summary and five field values."""
    notices_df = reactions.notices(_read_accepted_alerts(spark, data_dir))
    return notices_df.select(*RECORD_KEY, "title", "summary", "field_values")


def chat_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON chat message payload for each accepted alert."""
    return reactions.with_chat_payloads(
        reactions.notices(_read_accepted_alerts(spark, data_dir))
    ).select(*RECORD_KEY, "marker", "color", "field_values", "epoch_seconds", "payload")


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's alert count and latest issue count from the handler logs."""
    return handler_logs.alert_history(
        spread(read_table(spark, data_dir, "handler_logs"))
    )


def handler_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errored or unfinished handler invocations per day, as these may have lost alerts."""
    return handler_logs.error_report(read_table(spark, data_dir, "handler_logs"))


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "alert_envelopes"))


def _read_accepted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.accepted(
        envelopes.parse_envelopes(_read_envelopes(spark, data_dir))
    )


def _create_scratch_handler(spark: SparkSession) -> AlertHandler:
    return AlertHandler(spark, new_scratch_path(spark, "handler"))
