"""Streaming queries. Each replays a full table in batches, restarting the job after every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date, unix_seconds

from crosstally.schemas import REPORT_FIELDS
from crosstally.sources.tables import read_table
from crosstally.streaming.alarms import AlarmWindowStream, AlarmNotificationStream
from crosstally.streaming.alerts import AlertDeduplicationStream, AlertHandlerStream
from crosstally.streaming.replay import replay, replay_lines
from crosstally.streaming.reports import (
    DivergenceStream,
    HealthStream,
    IssueCountStream,
    ReconciliationStream,
)
from crosstally.streaming.silver import SilverStream
from crosstally.support.scratch import new_scratch_path
from crosstally.support.sizing import spread


def stream_alert_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle envelopes as they arrive, storing each alert's outputs exactly once."""
    job = AlertHandlerStream(spark, new_scratch_path(spark, "handler"))
    envelopes = spread(read_table(spark, data_dir, "alert_envelopes"))
    replay(job, envelopes, unix_seconds("received_at"))
    return job.read()


def stream_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages to avoid repeat notifications and inflated alarm metrics."""
    job = AlertDeduplicationStream(spark, new_scratch_path(spark, "first-deliveries"))
    envelopes = spread(read_table(spark, data_dir, "alert_envelopes"))
    replay(job, envelopes, unix_seconds("received_at"))
    return job.read()


def stream_alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update issue sums and breach flags per five-minute window as metric points arrive."""
    job = AlarmWindowStream(spark, new_scratch_path(spark, "alarm-windows"))
    replay(
        job, read_table(spark, data_dir, "metric_points"), unix_seconds("arrived_at")
    )
    return job.read()


def stream_alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize windows ten minutes after they end and notify once per transition into alarm."""
    job = AlarmNotificationStream(spark, new_scratch_path(spark, "live-alarm"))
    replay(
        job, read_table(spark, data_dir, "metric_points"), unix_seconds("arrived_at")
    )
    return job.read()


def stream_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines as they arrive, upserting the latest version of each record into silver."""
    job = SilverStream(spark, new_scratch_path(spark, "ingest"))
    replay_lines(job, read_table(spark, data_dir, "raw_lines"))
    return job.read().select("execution_date", *REPORT_FIELDS, "event_date")


def stream_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations as raw reports arrive, as an early warning before the nightly run."""
    job = IssueCountStream(spark, new_scratch_path(spark, "issue-counts"))
    replay(
        job, read_table(spark, data_dir, "metric_events"), unix_date("execution_date")
    )
    return job.read()


def stream_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile CRM against ERP as their reports arrive, tracking unresolved mismatches."""
    job = ReconciliationStream(spark, new_scratch_path(spark, "reconciliation"))
    replay(
        job, read_table(spark, data_dir, "metric_events"), unix_date("execution_date")
    )
    return job.read()


def stream_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each source system's daily health metrics and status as silver rows arrive."""
    job = HealthStream(spark, new_scratch_path(spark, "health"))
    replay(
        job, read_table(spark, data_dir, "silver_metrics"), unix_seconds("processed_at")
    )
    return job.read()


def stream_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cross-system divergence report, removing pairs that no longer diverge."""
    job = DivergenceStream(spark, new_scratch_path(spark, "divergence"))
    replay(
        job, read_table(spark, data_dir, "silver_metrics"), unix_seconds("processed_at")
    )
    return job.read()
