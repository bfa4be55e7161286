"""Ingestion queries that run the daily job and its stages on a file feed built from raw_lines."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, zeroifnull

from crosstally.operators import (
    alerts,
    cleaning,
    envelopes,
    health,
    issues,
    lines,
    rules,
)
from crosstally.operators.alarms import VOLUME_ALARM
from crosstally.operators.envelopes import RECORD_KEY
from crosstally.plans import backfill, drills
from crosstally.plans.alarm import evaluate_alarm
from crosstally.plans.daily import DailyJob, run_daily
from crosstally.plans.handler import AlertHandler, join_alert_outputs
from crosstally.plans.recovery import replay_quarantine
from crosstally.plans.requests import run_requests
from crosstally.runs import Run
from crosstally.schemas import ALL_SOURCES, REPORT_FIELDS
from crosstally.sources.catalog import scratch_table
from crosstally.sources.exports import export_report
from crosstally.sources.outbox import Outbox
from crosstally.sources.raw import RawFeed
from crosstally.sources.silver import RunPartitionedStore
from crosstally.sources.tables import read_table
from crosstally.support.frames import (
    count_rows_by_key,
    collect_distinct_dates,
    join_null_safe,
    create_literal_df,
)
from crosstally.support.scratch import materialize, new_scratch_path
from crosstally.support.sizing import broadcast_if_small, spread


def scan_raw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily JSON Lines directories into typed rows, tolerating missing or extra keys."""
    feed = _land_raw_feed(spark, data_dir)
    return cleaning.cast_types(_read_reports(feed))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each day's malformed lines, clean the rest, and return the quarantined lines."""
    feed = _land_raw_feed(spark, data_dir)
    with _create_scratch_job(feed).ingest([Run(day) for day in feed.days()]) as (
        cleaned_df,
        _,
    ):
        cleaned_df.write.parquet(new_scratch_path(spark, "cleaned"))
    return feed.read_quarantine()


def quarantine_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each event in a malformed line also arrived in a valid line or was lost."""
    raw_lines_df = spread(read_table(spark, data_dir, "raw_lines"))
    return lines.find_quarantine_losses(lines.parse_lines(raw_lines_df))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing each day's fields and JSON types and flagging new ones."""
    return lines.detect_schema_drift(spread(read_table(spark, data_dir, "raw_lines")))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the latest day and return its silver rows joined to its alert."""
    return rules.evaluate_rules(_run_latest_day(spark, data_dir, ALL_SOURCES)).select(
        *REPORT_FIELDS,
        "event_date",
        "pipeline_version",
        rules.count_violations().alias("broken_rules"),
        "alert_issues",
        "alert_severity",
    )


def daily_run_one_source(
    spark: SparkSession, data_dir: str, source: str = "crm"
) -> DataFrame:
    """Run the daily job for the latest day and one source system, matched by exact name."""
    return _run_latest_day(spark, data_dir, source).select(
        *REPORT_FIELDS, "event_date", "alert_source", "alert_issues", "alert_severity"
    )


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days and return each day's reject, row and issue counts and alert severity."""
    job = _create_scratch_job(_land_raw_feed(spark, data_dir))
    run_reports = backfill.run_backfill(job, job.feed.days())
    reported_counts_df = create_literal_df(
        spark,
        "execution_date date, rows_read bigint, issues_count bigint",
        [(run.execution_date, run.rows_read, run.issues_count) for run in run_reports],
    )
    stored_counts_df = count_rows_by_key(
        ["execution_date"],
        rejected_lines=job.feed.read_quarantine(),
        silver_rows=job.silver.read(),
    )
    return (
        reported_counts_df.join(stored_counts_df, "execution_date", "left")
        .join(_read_stored_alerts(job.outbox), "execution_date", "left")
        .select(
            "execution_date",
            zeroifnull("rejected_lines").alias("rejected_lines"),
            "rows_read",
            zeroifnull("silver_rows").alias("silver_rows"),
            "issues_count",
            "alert_severity",
        )
    )


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a backfill before its last alert, restart it, and return the final output counts."""
    job = _create_scratch_job(_land_raw_feed(spark, data_dir))
    drills.backfill_with_restart(
        job, job.feed.days(), new_scratch_path(spark, "progress")
    )

    run_counts_df = count_rows_by_key(
        ["execution_date"],
        alerts_stored=_read_stored_alerts(job.outbox),
        rejected_lines=job.feed.read_quarantine(),
    )
    return (
        job.silver.read()
        .groupBy(*job.silver.partition_by)
        .agg(count("*").alias("row_count"))
        .join(run_counts_df, "execution_date", "left")
        .fillna(0, ["alerts_stored", "rejected_lines"])
    )


def raw_to_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files into silver, register the table, and export the health report."""
    with scratch_table(_run_scratch_backfill(spark, data_dir).silver) as table:
        table.sync_partitions()
        report_df = health.rank_health(health.daily_health(table.read()))
        return export_report(report_df, new_scratch_path(spark, "results"))


def raw_to_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw files, publish and handle the alerts, and evaluate the volume alarm.

    Each alert reaches the production handler at the job's scheduled time, 02:00 UTC the next day.
    """
    feed = _land_raw_feed(spark, data_dir)
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    alerts_df = alerts.build_alerts(issues.run_counts(_read_reports(feed)))
    schedule = {
        day: datetime.combine(day + timedelta(days=1), time(2), UTC)
        for day in feed.days()
    }
    outbox.publish(
        alerts.with_messages(alerts_df),
        [Run(day, started_at=schedule[day]) for day in schedule],
    )

    handler = AlertHandler(spark, new_scratch_path(spark, "handler"))
    handler.handle(envelopes.wrap_messages(outbox.read_all(), "prod"))

    audit_df, points_df, notices_df = (
        handler.table(name).read() for name in ("audit", "points", "notices")
    )
    alarm_states_df = evaluate_alarm(
        points_df, new_scratch_path(spark, "notifications")
    )
    point_states_df = (
        points_df.withColumn(
            "period_start", VOLUME_ALARM.start_of(VOLUME_ALARM.period())
        )
        .join(alarm_states_df, ["metric_namespace", "period_start"])
        .select(*RECORD_KEY, "alarm_state")
    )
    return (
        join_alert_outputs(audit_df, points_df, notices_df)
        .join(point_states_df, list(RECORD_KEY))
        .select(
            col("execution_date").cast("date"),
            "issues_count",
            "severity",
            "handled_at",
            "point_value",
            "color",
            "alarm_state",
        )
    )


def run_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run request's status, counts and alert severity; it fails if its day is missing."""
    requests_df = read_table(spark, data_dir, "run_requests")
    return issues.request_outcomes(
        requests_df, read_table(spark, data_dir, "metric_events")
    )


def rerun_alert_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all run requests end to end and return one audited alert per run with issues.

    The last request that raised an alert is retried to exercise idempotency: it must add no rows.
    """
    job = _create_scratch_job(_land_raw_feed(spark, data_dir))
    handler = AlertHandler(spark, new_scratch_path(spark, "handler"))

    def process_requests(requests_df: DataFrame) -> list[int]:
        run_reports, _ = run_requests(job, requests_df)
        handler.handle(envelopes.wrap_messages(job.outbox.read_all(), "prod"))
        return [report.run_id for report in run_reports if report.issues_count]

    requests_df = read_table(spark, data_dir, "run_requests")
    if alerted_run_ids := process_requests(requests_df):
        process_requests(requests_df.filter(col("request_id") == alerted_run_ids[-1]))

    sent_alerts_df = job.outbox.read_all().select(
        envelopes.run_envelope_id("prod"), "run_id"
    )
    audit_df = join_alert_outputs(
        *(handler.table(name).read() for name in ("audit", "points", "notices"))
    )
    return audit_df.join(sent_alerts_df, "envelope_id").select(
        col("run_id").alias("request_id"),
        "execution_date",
        "source_system",
        "issues_count",
        "severity",
        "handled_at",
        "point_value",
    )


def silver_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days and return the silver rows' extra raw fields with their JSON types."""
    return lines.explode_extra_fields(
        _run_scratch_backfill(spark, data_dir).silver.read()
    )


def epoch_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days, parsing numeric timestamps as epoch seconds, and validate silver rows."""
    silver_df = _run_scratch_backfill(spark, data_dir, epoch_times=True).silver.read()
    return rules.evaluate_rules(silver_df).select(
        "execution_date",
        *REPORT_FIELDS,
        "event_date",
        rules.count_violations().alias("broken_rules"),
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days, replay reports from quarantined JSON arrays, and summarize the changes."""
    job = _run_scratch_backfill(spark, data_dir)
    join_keys = ["execution_date", "event_id"]
    days = job.feed.days()
    payload = struct("source_system", "metric_value", "event_ts")
    before_df = materialize(
        job.silver.read().select(*join_keys, payload.alias("earlier")), "before"
    )
    rejected_df = materialize(
        job.feed.read_quarantine().select("execution_date"), "rejected"
    )
    replay_quarantine(job, days)

    after_df = materialize(
        job.silver.read().select(*join_keys, *REPORT_FIELDS[1:], "event_date"), "after"
    )
    counts_df = count_rows_by_key(
        ["execution_date"],
        delivered=create_literal_df(spark, "execution_date date", [*zip(days)]),
        recovered_lines=rejected_df,
        remaining_lines=job.feed.read_quarantine(),
        rows_before=before_df,
        rows_after=after_df,
        changed_rows=join_null_safe(after_df, before_df, join_keys).filter(
            payload != col("earlier")
        ),
        issues_after=rules.find_issues(after_df),
    )
    recovered_count = col("recovered_lines") - col("remaining_lines")
    return counts_df.withColumn("recovered_lines", recovered_count).drop("delivered")


def _land_raw_feed(
    spark: SparkSession, data_dir: str, *, latest_day_only: bool = False
) -> RawFeed:
    raw_lines_df = read_table(spark, data_dir, "raw_lines")
    if latest_day_only:
        raw_lines_df = raw_lines_df.filter(
            col("execution_date").isin(collect_distinct_dates(raw_lines_df)[-1:])
        )
    feed = RawFeed(spark, new_scratch_path(spark, "raw"))
    feed.land(raw_lines_df)
    return feed


def _read_reports(feed: RawFeed) -> DataFrame:
    return lines.get_accepted_reports(lines.parse_lines(feed.read_lines(feed.days())))


def _create_scratch_job(feed: RawFeed, **options) -> DailyJob:
    silver_path = new_scratch_path(feed.spark, "silver")
    outbox_path = new_scratch_path(feed.spark, "outbox")
    return DailyJob.from_paths(
        feed.spark, "backfill", feed.root, silver_path, outbox_path, **options
    )


def _run_scratch_backfill(spark: SparkSession, data_dir: str, **options) -> DailyJob:
    job = _create_scratch_job(_land_raw_feed(spark, data_dir), **options)
    backfill.run_backfill(job, job.feed.days())
    return job


def _run_latest_day(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    feed = _land_raw_feed(spark, data_dir, latest_day_only=True)
    silver_path = new_scratch_path(spark, "silver")
    outbox_path = new_scratch_path(spark, "outbox")
    if days := feed.days():
        run_daily(spark, "daily", feed.root, silver_path, outbox_path, days[-1], source)
    alerts_df = broadcast_if_small(_read_stored_alerts(Outbox(spark, outbox_path)))
    return (
        RunPartitionedStore(spark, silver_path)
        .read()
        .join(alerts_df, "execution_date", "left")
    )


def _read_stored_alerts(outbox: Outbox) -> DataFrame:
    return outbox.read().selectExpr(
        "date(execution_date) AS execution_date",
        "source_system AS alert_source",
        "issues_count AS alert_issues",
        "severity AS alert_severity",
    )
