"""Input table schemas and shared constants."""

CRITICAL = "CRITICAL"
WARNING = "WARNING"
OK = "OK"

# The source argument of a run that covers every system.
ALL_SOURCES = "all"

REPORT_FIELDS = ("event_id", "source_system", "metric_value", "event_ts")
ALERT_FIELDS = ("event", "execution_date", "source_system", "issues_count", "severity")

SILVER_PARTITION_COLUMNS = ("source_system", "event_date")

# Raw line details preserved in silver: the source name before normalization, and all keys other
# than the four report fields, with each value keeping its JSON type.
EXTRA_FIELDS_SCHEMA = "further_fields map<string, variant>"
LINE_DETAILS_SCHEMA = f"raw_source string, {EXTRA_FIELDS_SCHEMA}"
DETAIL_COLUMNS = ("raw_source", "further_fields")

METRIC_EVENTS_SCHEMA = """
    event_id string, source_system string, metric_value string, event_ts string,
    execution_date date
"""
RAW_LINES_SCHEMA = (
    "file_name string, line_no bigint, execution_date date, line_text string"
)
SILVER_SCHEMA = """
    event_id string, metric_value double, event_ts timestamp, processed_at timestamp,
    pipeline_version string, source_system string, event_date date
"""
ALERT_ENVELOPES_SCHEMA = """
    envelope_id bigint, environment string, received_at timestamp, envelope_json string
"""
HANDLER_LOGS_SCHEMA = """
    log_id bigint, logged_at timestamp, environment string, invocation_id string,
    log_level string, log_text string
"""
METRIC_POINTS_SCHEMA = """
    metric_namespace string, metric_name string, point_value double, unit string,
    dimensions array<struct<dim_name: string, dim_value: string>>,
    point_ts timestamp, arrived_at timestamp
"""
RUN_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, date_arg string, source_arg string"
)
VALIDATION_RULES_SCHEMA = """
    rule_id string, rule_set string, severity string, condition_sql string, description string
"""
ALERT_SUBSCRIBERS_SCHEMA = """
    subscriber_id bigint, environment string, protocol string, endpoint string,
    severity_filter string, webhook_url string
"""
ALARM_CONFIGS_SCHEMA = """
    alarm_name string, metric_namespace string, metric_name string, source_system string,
    period_seconds int, threshold double, evaluation_periods int
"""

TABLE_SCHEMAS = {
    "metric_events": METRIC_EVENTS_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "silver_metrics": SILVER_SCHEMA,
    "alert_envelopes": ALERT_ENVELOPES_SCHEMA,
    "handler_logs": HANDLER_LOGS_SCHEMA,
    "metric_points": METRIC_POINTS_SCHEMA,
    "run_requests": RUN_REQUESTS_SCHEMA,
    "validation_rules": VALIDATION_RULES_SCHEMA,
    "alert_subscribers": ALERT_SUBSCRIBERS_SCHEMA,
    "alarm_configs": ALARM_CONFIGS_SCHEMA,
}
