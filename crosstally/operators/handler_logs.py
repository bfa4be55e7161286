"""Alert history and failed invocations from the handler logs. Duplicate log lines count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    struct,
    to_date,
    when,
)

from crosstally.operators import envelopes
from crosstally.schemas import CRITICAL

# Keys required in an audit record in addition to the alert fields.
_AUDIT_KEYS = ("environment", "handled_at")


def alert_history(logs: DataFrame) -> DataFrame:
    """Summarize the alerts in logged audit records per environment, run and source."""
    run_keys = ["environment", "execution_date", "source_system"]
    json_candidates = logs.filter(col("log_text").contains("{"))
    return (
        envelopes.parse_messages(json_candidates, "log_text", _AUDIT_KEYS)
        .transform(envelopes.accepted)
        .select("log_id", *run_keys, "logged_at", "issues_count", "severity")
        .distinct()
        .groupBy(*run_keys)
        .agg(
            count("*").alias("alerts"),
            count_if(col("severity") == CRITICAL).alias("critical_alerts"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
            F.max("issues_count").alias("max_issues"),
            max_by("issues_count", struct("logged_at", "log_id")).alias(
                "latest_issues"
            ),
        )
    )


def error_report(logs: DataFrame) -> DataFrame:
    """Count invocations that logged errors or never finished, per environment and start date."""
    invocation_keys = ["environment", "invocation_id"]
    error_id = when(col("log_level") == "ERROR", col("log_id"))
    duration_ms = expr("(unix_micros(ended_at) - unix_micros(began_at)) DIV 1000")
    return (
        logs.groupBy(*invocation_keys)
        .agg(
            F.min("logged_at").alias("began_at"),
            F.max("logged_at").alias("ended_at"),
            count_distinct(error_id).alias("errors"),
            bool_or(col("log_text") == "END").alias("finished"),
        )
        .groupBy("environment", to_date("began_at").alias("log_date"))
        .agg(
            count("*").alias("calls"),
            F.sum("errors").alias("error_lines"),
            count_if(col("errors") > 0).alias("calls_with_errors"),
            count_if(~col("finished")).alias("unfinished_calls"),
            F.max(duration_ms).alias("longest_call_ms"),
        )
    )
