"""DuckDB reference SQL for the alert queries."""

from crosstally.queries.shared_sql import EVENTS_CTES, is_json_object_sql, severity

_ALERT_KEYS = "'event', 'execution_date', 'issues_count', 'severity', 'source_system'"

# Expects a JSON column named alert.
_ALERT_VALUES = """
alert ->> 'event' AS event, alert ->> 'execution_date' AS execution_date,
alert ->> 'source_system' AS source_system,
CASE WHEN json_type(alert, 'issues_count') IN ('BIGINT', 'UBIGINT')
     THEN TRY_CAST(alert ->> 'issues_count' AS BIGINT) END AS issues_count,
alert ->> 'severity' AS severity"""

RECORDS_AND_ALERTS_CTES = f"""
elements AS (
    SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS record_pos
    FROM (
        SELECT *, CASE WHEN {is_json_object_sql("envelope_json")}
                       THEN json_extract(envelope_json, '$.Records[*]') END AS items
        FROM alert_envelopes
    )
),
unpacked AS (
    SELECT envelope_id, record_pos, environment, received_at,
           CASE WHEN json_type(item, '$.Sns.MessageId') = 'VARCHAR'
                THEN item ->> '$.Sns.MessageId' END AS message_id,
           CASE WHEN json_type(item, '$.Sns.Message') = 'VARCHAR'
                THEN item ->> '$.Sns.Message' END AS message
    FROM elements
),
keyed AS (
    SELECT *, CASE WHEN {is_json_object_sql("message")} THEN list_filter(
        [{_ALERT_KEYS}], lambda name: NOT list_contains(json_keys(message), name)) END AS absent
    FROM unpacked
),
records AS (
    SELECT envelope_id, record_pos, environment, received_at, message_id,
           CASE WHEN message IS NULL THEN 'no_message' WHEN absent IS NULL THEN 'not_object'
                WHEN len(absent) > 0 THEN 'missing_keys' ELSE 'accepted' END AS outcome,
           nullif(array_to_string(absent, ','), '') AS missing_keys, {_ALERT_VALUES}
    FROM (SELECT *, CASE WHEN len(absent) = 0 THEN message END AS alert FROM keyed)
),
alerts AS (
    SELECT *, if(severity = 'CRITICAL', chr(128308), chr(128993)) AS marker,
           if(severity = 'CRITICAL', '#FF0000', '#FFA500') AS color,
           list_transform(
               [source_system, execution_date, issues_count::VARCHAR, severity, environment],
               lambda shown: coalesce(shown, 'None')) AS field_values,
           floor(epoch(received_at))::BIGINT AS epoch_seconds
    FROM records WHERE outcome = 'accepted'
),
notices AS (
    SELECT *, marker || ' Data quality: ' || field_values[4] AS title,
           printf('%s issues found for %s in the run of %s',
                  field_values[3], field_values[1], field_values[2]) AS summary
    FROM alerts
)"""

ALERT_MESSAGES = f"""
WITH {EVENTS_CTES},
alert AS (
    SELECT 'INCONSISTENCY_DETECTED' AS event, execution_date::VARCHAR AS execution_date,
           'all' AS source_system, issues_count, {severity("issues_count")} AS severity
    FROM runs WHERE issues_count > 0
)
SELECT *, issues_count || ' issues in the run of ' || execution_date AS subject,
       to_json(alert)::VARCHAR AS message
FROM alert
"""

ALERTS_BY_SOURCE = f"""
WITH {EVENTS_CTES},
per_rule AS (
    SELECT execution_date, nullif(source_system, '') AS source_system, rule_id, count(*) AS found
    FROM issues GROUP BY ALL
)
SELECT execution_date, source_system, sum(found)::BIGINT AS issues_count,
       {severity("sum(found)")} AS severity,
       first(rule_id ORDER BY found DESC, rule_id) AS top_rule_id
FROM per_rule GROUP BY execution_date, source_system
"""

UNPACK_ENVELOPES = f"WITH {RECORDS_AND_ALERTS_CTES} FROM unpacked"

PARSE_ALERTS = f"""
WITH {RECORDS_AND_ALERTS_CTES} SELECT * EXCLUDE (environment, received_at, message_id) FROM records
"""

ALERT_HANDLER = f"""
WITH {RECORDS_AND_ALERTS_CTES}
SELECT envelope_id, count(*) FILTER (outcome = 'accepted') AS processed,
       count(*) FILTER (outcome <> 'accepted') AS errors,
       processed AS audit_rows, processed AS point_rows, processed AS notice_rows
FROM alert_envelopes LEFT JOIN records USING (envelope_id) GROUP BY envelope_id
"""

ROUTE_ALERTS = f"""
WITH {RECORDS_AND_ALERTS_CTES}
SELECT envelope_id, record_pos, subscriber_id, severity, endpoint,
       CASE WHEN protocol <> 'handler' THEN protocol WHEN webhook_url <> '' THEN 'chat'
            ELSE 'log' END AS channel
FROM alerts JOIN alert_subscribers USING (environment)
WHERE severity_filter IS NULL OR severity_filter = severity
"""

ALERT_AUDIT_LOG = f"""
WITH {RECORDS_AND_ALERTS_CTES}
SELECT envelope_id, record_pos, event, execution_date, source_system, issues_count, severity,
       environment, received_at AS handled_at
FROM alerts
"""

ALERT_METRIC_POINTS = f"""
WITH {RECORDS_AND_ALERTS_CTES}
SELECT envelope_id, record_pos, 'quality/' || environment AS metric_namespace,
       'IssuesCount' AS metric_name, issues_count::DOUBLE AS point_value, 'Count' AS unit,
       source_system AS dim_source_system, severity AS dim_severity,
       environment AS dim_environment, received_at AS point_ts
FROM alerts
"""

FORMAT_ALERTS = f"""
WITH {RECORDS_AND_ALERTS_CTES} SELECT envelope_id, record_pos, title, summary, field_values FROM notices
"""

CHAT_PAYLOADS = f"""
WITH {RECORDS_AND_ALERTS_CTES}
SELECT envelope_id, record_pos, marker, color, field_values, epoch_seconds,
       json_object('attachments', [json_object(
           'color', color, 'title', title, 'text', summary,
           'fields', list_transform(
               ['System', 'Run date', 'Issues', 'Severity', 'Environment'],
               lambda name, n: json_object('title', name, 'value', field_values[n], 'short', true)),
           'footer', 'crosstally', 'ts', epoch_seconds)])::VARCHAR AS payload
FROM notices
"""

ALERT_HISTORY = f"""
WITH objects AS MATERIALIZED (
    SELECT DISTINCT log_id, logged_at, environment, log_text AS alert
    FROM handler_logs WHERE {is_json_object_sql("log_text")}
),
audit AS (
    SELECT log_id, logged_at, environment, {_ALERT_VALUES} FROM objects
    WHERE list_has_all(json_keys(alert), [{_ALERT_KEYS}, 'environment', 'handled_at'])
)
SELECT environment, execution_date, source_system, count(*) AS alerts,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       max(issues_count) AS max_issues,
       last(issues_count ORDER BY logged_at, log_id) AS latest_issues
FROM audit GROUP BY ALL
"""

HANDLER_ERROR_REPORT = """
WITH per_call AS (
    SELECT environment, invocation_id, min(logged_at)::DATE AS log_date,
           count(*) FILTER (log_level = 'ERROR') AS errors,
           count(*) FILTER (log_text = 'END') AS ends,
           (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) // 1000 AS ms
    FROM (SELECT DISTINCT * FROM handler_logs) GROUP BY environment, invocation_id
)
SELECT environment, log_date, count(*) AS calls, sum(errors)::BIGINT AS error_lines,
       count(*) FILTER (errors > 0) AS calls_with_errors,
       count(*) FILTER (ends = 0) AS unfinished_calls, max(ms) AS longest_call_ms
FROM per_call GROUP BY ALL
"""
