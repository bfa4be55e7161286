"""Expected final results of the streaming queries, in DuckDB SQL."""

from crosstally.queries.alarms_sql import ALARM_WINDOWS, POINTS_AND_SUMS_CTES
from crosstally.queries.alerts_sql import RECORDS_AND_ALERTS_CTES
from crosstally.queries.reports_sql import DIVERGENCE_REPORT
from crosstally.queries.shared_sql import (
    EVENTS_CTES,
    RAW_LINES_CTES,
    SILVER_CTES,
    LATEST_REPORTS_CTES,
    severity,
)

STREAM_ALERT_HANDLER = f"""
WITH {RECORDS_AND_ALERTS_CTES}
SELECT envelope_id, record_pos, event, execution_date, source_system, issues_count, severity,
       environment, received_at AS handled_at, issues_count::DOUBLE AS point_value, color
FROM alerts
"""

STREAM_ALERT_DEDUP = f"""
WITH {RECORDS_AND_ALERTS_CTES}
SELECT envelope_id, record_pos, environment, message_id, received_at, source_system,
       issues_count, severity
FROM alerts
QUALIFY message_id IS NULL OR row_number() OVER (
    PARTITION BY environment, message_id ORDER BY received_at, envelope_id, record_pos) = 1
"""

STREAM_ALARM_WINDOWS = ALARM_WINDOWS

STREAM_ALARM_NOTIFICATIONS = f"""
WITH {POINTS_AND_SUMS_CTES},
breaches AS (
    SELECT metric_namespace, period_start, sum(point_value) AS issues_sum
    FROM watched WHERE NOT late GROUP BY ALL HAVING issues_sum > 500
)
FROM breaches ANTI JOIN breaches AS earlier
  ON earlier.metric_namespace = breaches.metric_namespace
 AND earlier.period_start + INTERVAL 5 MINUTE = breaches.period_start
"""

STREAM_RAW_TO_SILVER = f"""
WITH {RAW_LINES_CTES}
SELECT execution_date, event_id, source_system, metric_value, event_ts, event_date FROM stored
"""

STREAM_ISSUE_COUNTS = f"""
WITH {EVENTS_CTES},
counts AS (
    SELECT execution_date, nullif(source_system, '') AS source_system, count(*) AS row_count,
           count(*) FILTER (metric_value < 0) AS negative_values,
           count(*) - count(event_id) AS missing_ids,
           count(*) - count(nullif(source_system, '')) AS missing_sources,
           count(*) FILTER (metric_value > 1000000) AS outlier_values,
           count(*) - count(event_ts) AS missing_times
    FROM typed GROUP BY ALL
)
SELECT *, negative_values + missing_ids + missing_sources + outlier_values + missing_times
              AS issues_count,
       {severity("issues_count")} AS alert_severity
FROM counts
"""

STREAM_EVENT_RECONCILIATION = f"""
WITH {LATEST_REPORTS_CTES},
crm AS (FROM latest WHERE source_system = 'crm'),
erp AS (FROM latest WHERE source_system = 'erp')
SELECT event_id,
       CASE WHEN erp.source_system IS NULL THEN 'only_crm'
            WHEN crm.source_system IS NULL THEN 'only_erp'
            WHEN (isfinite(crm.metric_value) AND isfinite(erp.metric_value)) IS NOT TRUE
                THEN 'unusable_value'
            WHEN crm.metric_value <> erp.metric_value THEN 'value_differs' END AS difference,
       crm.metric_value AS crm_value, crm.event_ts AS crm_ts,
       erp.metric_value AS erp_value, erp.event_ts AS erp_ts
FROM crm FULL JOIN erp USING (event_id) WHERE difference IS NOT NULL
"""

STREAM_HEALTH_REPORT = f"WITH {SILVER_CTES} FROM health"

STREAM_DIVERGENCE = f"SELECT * EXCLUDE (report_rank) FROM ({DIVERGENCE_REPORT})"
