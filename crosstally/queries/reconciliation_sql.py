"""DuckDB reference SQL for the reconciliation queries."""

from crosstally.queries.shared_sql import EVENTS_CTES, LATEST_REPORTS_CTES, round_sql

LATEST_REPORTS = f"WITH {LATEST_REPORTS_CTES} FROM latest"

EVENT_VALUE_MISMATCHES = f"""
WITH {LATEST_REPORTS_CTES}
SELECT event_id, count(*) AS systems, count(DISTINCT metric_value) AS distinct_values,
       min(metric_value) AS min_value, max(metric_value) AS max_value,
       first(source_system ORDER BY metric_value, source_system) AS min_system,
       first(source_system ORDER BY metric_value DESC, source_system) AS max_system,
       max_value - min_value AS spread
FROM latest WHERE isfinite(metric_value) GROUP BY event_id HAVING min_value < max_value
"""

MISSING_COUNTERPARTS = f"""
WITH {LATEST_REPORTS_CTES},
events AS (
    SELECT event_id, list(source_system ORDER BY source_system) AS reporters,
           min(first_execution_date) AS first_execution_date
    FROM latest WHERE source_system IN ('crm', 'erp', 'billing') GROUP BY ALL
)
SELECT event_id, missing_system, array_to_string(reporters, ',') AS reported_by,
       first_execution_date,
       ((SELECT max(execution_date) FROM metric_events) - first_execution_date)::INT AS days_open
FROM (SELECT *, unnest(['crm', 'erp', 'billing']) AS missing_system FROM events)
WHERE NOT list_contains(reporters, missing_system)
"""

SYSTEM_PAIR_AGREEMENT = f"""
WITH {LATEST_REPORTS_CTES},
sides AS (
    SELECT event_id, source_system, if(isfinite(metric_value), metric_value, NULL) AS amount,
           count(*) OVER (PARTITION BY source_system) AS events
    FROM latest
)
SELECT a.source_system AS system_a, b.source_system AS system_b, count(*) AS shared_events,
       max(a.events) - count(*) AS only_a, max(b.events) - count(*) AS only_b,
       count(a.amount - b.amount) AS compared_events,
       count(*) FILTER (a.amount = b.amount) AS equal_events,
       avg(abs(a.amount - b.amount)) AS mean_abs_diff
FROM sides AS a JOIN sides AS b USING (event_id)
WHERE a.source_system < b.source_system GROUP BY ALL
"""

OUTVOTED_SYSTEMS = f"""
WITH {LATEST_REPORTS_CTES},
votes AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS voters
    FROM latest WHERE isfinite(metric_value)
),
decided AS (
    SELECT event_id, metric_value AS majority FROM votes
    GROUP BY event_id, metric_value, voters HAVING voters >= 3 AND count(*) > voters / 2
)
SELECT source_system, count(*) AS decided_events,
       count(*) FILTER (metric_value > majority) AS above_majority,
       count(*) FILTER (metric_value < majority) AS below_majority,
       count(*) FILTER (metric_value <> majority) / count(*) AS outvoted_share
FROM votes JOIN decided USING (event_id) GROUP BY ALL
"""

RECONCILIATION_BRIDGE = f"""
WITH {LATEST_REPORTS_CTES},
usable AS (
    SELECT event_id, source_system, event_ts::DATE AS event_date, metric_value
    FROM latest WHERE isfinite(metric_value) AND event_ts IS NOT NULL
),
sides AS (
    SELECT own.event_date, if(own.source_system = 'crm', own.metric_value, 0) AS a,
           if(own.source_system = 'erp', own.metric_value, 0) AS b,
           own.event_date = other.event_date AS same_day
    FROM usable AS own LEFT JOIN usable AS other
      ON other.event_id = own.event_id
     AND other.source_system = if(own.source_system = 'crm', 'erp', 'crm')
    WHERE own.source_system IN ('crm', 'erp')
)
SELECT event_date, {round_sql("sum(a)")} AS total_a, {round_sql("sum(b)")} AS total_b,
       {round_sql("sum(a - b)")} AS gap,
       {round_sql("sum(if(same_day IS NULL, a, 0))")} AS only_a,
       {round_sql("sum(if(same_day IS NULL, -b, 0))")} AS only_b,
       {round_sql("sum(if(NOT same_day, a - b, 0))")} AS timing,
       {round_sql("sum(if(same_day, a - b, 0))")} AS amounts
FROM sides GROUP BY event_date
"""

MATCH_MISSING_IDS = f"""
WITH {EVENTS_CTES},
usable AS (
    FROM typed WHERE isfinite(metric_value) AND event_ts IS NOT NULL AND source_system <> ''
),
orphans AS (
    SELECT DISTINCT source_system, metric_value, event_ts
    FROM usable WHERE coalesce(event_id, '') = ''
),
pairs AS (
    SELECT orphans.*, other.event_id AS matched_id, other.source_system AS matched_system,
           abs(epoch_us(other.event_ts) - epoch_us(orphans.event_ts)) / 1e6 AS gap_seconds
    FROM orphans LEFT JOIN usable AS other
      ON other.event_id <> '' AND other.source_system <> orphans.source_system
     AND other.metric_value = orphans.metric_value
     AND abs(epoch_us(other.event_ts) - epoch_us(orphans.event_ts)) <= 3600000000
)
SELECT *, count(DISTINCT matched_id) OVER orphan AS candidate_ids
FROM pairs WINDOW orphan AS (PARTITION BY source_system, metric_value, event_ts)
QUALIFY row_number() OVER (orphan ORDER BY gap_seconds, matched_id, matched_system) = 1
"""

EVENT_VERSION_HISTORY = f"""
WITH {EVENTS_CTES},
versions AS (
    SELECT event_id, source_system, event_ts AS valid_from, max(metric_value) AS metric_value
    FROM typed WHERE event_id <> '' AND source_system <> '' AND event_ts IS NOT NULL GROUP BY ALL
)
SELECT event_id, source_system, row_number() OVER report AS version_no, valid_from,
       lead(valid_from) OVER report AS valid_to, metric_value,
       lag(metric_value) OVER report AS previous_value
FROM versions WINDOW report AS (PARTITION BY event_id, source_system ORDER BY valid_from)
"""
