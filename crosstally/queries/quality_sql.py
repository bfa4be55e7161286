"""DuckDB reference SQL for the data quality queries."""

from crosstally.queries.shared_sql import EVENTS_CTES

FILTER_SOURCE = "FROM metric_events WHERE source_system = 'crm'"

CAST_TYPES = f"""
WITH {EVENTS_CTES}
SELECT event_id, raw_source AS source_system, metric_value, event_ts, execution_date FROM typed
"""

NORMALIZE_SOURCE = """
SELECT * REPLACE (lower(trim(source_system, ' ')) AS source_system) FROM metric_events
"""

DEDUP_LATEST = f"""
WITH {EVENTS_CTES}
SELECT event_id, raw_source AS source_system, metric_value, event_ts, execution_date, raw_rows
FROM cleaned
"""

CLEAN_EVENTS = f"""
WITH {EVENTS_CTES}
SELECT execution_date, event_id, source_system, metric_value, event_ts, event_date,
       '1.0.0' AS pipeline_version
FROM cleaned
"""

FIND_ISSUES = f"WITH {EVENTS_CTES} FROM issues"
RULE_NEGATIVE_VALUE = f"{FIND_ISSUES} WHERE rule_id = 'VAL_001'"
RULE_MISSING_ID = f"{FIND_ISSUES} WHERE rule_id = 'VAL_002'"
RULE_MISSING_SOURCE = f"{FIND_ISSUES} WHERE rule_id = 'VAL_003'"
RULE_OUTLIER_VALUE = f"{FIND_ISSUES} WHERE rule_id = 'VAL_004'"
RULE_MISSING_TIMESTAMP = f"{FIND_ISSUES} WHERE rule_id = 'VAL_005'"

RUN_COUNTS = f"WITH {EVENTS_CTES} FROM runs"

ISSUE_COUNTS_BY_RULE = f"""
WITH {EVENTS_CTES}
SELECT execution_date, rule_id, severity, count(*) AS issue_count, rows_read,
       silver_rows AS rows_checked, issues_count AS run_issues
FROM issues JOIN runs USING (execution_date) GROUP BY ALL
"""

PUBLISH_VALID_ROWS = f"""
WITH {EVENTS_CTES}
SELECT execution_date, source_system, count(*) FILTER (len(broken) = 0) AS published_rows,
       count(*) FILTER (len(broken) > 0) AS held_rows,
       count(*) FILTER (list_has_any(broken, ['VAL_001', 'VAL_002', 'VAL_003'])) AS critical_rows,
       0::BIGINT AS recheck_issues
FROM stored GROUP BY execution_date, source_system
"""

ISSUE_LIFECYCLE = f"""
WITH {EVENTS_CTES},
opened AS (
    SELECT event_id, rule_id, min(execution_date) AS opened_on, count(*) AS broken_runs
    FROM issues WHERE event_id <> '' GROUP BY ALL
)
SELECT event_id, rule_id, opened_on, broken_runs,
       min(execution_date) FILTER (
           execution_date > opened_on AND NOT list_contains(broken, rule_id)) AS fixed_on,
       arg_max(list_contains(broken, rule_id), execution_date) AS still_open
FROM opened JOIN cleaned USING (event_id) GROUP BY ALL
"""

FEED_PROFILE = f"""
WITH {EVENTS_CTES}
SELECT execution_date, nullif(source_system, '') AS source_system, count(*) AS row_count,
       count(DISTINCT raw_source) AS spellings,
       count(*) - count(event_id) AS null_ids, count(*) FILTER (event_id = '') AS empty_ids,
       count(*) - count(value_text) AS null_values,
       count(value_text) - count(metric_value) AS unreadable_values,
       count(*) FILTER (NOT isfinite(metric_value)) AS nonfinite_values,
       count(*) - count(time_text) AS null_times,
       count(time_text) - count(event_ts) AS unreadable_times
FROM typed GROUP BY ALL
"""

UNREADABLE_TEXTS = rf"""
WITH {EVENTS_CTES},
findings AS (
    SELECT source_system, 'metric_value' AS field_name, raw_value AS text,
           CASE WHEN value_text = '' THEN 'blank'
                WHEN value_text SIMILAR TO '[+-]?[\d.]+,\d+' THEN 'decimal comma'
                WHEN regexp_matches(value_text, '\p{{Sc}}') THEN 'currency sign' END AS fault
    FROM typed WHERE metric_value IS NULL
    UNION ALL
    SELECT source_system, 'event_ts', raw_time,
           CASE WHEN time_text = '' THEN 'blank'
                WHEN time_text SIMILAR TO '\d{{9,13}}' THEN 'epoch digits'
                WHEN regexp_matches(time_text, '^\d\d?[./]\d\d?[./]\d{{4}}') THEN 'year last'
                WHEN regexp_matches(time_text, '^\d{{4}}-\d\d-\d\d') THEN 'no such time' END
    FROM typed WHERE event_ts IS NULL
)
SELECT nullif(source_system, '') AS source_system, field_name, coalesce(fault, 'other') AS fault,
       count(*) AS row_count, min(text) AS example
FROM findings WHERE text IS NOT NULL GROUP BY ALL
"""

SOURCE_ALIASES = rf"""
WITH {EVENTS_CTES},
names AS (
    SELECT source_system, count(*) AS row_count, max(execution_date) AS last_seen,
           regexp_extract_all(source_system, '[\pL\pN]') AS letters
    FROM typed WHERE source_system <> '' GROUP BY source_system
)
SELECT * EXCLUDE (letters) FROM names JOIN (
    SELECT letters, first(source_system ORDER BY row_count DESC, source_system) AS usual_name
    FROM names GROUP BY letters
) USING (letters)
WHERE source_system <> usual_name
"""

DUPLICATE_AUDIT = f"""
WITH {EVENTS_CTES},
versions AS (
    SELECT execution_date, count(*) AS distinct_rows,
           greatest(count(*) - count(event_id) - 1, 0) AS null_id_drops
    FROM (SELECT DISTINCT * FROM metric_events) GROUP BY ALL
),
ids AS (
    SELECT execution_date, event_id, count(DISTINCT nullif(source_system, '')) AS sources
    FROM typed WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT execution_date, rows_read AS raw_rows, silver_rows AS kept_rows,
       rows_read - distinct_rows AS exact_repeats, null_id_drops,
       distinct_rows - silver_rows - null_id_drops AS superseded_rows,
       (SELECT count(*) FROM ids
        WHERE execution_date = runs.execution_date AND sources > 1) AS cross_source_ids,
       (SELECT count(*) FROM ids WHERE execution_date = runs.execution_date AND event_id IN (
            SELECT event_id FROM ids WHERE execution_date < runs.execution_date)) AS ids_seen_before
FROM runs JOIN versions USING (execution_date)
"""

LATE_ARRIVALS = f"""
WITH {EVENTS_CTES}
SELECT execution_date, nullif(source_system, '') AS source_system,
       count(*) FILTER (lag = 0) AS on_time_rows, count(*) FILTER (lag > 0) AS late_rows,
       count(*) FILTER (lag < 0) AS future_rows, count(*) FILTER (lag IS NULL) AS undated_rows,
       (max(lag) FILTER (lag > 0))::INT AS max_lag_days,
       count(DISTINCT event_ts::DATE) FILTER (lag > 0) AS earlier_dates
FROM (SELECT *, execution_date - event_ts::DATE AS lag FROM typed) GROUP BY ALL
"""
