"""DuckDB reference SQL for the ingestion queries."""

from crosstally.queries.shared_sql import (
    VIOLATED_RULES_EXPR,
    CLEANED_AND_ISSUES_CTES,
    HEALTH_CTES,
    EVENTS_CTES,
    RAW_LINES_CTES,
    LINE_FIELDS,
    NEWEST_FIRST,
    OBJECTS_AND_REJECTS_CTES,
    RANKED_HEALTH,
    TYPED_CTES,
    severity,
)

SCAN_RAW_DAYS = f"""
WITH {RAW_LINES_CTES}
SELECT execution_date, event_id, raw_source AS source_system, metric_value, event_ts FROM typed
"""

QUARANTINE_BAD_LINES = f"""
WITH {OBJECTS_AND_REJECTS_CTES}
SELECT *, CASE left(trim(line_text, ' ' || chr(9)), 1)
              WHEN '{{' THEN 'broken JSON object' WHEN '[' THEN 'an array, not an object'
              ELSE 'not a JSON object' END AS reason
FROM rejects
"""

QUARANTINE_LOSSES = rf"""
WITH {RAW_LINES_CTES},
shown AS (
    SELECT execution_date,
           nullif(regexp_extract(line_text, '"event_id"\s*:\s*"([^"\\]*)"', 1), '') AS event_id,
           count(*) AS rejected_lines
    FROM rejects GROUP BY ALL
)
SELECT *, CASE WHEN event_id IS NULL THEN 'unidentified'
               WHEN first_accepted_on IS NULL THEN 'lost' ELSE 'covered' END AS outcome
FROM shown
LEFT JOIN (SELECT event_id, min(execution_date) AS first_accepted_on FROM reports GROUP BY ALL)
    USING (event_id)
"""

RAW_SCHEMA_DRIFT = f"""
WITH {OBJECTS_AND_REJECTS_CTES},
counts AS (
    SELECT execution_date, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type,
           count(*) AS line_count
    FROM objects, json_each(line_text) AS field GROUP BY ALL
)
SELECT *, field_name IN ('event_id', 'source_system', 'metric_value', 'event_ts') AS expected,
       min(execution_date) OVER (PARTITION BY field_name, json_type) AS first_seen,
       execution_date = first_seen
           AND execution_date > (SELECT min(execution_date) FROM raw_lines) AS is_new
FROM counts
"""

DAILY_RUN = f"""
WITH {RAW_LINES_CTES}
SELECT event_id, source_system, metric_value, event_ts, event_date, '1.0.0' AS pipeline_version,
       len(broken)::INT AS broken_rules, nullif(issues_count, 0) AS alert_issues,
       {severity("issues_count")} AS alert_severity
FROM stored JOIN runs USING (execution_date)
WHERE execution_date = (SELECT max(execution_date) FROM raw_lines)
"""

DAILY_RUN_ONE_SOURCE = f"""
WITH {OBJECTS_AND_REJECTS_CTES},
reports AS (FROM ({LINE_FIELDS}) WHERE source_system = 'crm'), {TYPED_CTES}, {CLEANED_AND_ISSUES_CTES}
SELECT event_id, source_system, metric_value, event_ts, event_date,
       CASE WHEN issues_count > 0 THEN 'crm' END AS alert_source,
       nullif(issues_count, 0) AS alert_issues, {severity("issues_count")} AS alert_severity
FROM stored JOIN runs USING (execution_date)
WHERE execution_date = (SELECT max(execution_date) FROM raw_lines)
"""

BACKFILL_RUNS = f"""
WITH {RAW_LINES_CTES}
SELECT execution_date,
       (SELECT count(*) FROM rejects WHERE execution_date = days.execution_date) AS rejected_lines,
       coalesce(rows_read, 0) AS rows_read, coalesce(silver_rows, 0) AS silver_rows,
       coalesce(issues_count, 0) AS issues_count, {severity("issues_count")} AS alert_severity
FROM (SELECT DISTINCT execution_date FROM raw_lines) AS days LEFT JOIN runs USING (execution_date)
"""

BACKFILL_RESTART = f"""
WITH {RAW_LINES_CTES}
SELECT execution_date, source_system, event_date, count(*) AS row_count,
       (issues_count > 0)::BIGINT AS alerts_stored, coalesce(lines, 0) AS rejected_lines
FROM stored JOIN runs USING (execution_date)
LEFT JOIN (SELECT execution_date, count(*) AS lines FROM rejects GROUP BY ALL)
    USING (execution_date)
GROUP BY ALL
"""

RAW_TO_HEALTH_REPORT = f"""
WITH {RAW_LINES_CTES}, silver AS (FROM stored), {HEALTH_CTES} {RANKED_HEALTH}
"""

RAW_TO_ALARM = f"""
WITH {RAW_LINES_CTES}
SELECT execution_date, issues_count, {severity("issues_count")} AS severity,
       (execution_date + INTERVAL 1 DAY + INTERVAL 2 HOUR)::TIMESTAMPTZ AS handled_at,
       issues_count::DOUBLE AS point_value, if(issues_count > 100, '#FF0000', '#FFA500') AS color,
       if(issues_count > 500, 'ALARM', 'OK') AS alarm_state
FROM runs WHERE issues_count > 0
"""

RUN_REQUEST_OUTCOMES = f"""
WITH {EVENTS_CTES},
selected AS (
    SELECT request_id, len({VIOLATED_RULES_EXPR}) AS broken,
           row_number() OVER (PARTITION BY request_id, event_id ORDER BY {NEWEST_FIRST}) AS version
    FROM run_requests JOIN typed ON date_arg = execution_date::VARCHAR
    WHERE source_arg IN ('all', raw_source)
),
succeeded AS (
    SELECT request_id, count(version) AS rows_read, count(*) FILTER (version = 1) AS silver_rows,
           sum(if(version = 1, broken, 0))::BIGINT AS issues_count
    FROM run_requests LEFT JOIN selected USING (request_id)
    WHERE date_arg IN (SELECT execution_date::VARCHAR FROM metric_events) GROUP BY ALL
)
SELECT request_id, if(rows_read IS NULL, 'FAILED', 'SUCCEEDED') AS run_status,
       rows_read, silver_rows, issues_count, {severity("issues_count")} AS alert_severity
FROM run_requests LEFT JOIN succeeded USING (request_id)
"""

RERUN_ALERT_TRAIL = f"""
WITH {RAW_LINES_CTES},
winners AS (
    SELECT request_id, date_arg, source_arg, requested_at, len({VIOLATED_RULES_EXPR}) AS broken
    FROM run_requests JOIN typed ON date_arg = execution_date::VARCHAR
    WHERE source_arg IN ('all', raw_source)
    QUALIFY row_number() OVER (PARTITION BY request_id, event_id ORDER BY {NEWEST_FIRST}) = 1
)
SELECT request_id, date_arg AS execution_date, source_arg AS source_system,
       sum(broken)::BIGINT AS issues_count, {severity("sum(broken)")} AS severity,
       requested_at::TIMESTAMPTZ AS handled_at, sum(broken)::DOUBLE AS point_value
FROM winners GROUP BY ALL HAVING sum(broken) > 0
"""

# Spark sorts the keys of nested objects. This query matches that for one level of nesting only.
SILVER_EXTRA_FIELDS = f"""
WITH {OBJECTS_AND_REJECTS_CTES},
reports AS (
    SELECT (execution_date, line_text) AS execution_date, line_text ->> 'event_id' AS event_id,
           line_text ->> 'source_system' AS source_system,
           line_text ->> 'metric_value' AS metric_value, line_text ->> 'event_ts' AS event_ts
    FROM objects
), {TYPED_CTES},
winners AS (
    SELECT execution_date[1] AS day, event_id, execution_date[2] AS line FROM typed
    QUALIFY row_number() OVER (PARTITION BY day, event_id ORDER BY {NEWEST_FIRST}, line) = 1
),
fields AS (
    SELECT day, event_id, field.key AS name, field.value,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM winners, json_each(line) AS field
    WHERE field.key NOT IN ('event_id', 'source_system', 'metric_value', 'event_ts')
    QUALIFY row_number() OVER (PARTITION BY day, event_id, field.key ORDER BY field.id DESC) = 1
)
SELECT day AS execution_date, event_id, name AS field_name, json_type,
       CASE WHEN json_type = 'string' THEN value ->> '$' END AS text_value,
       CASE WHEN json_type = 'number' THEN value::DOUBLE END AS number_value,
       CASE WHEN json_type = 'boolean' THEN value::BOOLEAN END AS boolean_value,
       CASE json_type WHEN 'array' THEN value WHEN 'object' THEN
            to_json(map_from_entries(list_sort(map_entries(value::MAP(VARCHAR, JSON)))))
       END::VARCHAR AS json_value
FROM fields WHERE json_type <> 'null'
"""

EPOCH_FEED_INGEST = f"""
WITH {OBJECTS_AND_REJECTS_CTES},
reports AS (
    SELECT execution_date, line_text ->> 'event_id' AS event_id,
           line_text ->> 'source_system' AS source_system,
           line_text ->> 'metric_value' AS metric_value, line_text ->> 'event_ts' AS written,
           trunc(TRY_CAST(written AS DECIMAL(30, 12)) * 1000000) AS micros,
           CASE WHEN json_type(line_text, 'event_ts') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN written
                WHEN micros >= -62135596800000000 AND micros < 253402300800000000
                THEN make_timestamp(micros::BIGINT)::VARCHAR END AS event_ts
    FROM objects
), {TYPED_CTES}, {CLEANED_AND_ISSUES_CTES}
SELECT execution_date, event_id, source_system, metric_value, event_ts, event_date,
       len(broken)::INT AS broken_rules
FROM stored
"""

QUARANTINE_REPLAY = f"""
WITH {RAW_LINES_CTES},
judged AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text -> '$[*]' END AS elements,
           coalesce(list_distinct([json_type(e) FOR e IN elements]) = ['OBJECT'], false) AS usable
    FROM rejects
),
all_objects AS (
    SELECT execution_date, line_text FROM objects
    UNION ALL SELECT execution_date, unnest(elements) FROM judged WHERE usable
),
replayed AS (
    WITH objects AS (FROM all_objects), reports AS ({LINE_FIELDS}), {TYPED_CTES}, {CLEANED_AND_ISSUES_CTES}
    FROM stored
),
facts AS (
    SELECT execution_date, if(usable, 'recovered', 'remaining') AS fact FROM judged
    UNION ALL SELECT execution_date, 'delivered' FROM raw_lines
    UNION ALL SELECT execution_date, 'before' FROM stored
    UNION ALL SELECT execution_date, 'after' FROM replayed
    UNION ALL SELECT execution_date, 'issue' FROM replayed, unnest(broken)
    UNION ALL SELECT a.execution_date, 'changed' FROM stored AS a JOIN replayed AS b
        ON a.execution_date = b.execution_date AND a.event_id IS NOT DISTINCT FROM b.event_id
        WHERE (a.source_system, a.metric_value, a.event_ts)
            IS DISTINCT FROM (b.source_system, b.metric_value, b.event_ts)
)
SELECT execution_date, count(*) FILTER (fact = 'recovered') AS recovered_lines,
       count(*) FILTER (fact = 'remaining') AS remaining_lines,
       count(*) FILTER (fact = 'before') AS rows_before,
       count(*) FILTER (fact = 'after') AS rows_after,
       count(*) FILTER (fact = 'changed') AS changed_rows,
       count(*) FILTER (fact = 'issue') AS issues_after
FROM facts GROUP BY ALL
"""
