"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

They favour readability over scalability and assume the UTC time zone. Comments name the upstream
CTE or table that each one reads.
"""


def round_sql(value: str) -> str:
    """Return SQL that rounds half away from zero to six decimal places and then to two."""
    rounded_decimal = (
        f"round(round(TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 18)), 6), 2)"
    )
    return f"coalesce({rounded_decimal}::VARCHAR::DOUBLE, {value})"


def is_json_object_sql(text: str) -> str:
    """Return SQL that checks whether a string is a single valid JSON object."""
    return (
        f"CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END"
    )


def severity(count_expr: str) -> str:
    """Return SQL that maps an issue count to an alert severity."""
    return f"CASE WHEN {count_expr} > 100 THEN 'CRITICAL' WHEN {count_expr} > 0 THEN 'WARNING' END"


HEALTH_STATUS_EXPR = """
CASE WHEN negative_count = 0 THEN 'OK'
     WHEN 100e0 * negative_count / record_count < 5 THEN 'WARNING' ELSE 'CRITICAL' END"""

# Reads raw_lines.
OBJECTS_AND_REJECTS_CTES = f"""
objects AS MATERIALIZED (SELECT * FROM raw_lines WHERE {is_json_object_sql("line_text")}),
rejects AS (
    SELECT execution_date, line_text FROM raw_lines
    WHERE NOT {is_json_object_sql("line_text")} AND trim(line_text, ' ' || chr(9)) <> ''
)"""

# Reads reports.
TYPED_CTES = r"""
texts AS (
    SELECT *, regexp_replace(metric_value, '^\s+|\s+$', '', 'g') AS value_text,
           regexp_replace(event_ts, '^\s+|\s+$', '', 'g') AS time_text
    FROM reports
),
typed AS (
    SELECT execution_date, event_id, source_system AS raw_source,
           metric_value AS raw_value, event_ts AS raw_time,
           lower(trim(source_system, ' ')) AS source_system, value_text, time_text,
           CASE WHEN regexp_full_match(value_text, '[0-9eE.+-]+|NaN|[+-]?Infinity')
                THEN TRY_CAST(value_text AS DOUBLE) END AS metric_value,
           CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d')
                THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS event_ts
    FROM texts
)"""

NEWEST_FIRST = (
    "event_ts DESC NULLS LAST, raw_source NULLS LAST, metric_value DESC NULLS LAST"
)

VIOLATED_RULES_EXPR = """
list_filter([
    CASE WHEN metric_value < 0 THEN 'VAL_001' END,
    CASE WHEN event_id IS NULL THEN 'VAL_002' END,
    CASE WHEN coalesce(source_system, '') = '' THEN 'VAL_003' END,
    CASE WHEN metric_value > 1000000 THEN 'VAL_004' END,
    CASE WHEN event_ts IS NULL THEN 'VAL_005' END
], lambda id: id IS NOT NULL)"""

# Reads typed.
CLEANED_AND_ISSUES_CTES = f"""
cleaned AS (
    SELECT *, event_ts::DATE AS event_date, {VIOLATED_RULES_EXPR} AS broken,
           count(*) OVER (PARTITION BY execution_date, event_id) AS raw_rows
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY execution_date, event_id ORDER BY {NEWEST_FIRST}) = 1
),
built_in(rule_id, severity, description) AS (VALUES
    ('VAL_001', 'CRITICAL', 'The amount is negative'),
    ('VAL_002', 'CRITICAL', 'The report names no event'),
    ('VAL_003', 'CRITICAL', 'The report names no system'),
    ('VAL_004', 'WARNING', 'The amount is above a million or NaN'),
    ('VAL_005', 'WARNING', 'The time is missing or unreadable')
),
issues AS (
    SELECT execution_date, event_id, source_system, event_date, rule_id, severity, description
    FROM (SELECT *, unnest(broken) AS rule_id FROM cleaned) JOIN built_in USING (rule_id)
),
runs AS (
    SELECT execution_date, sum(raw_rows)::BIGINT AS rows_read, count(*) AS silver_rows,
           sum(len(broken))::BIGINT AS issues_count
    FROM cleaned GROUP BY ALL
),
stored AS (SELECT * REPLACE (nullif(source_system, '') AS source_system) FROM cleaned)"""

# Reads objects.
LINE_FIELDS = """
SELECT execution_date, line_text ->> 'event_id' AS event_id,
       line_text ->> 'source_system' AS source_system,
       line_text ->> 'metric_value' AS metric_value, line_text ->> 'event_ts' AS event_ts
FROM objects"""

EVENTS_CTES = (
    f"reports AS (FROM metric_events), {TYPED_CTES}, {CLEANED_AND_ISSUES_CTES}"
)
RAW_LINES_CTES = f"{OBJECTS_AND_REJECTS_CTES}, reports AS ({LINE_FIELDS}), {TYPED_CTES}, {CLEANED_AND_ISSUES_CTES}"

# Reads metric_events.
LATEST_REPORTS_CTES = f"""
{EVENTS_CTES},
latest AS (
    SELECT event_id, source_system, metric_value, event_ts,
           count(*) OVER report AS report_rows,
           min(execution_date) OVER report AS first_execution_date
    FROM typed WHERE event_id <> '' AND source_system <> ''
    WINDOW report AS (PARTITION BY event_id, source_system)
    QUALIFY row_number() OVER (
        report ORDER BY event_ts DESC NULLS LAST, metric_value DESC NULLS LAST) = 1
)"""

# Reads silver.
HEALTH_CTES = f"""
dated AS (
    SELECT * REPLACE (nullif(source_system, '') AS source_system)
    FROM silver WHERE event_date IS NOT NULL
),
health AS (
    SELECT *, {round_sql("100e0 * negative_count / record_count")} AS issues_pct,
           {HEALTH_STATUS_EXPR} AS health_status
    FROM (
        SELECT source_system, event_date, count(*) AS record_count,
               {round_sql("avg(metric_value)")} AS avg_value,
               min(metric_value) AS min_value, max(metric_value) AS max_value,
               count(*) FILTER (metric_value < 0) AS negative_count,
               count(*) FILTER (metric_value > 1000000 OR isnan(metric_value)) AS outlier_count
        FROM dated GROUP BY source_system, event_date
    )
)"""

SILVER_CTES = f"silver AS (FROM silver_metrics), {HEALTH_CTES}"

# Reads health.
RANKED_HEALTH = """
SELECT *, row_number() OVER (
    PARTITION BY event_date
    ORDER BY health_status DESC, record_count DESC, source_system NULLS LAST)::INT AS report_rank
FROM health"""
