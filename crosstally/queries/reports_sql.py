"""Expected results of the report queries, in DuckDB SQL."""

from crosstally.queries.shared_sql import (
    SILVER_CTES,
    RANKED_HEALTH,
    HEALTH_STATUS_EXPR,
    round_sql,
)

_SYSTEM_PAIRS_CTES = f"""
{SILVER_CTES},
compared AS (
    SELECT event_date, a.source_system AS system_a, b.source_system AS system_b,
           a.avg_value AS avg_a, b.avg_value AS avg_b, abs(avg_a - avg_b) AS absolute_diff
    FROM health AS a JOIN health AS b USING (event_date)
    WHERE a.source_system < b.source_system AND isfinite(a.avg_value) AND isfinite(b.avg_value)
),
divergent AS (
    SELECT *, {round_sql("100 * absolute_diff / nullif(avg_a, 0)")} AS pct_diff
    FROM compared WHERE absolute_diff > 10
)"""

HEALTH_REPORT = f"WITH {SILVER_CTES} {RANKED_HEALTH}"

EXPORT_REPORT = f"""
WITH {SILVER_CTES}
SELECT *, row_number() OVER (
    PARTITION BY event_date
    ORDER BY list_position(['CRITICAL', 'WARNING', 'OK'], health_status), record_count DESC,
             source_system NULLS LAST)::INT AS report_rank
FROM health
"""

DAILY_SUMMARY = f"""
WITH {SILVER_CTES} SELECT source_system, event_date, avg_value, record_count FROM health
"""

DIVERGENCE_REPORT = f"""
WITH {_SYSTEM_PAIRS_CTES}
SELECT *, row_number() OVER (
    PARTITION BY event_date
    ORDER BY pct_diff DESC NULLS LAST, system_a, system_b)::INT AS report_rank
FROM divergent
"""

DIVERGENCE_CAUSES = f"""
WITH {_SYSTEM_PAIRS_CTES},
valid AS (
    SELECT source_system, event_date, {round_sql("avg(metric_value)")} AS mean
    FROM dated WHERE metric_value BETWEEN 0 AND 1000000 GROUP BY source_system, event_date
)
SELECT pair.event_date, system_a, system_b, absolute_diff, a.mean AS valid_avg_a,
       b.mean AS valid_avg_b, abs(a.mean - b.mean) AS valid_diff,
       CASE WHEN valid_diff IS NULL THEN 'no_valid_values' WHEN valid_diff > 10 THEN 'real_gap'
            ELSE 'bad_values' END AS cause
FROM divergent AS pair
LEFT JOIN valid AS a ON a.event_date = pair.event_date AND a.source_system = system_a
LEFT JOIN valid AS b ON b.event_date = pair.event_date AND b.source_system = system_b
"""

PERSISTENT_DIVERGENCE = f"""
WITH {_SYSTEM_PAIRS_CTES},
longest AS (
    SELECT system_a, system_b, count(*) AS longest_streak, min(event_date) AS streak_start
    FROM (
        SELECT *, event_date - row_number() OVER (
            PARTITION BY system_a, system_b ORDER BY event_date)::INT AS streak
        FROM divergent
    ) GROUP BY system_a, system_b, streak
    QUALIFY row_number() OVER (
        PARTITION BY system_a, system_b ORDER BY longest_streak DESC, streak_start) = 1
)
SELECT system_a, system_b, count(*) AS days_compared,
       count(*) FILTER (absolute_diff > 10) AS days_divergent, longest_streak, streak_start,
       max(absolute_diff) AS max_diff
FROM compared JOIN longest USING (system_a, system_b) GROUP BY ALL
"""

HEALTH_ROLLUP = f"""
WITH {SILVER_CTES},
levels AS (
    SELECT CASE grouping(source_system, month_start) WHEN 0 THEN 'source_month'
               WHEN 1 THEN 'source' WHEN 2 THEN 'month' ELSE 'total' END AS report_level,
           source_system, month_start, count(*) AS record_count,
           {round_sql("avg(metric_value) FILTER (isfinite(metric_value))")} AS finite_avg,
           count(*) FILTER (metric_value < 0) AS negative_count,
           count(*) FILTER (metric_value > 1000000 OR isnan(metric_value)) AS outlier_count
    FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM dated)
    GROUP BY CUBE (source_system, month_start)
)
SELECT *, {round_sql("100e0 * negative_count / record_count")} AS issues_pct,
       {HEALTH_STATUS_EXPR} AS health_status
FROM levels WHERE record_count > 0
"""

HEALTH_INCIDENTS = f"""
WITH {SILVER_CTES},
incidents AS (
    SELECT source_system, min(event_date) AS first_date, max(event_date) AS last_date,
           count(*) AS incident_days, min(health_status) AS worst_status,
           sum(record_count)::BIGINT AS record_count, sum(negative_count)::BIGINT AS negative_count
    FROM (
        SELECT *, event_date - row_number() OVER (
            PARTITION BY source_system ORDER BY event_date)::INT AS incident
        FROM health WHERE health_status <> 'OK'
    ) GROUP BY source_system, incident
)
SELECT *, (
    SELECT min(event_date) FROM health
    WHERE health.source_system IS NOT DISTINCT FROM incidents.source_system
      AND health_status = 'OK' AND event_date > last_date) AS recovered_on
FROM incidents
"""

HEALTH_TREND = f"""
WITH {SILVER_CTES},
compared AS (
    SELECT today.source_system, today.event_date, record_count,
           dated.event_date = today.event_date AS is_today,
           if(isfinite(metric_value), metric_value, NULL) AS amount
    FROM health AS today JOIN dated
      ON dated.source_system IS NOT DISTINCT FROM today.source_system
     AND dated.event_date BETWEEN today.event_date - 7 AND today.event_date
)
SELECT source_system, event_date, record_count,
       {round_sql("avg(amount) FILTER (is_today)")} AS finite_avg,
       count(*) FILTER (NOT is_today) / 7 AS baseline_count,
       {round_sql("avg(amount) FILTER (NOT is_today)")} AS baseline_avg,
       record_count / nullif(baseline_count, 0) AS count_ratio
FROM compared GROUP BY source_system, event_date, record_count
"""

SILENT_SOURCES = """
WITH known AS (
    SELECT DISTINCT source_system, event_date,
           (SELECT max(processed_at)::DATE - 1 FROM silver_metrics) AS cut_off
    FROM silver_metrics WHERE source_system <> ''
),
silent AS (
    SELECT source_system,
           unnest(generate_series(min(event_date), cut_off, INTERVAL 1 DAY))::DATE AS event_date,
           cut_off
    FROM known GROUP BY source_system, cut_off
    EXCEPT FROM known
)
SELECT source_system, min(event_date) AS gap_start, max(event_date) AS gap_end,
       count(*)::INT AS silent_days, bool_or(event_date = cut_off) AS still_silent
FROM (
    SELECT *, event_date - row_number() OVER (
        PARTITION BY source_system ORDER BY event_date)::INT AS gap
    FROM silent
) GROUP BY source_system, gap
"""

WORST_VALUES = f"""
WITH {SILVER_CTES}
SELECT source_system, event_date, if(metric_value < 0, 'VAL_001', 'VAL_004') AS rule_id,
       row_number() OVER (
           flagged ORDER BY abs(metric_value) DESC, event_id NULLS LAST)::INT AS value_rank,
       event_id, metric_value, count(*) OVER flagged AS flagged_rows
FROM dated WHERE isfinite(metric_value) AND metric_value NOT BETWEEN 0 AND 1000000
WINDOW flagged AS (PARTITION BY source_system, event_date, metric_value < 0)
QUALIFY value_rank <= 5
"""

VALUE_DRIFT = f"""
WITH {SILVER_CTES},
weekly AS (
    SELECT source_system, date_trunc('week', event_date)::DATE AS week_start, metric_value
    FROM dated WHERE source_system IS NOT NULL AND isfinite(metric_value)
),
shares AS (
    SELECT source_system, week_start,
           (sum(own) OVER week)::BIGINT AS value_count,
           (sum(1 - own) OVER week)::BIGINT AS previous_count,
           sum(own) OVER (week ORDER BY metric_value) / value_count AS share,
           sum(1 - own) OVER (week ORDER BY metric_value) / previous_count AS previous_share
    FROM (
        SELECT *, 1 AS own FROM weekly
        UNION ALL SELECT * REPLACE (week_start + 7 AS week_start), 0 FROM weekly
    ) WINDOW week AS (PARTITION BY source_system, week_start)
)
SELECT source_system, week_start, value_count, previous_count,
       max(abs(share - previous_share)) AS ks_distance
FROM shares WHERE value_count > 0 AND previous_count > 0 GROUP BY ALL
"""
