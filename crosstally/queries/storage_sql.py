"""Expected results of the storage queries, in DuckDB SQL."""

from crosstally.queries.shared_sql import (
    HEALTH_CTES,
    EVENTS_CTES,
    SILVER_CTES,
    NEWEST_FIRST,
)

_HISTORY_CTE = """
history AS (SELECT * REPLACE (nullif(source_system, '') AS source_system) FROM silver_metrics)"""

_PARTITION_JOIN_CONDITION = """
a.source_system IS NOT DISTINCT FROM b.source_system
AND a.event_date IS NOT DISTINCT FROM b.event_date"""

SCAN_SILVER_DAY = (
    f"WITH {_HISTORY_CTE} FROM history WHERE event_date = DATE '2025-03-10'"
)

SILVER_CATALOG_SYNC = f"""
WITH {_HISTORY_CTE}
SELECT source_system, event_date,
       count(*) FILTER (event_date IS NULL OR event_date < DATE '2025-03-12') AS rows_before,
       count(*) AS row_count
FROM history GROUP BY ALL
"""

OVERWRITE_PARTITIONS = f"""
WITH {EVENTS_CTES}, {_HISTORY_CTE},
counts AS (
    SELECT source_system, event_date, count(*) FILTER (execution_date IS NULL) AS rows_before,
           count(execution_date) AS run_rows
    FROM (
        FROM history UNION ALL BY NAME
        FROM stored WHERE execution_date = (SELECT min(execution_date) FROM metric_events)
    ) GROUP BY ALL
)
SELECT source_system, event_date, rows_before, if(run_rows = 0, rows_before, run_rows) AS row_count,
       CASE WHEN run_rows = 0 THEN 'kept' WHEN rows_before = 0 THEN 'added'
            ELSE 'replaced' END AS outcome
FROM counts
"""

OVERWRITE_LOSS_PREVIEW = f"""
WITH {EVENTS_CTES}, {_HISTORY_CTE},
incoming AS (
    SELECT execution_date, source_system, event_date, count(*) AS incoming_rows,
           list(event_id) AS ids
    FROM stored GROUP BY ALL
)
SELECT a.execution_date, a.source_system, a.event_date, incoming_rows, count(*) AS stored_rows,
       count(*) FILTER (b.event_id IS NULL OR NOT list_contains(ids, b.event_id)) AS lost_rows
FROM incoming AS a JOIN history AS b ON {_PARTITION_JOIN_CONDITION} GROUP BY ALL
"""

SOURCE_RERUN = f"""
WITH {EVENTS_CTES},
rerun AS (
    SELECT *, event_ts::DATE AS event_date FROM typed WHERE source_system = 'crm'
    QUALIFY row_number() OVER (PARTITION BY execution_date, event_id ORDER BY {NEWEST_FIRST}) = 1
)
SELECT execution_date, source_system, event_date,
       count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (is_stored) AS rows_after
FROM (
    SELECT *, true AS was_stored, source_system IS DISTINCT FROM 'crm' AS is_stored FROM stored
    UNION ALL BY NAME SELECT *, false AS was_stored, true AS is_stored FROM rerun
) GROUP BY ALL
"""

SILVER_UPSERT = f"""
WITH {EVENTS_CTES}, {_HISTORY_CTE}
SELECT event_id, source_system, metric_value, event_ts, event_date, execution_date
FROM (FROM history UNION ALL BY NAME FROM stored) WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts DESC NULLS LAST, execution_date DESC NULLS LAST,
             source_system NULLS LAST, metric_value DESC NULLS LAST) = 1
"""

INCREMENTAL_HEALTH_REFRESH = f"""
WITH {EVENTS_CTES},
earlier AS (WITH {SILVER_CTES} FROM health),
silver AS (FROM silver_metrics UNION ALL BY NAME FROM stored), {HEALTH_CTES}
SELECT source_system, event_date, record_count, avg_value, negative_count, outlier_count,
       health_status,
       (SELECT b.health_status FROM earlier AS b WHERE {_PARTITION_JOIN_CONDITION}) AS previous_status,
       EXISTS (FROM stored AS b WHERE {_PARTITION_JOIN_CONDITION}) AS refreshed
FROM health AS a
"""
