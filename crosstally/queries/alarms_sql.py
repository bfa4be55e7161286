"""DuckDB reference SQL for the alarm queries."""

POINTS_AND_SUMS_CTES = """
points AS (
    SELECT *,
           list_filter(dimensions, lambda d: d.dim_name = 'SourceSystem')[1].dim_value
               AS source_system,
           list_filter(dimensions, lambda d: d.dim_name = 'Severity')[1].dim_value AS severity
    FROM metric_points WHERE isfinite(point_value)
),
watched AS (
    SELECT *, to_timestamp(floor(epoch(point_ts) / 300) * 300) AS period_start,
           arrived_at > period_start + INTERVAL 15 MINUTE AS late
    FROM points WHERE metric_name = 'IssuesCount'
),
sums AS (
    SELECT metric_namespace, period_start, period_start + INTERVAL 5 MINUTE AS period_end,
           count(*) AS point_count, sum(point_value) AS issues_sum,
           sum(point_value) > 500 AS breached
    FROM watched GROUP BY metric_namespace, period_start
)"""

ALARM_WINDOWS = f"WITH {POINTS_AND_SUMS_CTES} FROM sums"

ALARM_STATES = f"""
WITH {POINTS_AND_SUMS_CTES},
grid AS (
    SELECT metric_namespace, unnest(generate_series(
        min(period_start), max(period_start), INTERVAL 5 MINUTE)) AS period_start
    FROM sums GROUP BY metric_namespace
)
SELECT metric_namespace, period_start, issues_sum, if(breached, 'ALARM', 'OK') AS alarm_state,
       alarm_state = 'ALARM' AND lag(alarm_state, 1, 'OK') OVER (
           PARTITION BY metric_namespace ORDER BY period_start) = 'OK' AS notify
FROM grid LEFT JOIN sums USING (metric_namespace, period_start)
"""

CONFIGURED_ALARM_EPISODES = f"""
WITH {POINTS_AND_SUMS_CTES},
breaches AS (
    SELECT alarm_name, period_seconds, evaluation_periods,
           floor(epoch(point_ts) / period_seconds)::BIGINT AS number, sum(point_value) AS total
    FROM points JOIN alarm_configs AS config USING (metric_namespace, metric_name)
    WHERE (config.source_system IS NULL OR config.source_system = points.source_system)
      AND period_seconds >= 1 AND evaluation_periods >= 1
    GROUP BY ALL HAVING total > max(threshold)
),
raised AS (
    FROM breaches QUALIFY count(*) OVER (
        PARTITION BY alarm_name ORDER BY number
        RANGE BETWEEN evaluation_periods - 1 PRECEDING AND CURRENT ROW) = evaluation_periods
)
SELECT alarm_name, to_timestamp(min(number) * period_seconds) AS episode_start,
       to_timestamp((max(number) + 1) * period_seconds) AS episode_end,
       count(*) AS periods, max(total) AS peak_sum
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY alarm_name ORDER BY number) AS episode
    FROM raised
) GROUP BY alarm_name, period_seconds, episode
"""

ALARM_CONTRIBUTORS = f"""
WITH {POINTS_AND_SUMS_CTES},
sources AS (
    SELECT metric_namespace, period_start, source_system, sum(point_value) AS source_sum
    FROM watched GROUP BY ALL
)
SELECT metric_namespace, period_start,
       row_number() OVER (
           PARTITION BY metric_namespace, period_start
           ORDER BY source_sum DESC, source_system NULLS LAST)::INT AS source_rank,
       source_system, source_sum, issues_sum, source_sum / issues_sum AS source_share
FROM sources JOIN sums USING (metric_namespace, period_start)
WHERE breached QUALIFY source_rank <= 3
"""

ALARMS_MISSED_BY_LATE_POINTS = f"""
WITH {POINTS_AND_SUMS_CTES}
SELECT metric_namespace, period_start, count(*) FILTER (late) AS late_points,
       coalesce(sum(point_value) FILTER (NOT late), 0) AS on_time_sum,
       sum(point_value) AS final_sum, final_sum > 500 AND on_time_sum <= 500 AS missed_breach,
       max(arrived_at) AS complete_at
FROM watched GROUP BY metric_namespace, period_start HAVING late_points > 0
"""

ALARM_BACKTEST = f"""
WITH {POINTS_AND_SUMS_CTES},
tried AS (
    SELECT *, unnest([1, 2, 3]) AS evaluation_periods,
           epoch(period_start)::BIGINT // 300 AS number
    FROM (SELECT *, unnest([250, 500, 1000, 2000, 5000])::DOUBLE AS threshold FROM sums)
),
states AS (
    SELECT *, count(*) FILTER (issues_sum > threshold) OVER (
        PARTITION BY metric_namespace, threshold, evaluation_periods ORDER BY number
        RANGE evaluation_periods - 1 PRECEDING) = evaluation_periods AS raised
    FROM tried
),
episodes AS (
    SELECT metric_namespace, threshold, evaluation_periods, count(*) FILTER (raised) AS periods
    FROM (
        SELECT *, number - row_number() OVER (
            PARTITION BY metric_namespace, threshold, evaluation_periods, raised
            ORDER BY number) AS episode
        FROM states
    ) GROUP BY metric_namespace, threshold, evaluation_periods, episode
)
SELECT metric_namespace, threshold, evaluation_periods,
       count(*) FILTER (periods > 0) AS notifications, sum(periods)::BIGINT AS periods_in_alarm,
       max(periods) AS longest_episode
FROM episodes GROUP BY ALL
"""

METRIC_DASHBOARD = f"""
WITH {POINTS_AND_SUMS_CTES}
SELECT metric_namespace, metric_name, source_system, severity,
       date_trunc('hour', point_ts) AS hour_start, count(*) AS sample_count,
       sum(point_value) AS value_sum, min(point_value) AS value_min,
       max(point_value) AS value_max, avg(point_value) AS value_avg
FROM points GROUP BY ALL
"""
