"""DuckDB reference SQL for the estimates with deterministic results.

Iterative algorithms are unrolled into separate CTEs for each step.
"""

from crosstally.queries.shared_sql import (
    EVENTS_CTES,
    SILVER_CTES,
    LATEST_REPORTS_CTES,
    round_sql,
)

LEARNED_VALUE_LIMITS = f"""
WITH {EVENTS_CTES},
limits AS (
    SELECT source_system,
           exp(avg(ln(metric_value)) - 3 * stddev_samp(ln(metric_value))) AS lower_limit,
           exp(avg(ln(metric_value)) + 3 * stddev_samp(ln(metric_value))) AS upper_limit
    FROM silver_metrics WHERE source_system <> '' AND metric_value > 0 AND metric_value <= 1000000
    GROUP BY source_system HAVING count(*) >= 30 AND count(DISTINCT metric_value) > 1
)
SELECT execution_date, event_id, source_system, metric_value, lower_limit, upper_limit,
       if(metric_value < lower_limit, 'low', 'high') AS side
FROM cleaned JOIN limits USING (source_system)
WHERE isfinite(metric_value) AND metric_value NOT BETWEEN lower_limit AND upper_limit
"""

_CLIPPING_STEP = """
kept_{step} AS MATERIALIZED (
    SELECT * REPLACE (if(abs(amount - avg(amount) OVER day) > 3 * stddev_samp(amount) OVER day
                         AND min(amount) OVER day < max(amount) OVER day
                         AND removed_in IS NULL, {step}, removed_in) AS removed_in)
    FROM kept_{before} WINDOW day AS (PARTITION BY source_system, event_date, removed_in)
)"""

_REWEIGHTING_STEP = """
agreed_{step} AS MATERIALIZED (
    SELECT event_id, count(*) AS systems, sum(weight * amount) / sum(weight) AS consensus_value
    FROM shared JOIN weights_{before} USING (source_system) GROUP BY ALL
),
weights_{step} AS MATERIALIZED (
    SELECT source_system,
           1 / (0.01 + avg(abs(amount - consensus_value) / (amount + consensus_value))) AS weight
    FROM shared JOIN agreed_{step} USING (event_id) GROUP BY ALL
)"""

_ALTERNATING_FIT_STEP = """
levels_{step} AS MATERIALIZED (
    SELECT event_id, avg(ln(amount) - bias) AS level
    FROM shared JOIN offsets_{before} USING (source_system) GROUP BY ALL
),
offsets_{step} AS MATERIALIZED (
    SELECT source_system, count(*) AS reports, avg(ln(amount) - level) AS bias
    FROM shared JOIN levels_{step} USING (event_id) GROUP BY ALL
)"""

_SHARED_EVENTS_CTES = f"""
{LATEST_REPORTS_CTES},
shared AS MATERIALIZED (
    SELECT event_id, source_system, metric_value AS amount FROM latest
    WHERE metric_value > 0 AND metric_value <= 1000000
    QUALIFY count(*) OVER (PARTITION BY event_id) >= 2
)"""


def _unroll_iterations(template: str, num_iterations: int) -> str:
    return ",".join(
        template.format(step=i + 1, before=i) for i in range(num_iterations)
    )


CLIPPED_DAILY_MEANS = f"""
WITH {SILVER_CTES},
kept_0 AS (
    SELECT source_system, event_date, metric_value AS amount, NULL::INT AS removed_in
    FROM dated WHERE isfinite(metric_value)
), {_unroll_iterations(_CLIPPING_STEP, 10)}
SELECT source_system, event_date, count(*) AS value_count, count(kept) AS kept_count,
       count(DISTINCT removed_in)::INT AS rounds, {round_sql("avg(kept)")} AS clipped_mean,
       min(kept) AS kept_min, max(kept) AS kept_max
FROM (SELECT *, if(removed_in IS NULL, amount, NULL) AS kept FROM kept_10)
GROUP BY source_system, event_date
"""

CONSENSUS_VALUES = f"""
WITH {_SHARED_EVENTS_CTES}, weights_0 AS (SELECT DISTINCT source_system, 1e0 AS weight FROM shared),
{_unroll_iterations(_REWEIGHTING_STEP, 10)}
FROM agreed_10
"""

SOURCE_SCALE_FACTORS = f"""
WITH {_SHARED_EVENTS_CTES}, offsets_0 AS (SELECT DISTINCT source_system, 0e0 AS bias FROM shared),
{_unroll_iterations(_ALTERNATING_FIT_STEP, 20)}
SELECT source_system, reports, exp(bias) AS scale_factor FROM offsets_20
"""
