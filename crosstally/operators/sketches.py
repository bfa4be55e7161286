"""Approximate aggregates from mergeable sketches: one scan, shuffle size independent of row count."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
    xxhash64,
)

from crosstally.functions.fields import empty_as_null, normal_source
from crosstally.operators.distributions import filter_finite_rows
from crosstally.operators.health import SOURCE_DAY

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_value_percentiles(
    silver: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate amount percentiles per system and day, plus a per-system rollup with a null date.

    Each estimate is an observed amount whose rank is off by at most ``rank_error`` of the group size.
    """
    accuracy = math.ceil(1 / rank_error)
    quantiles = percentile_approx("metric_value", list(PERCENTILES.values()), accuracy)
    return (
        filter_finite_rows(silver)
        .groupingSets([SOURCE_DAY, ["source_system"]], *SOURCE_DAY)
        .agg(
            count("*").alias("value_count"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_distinct_events(reports: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate each system's distinct event ids, per run and cumulatively, with HyperLogLog.

    The standard error is about ``1.04 / sqrt(2 ** precision_bits)``: 0.6 percent by default.
    """
    # The sketch ignores empty strings, so hash the ids to count an empty id like any other.
    id_hash = when(col("event_id").isNotNull(), xxhash64("event_id"))
    sketch = hll_sketch_agg(id_hash, precision_bits)
    cumulative_window = Window.partitionBy("source_system").orderBy("execution_date")
    return (
        reports.groupBy(
            "execution_date", empty_as_null(normal_source()).alias("source_system")
        )
        .agg(count("*").alias("row_count"), sketch.alias("ids"))
        .withColumns(
            {
                "events_today": hll_sketch_estimate("ids"),
                "events_to_date": hll_sketch_estimate(
                    hll_union_agg("ids").over(cumulative_window)
                ),
            }
        )
        .drop("ids")
    )


def find_hot_event_ids(reports: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every id with at least ``min_share`` of a run's rows, and none with less than half that.

    A frequent-items sketch with ``20 / min_share`` counters has an error below ``min_share / 5``,
    so a threshold of ``0.75 * min_share`` satisfies both bounds. Null ids count as one id.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(20 / min_share)
    frequent_items = expr(f"approx_top_k(event_id, {top_k}, {num_counters})")
    return (
        reports.groupBy("execution_date")
        .agg(frequent_items.alias("frequent"), count("*").alias("run_rows"))
        .select(
            "execution_date",
            inline("frequent").alias("event_id", "estimated_rows"),
            "run_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("run_rows"))
    )
