"""Extreme values and distribution drift in each system's amounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    row_number,
    trunc,
    when,
)

from crosstally.functions.numbers import OUTLIER_LIMIT, is_finite
from crosstally.operators.health import SOURCE_DAY, filter_dated_rows
from crosstally.operators.ordered import with_bucketed_window, with_stretches
from crosstally.operators.rules import NEGATIVE_VALUE, OUTLIER_VALUE
from crosstally.support.frames import join_null_safe
from crosstally.support.scratch import materialize
from crosstally.support.sizing import broadcast_if_small


def filter_finite_rows(silver: DataFrame) -> DataFrame:
    """Keep rows with an event date and a finite amount, normalizing empty sources to null."""
    return filter_dated_rows(silver).filter(is_finite(col("metric_value")))


def worst_values(silver: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` most extreme negatives and outliers per system and day.

    Spark keeps only ``top`` rows per group in each task before the shuffle.
    """
    value = col("metric_value")
    keys = [*SOURCE_DAY, "rule_id"]
    rule_id = when(value < 0, NEGATIVE_VALUE.rule_id).otherwise(OUTLIER_VALUE.rule_id)
    flagged = (
        filter_finite_rows(silver)
        .filter((value < 0) | (value > OUTLIER_LIMIT))
        .withColumn("rule_id", rule_id)
    )
    window = Window.partitionBy(*keys).orderBy(
        F.abs(value).desc(), asc_nulls_last("event_id")
    )
    ranked = flagged.withColumn("value_rank", row_number().over(window))
    totals = flagged.groupBy(*keys).agg(count("*").alias("flagged_rows"))
    return join_null_safe(ranked.filter(col("value_rank") <= top), totals, keys).select(
        *keys, "value_rank", "event_id", "metric_value", "flagged_rows"
    )


def weekly_drift(silver: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each system's consecutive weeks.

    Rows are first aggregated to counts per amount. Both cumulative distributions are then
    computed over range buckets, so even the largest system's week is spread across many tasks.
    """
    keys = ["source_system", "week_start"]
    is_previous = col("is_previous")
    monday = trunc("event_date", "week")
    value_counts = (
        filter_finite_rows(silver)
        .filter("source_system IS NOT NULL")
        .withColumn("is_previous", explode(lit([False, True])))
        .withColumn(
            "week_start", when(is_previous, date_add(monday, 7)).otherwise(monday)
        )
        .groupBy(*keys, "metric_value")
        .agg(
            count_if(~is_previous).alias("current"),
            count_if(is_previous).alias("previous"),
        )
        .transform(with_stretches, keys, "metric_value")
    )
    sample_sizes = materialize(
        value_counts.groupBy(*keys)
        .agg(
            F.sum("current").alias("value_count"),
            F.sum("previous").alias("previous_count"),
        )
        .filter("value_count > 0 AND previous_count > 0"),
        "week-sizes",
    )
    prefix_sums = {"current_below": col("current"), "previous_below": col("previous")}
    distance = expr(
        "abs(current_below / value_count - previous_below / previous_count)"
    )
    return (
        with_bucketed_window(value_counts, keys, "metric_value", sum_before=prefix_sums)
        .join(broadcast_if_small(sample_sizes), keys)
        .groupBy(*keys, "value_count", "previous_count")
        .agg(F.max(distance).alias("ks_distance"))
    )
