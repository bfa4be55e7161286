"""Detect pairs of systems whose daily means diverge.

Rows are aggregated to one mean per system and day before the self-join, so the cost of the
pairwise comparison is independent of the input row count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from crosstally.functions.numbers import (
    OUTLIER_LIMIT,
    is_finite,
    percent,
    round_reported,
)
from crosstally.operators.health import SOURCE_DAY, filter_dated_rows
from crosstally.operators.ordered import streak_id
from crosstally.support.scratch import materialize

# Two means diverge if their absolute difference exceeds this, in the same unit as the amounts.
TOLERANCE = 10.0

PAIR = ("system_a", "system_b")


def daily_means(silver: DataFrame, day: date | None = None) -> DataFrame:
    """Compute rounded means of all values and of valid values per non-null system and day."""
    value = col("metric_value")
    valid_value = when(value.between(0, OUTLIER_LIMIT), value)
    return (
        filter_dated_rows(silver, day)
        .filter("source_system IS NOT NULL")
        .groupBy(*SOURCE_DAY)
        .agg(
            round_reported(avg(value)).alias("avg"),
            round_reported(avg(valid_value)).alias("valid_avg"),
        )
    )


def find_divergent_pairs(means: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Find each day's system pairs whose finite means differ by more than ``tolerance``.

    ``pct_diff`` is relative to the system whose name sorts first and has the sign of its mean.
    """
    return _join_divergent_pairs(means.drop("valid_avg"), tolerance).select(
        "event_date",
        *PAIR,
        "avg_a",
        "avg_b",
        "absolute_diff",
        round_reported(percent(col("absolute_diff"), col("avg_a"))).alias("pct_diff"),
    )


def rank_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``report_rank``, ranking each date's pairs by ``pct_diff`` descending."""
    window = Window.partitionBy("event_date").orderBy(
        desc_nulls_last("pct_diff"), *PAIR
    )
    return pairs.withColumn("report_rank", row_number().over(window))


def classify_causes(means: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Classify each divergence by whether it remains after excluding negatives and outliers."""
    valid_diff = F.abs(col("valid_avg_a") - col("valid_avg_b"))
    cause = (
        when(valid_diff.isNull(), "no_valid_values")
        .when(valid_diff > tolerance, "real_gap")
        .otherwise("bad_values")
    )
    return _join_divergent_pairs(means, tolerance).select(
        "event_date",
        *PAIR,
        "absolute_diff",
        "valid_avg_a",
        "valid_avg_b",
        valid_diff.alias("valid_diff"),
        cause.alias("cause"),
    )


def summarize_persistence(means: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Count divergent days and find the longest streak for each pair that ever diverged."""
    means = materialize(
        _filter_finite_means(means).select(*SOURCE_DAY, "avg"), "daily-means"
    )
    longest_then_earliest = struct(-col("days"), "first_day")
    pair_stats = (
        _join_divergent_pairs(means, tolerance)
        .withColumn("streak", streak_id(PAIR, unix_date("event_date")))
        .groupBy(*PAIR, "streak")
        .agg(
            count("*").alias("days"),
            F.min("event_date").alias("first_day"),
            F.max("absolute_diff").alias("max_diff"),
        )
        .groupBy(*PAIR)
        .agg(
            F.sum("days").alias("days_divergent"),
            F.max("days").alias("longest_streak"),
            min_by("first_day", longest_then_earliest).alias("streak_start"),
            F.max("max_diff").alias("max_diff"),
        )
    )
    stat_cols = [name for name in pair_stats.columns if name not in PAIR]
    return (
        pair_stats.join(_rename_for_side(means, "a"), "system_a")
        .join(_rename_for_side(means, "b"), ["system_b", "event_date"], "semi")
        .groupBy(*PAIR, *stat_cols)
        .agg(count("*").alias("days_compared"))
        .select(*PAIR, "days_compared", *stat_cols)
    )


def _join_divergent_pairs(means: DataFrame, tolerance: float) -> DataFrame:
    means = _filter_finite_means(means)
    return (
        _rename_for_side(means, "a")
        .join(_rename_for_side(means, "b"), "event_date")
        .withColumn("absolute_diff", F.abs(col("avg_a") - col("avg_b")))
        .filter(
            (col("system_a") < col("system_b")) & (col("absolute_diff") > tolerance)
        )
    )


def _filter_finite_means(means: DataFrame) -> DataFrame:
    return means.filter(is_finite(col("avg")))


def _rename_for_side(means: DataFrame, side: str) -> DataFrame:
    return means.withColumnsRenamed(
        {
            "source_system": f"system_{side}",
            "avg": f"avg_{side}",
            "valid_avg": f"valid_avg_{side}",
        }
    )
