"""Reporting queries over the silver table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import distributions, divergence, health, sketches
from crosstally.sources import exports
from crosstally.sources.tables import read_table
from crosstally.support.scratch import new_scratch_path


def health_report(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Export and return the per-system health report for one day or all days."""
    report_df = health.rank_health(
        health.daily_health(_read_silver(spark, data_dir), day)
    )
    return exports.export_report(report_df, new_scratch_path(spark, "results"))


def export_report(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Export the health report as CSV with each day's worst systems first, and read it back."""
    health_df = health.daily_health(_read_silver(spark, data_dir), day)
    report_df = health.rank_health(health_df, worst_first=True)
    return exports.export_report(report_df, new_scratch_path(spark, "results"), "csv")


def daily_summary(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the rounded mean amount and row count per system and day."""
    health_df = health.daily_health(_read_silver(spark, data_dir), day)
    return health_df.select(*health.SOURCE_DAY, "avg_value", "record_count")


def divergence_report(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Export and return the pairs of systems whose daily means differ by more than 10."""
    pairs_df = divergence.find_divergent_pairs(
        divergence.daily_means(_read_silver(spark, data_dir), day)
    )
    return exports.export_report(
        divergence.rank_pairs(pairs_df), new_scratch_path(spark, "results")
    )


def divergence_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each divergence to negative and outlier values or to a true system mismatch."""
    return divergence.classify_causes(
        divergence.daily_means(_read_silver(spark, data_dir))
    )


def persistent_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize divergent days and their longest consecutive streak for each pair of systems."""
    return divergence.summarize_persistence(
        divergence.daily_means(_read_silver(spark, data_dir))
    )


def health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up health metrics by month and system, with subtotals and a grand total."""
    return health.monthly_rollup(_read_silver(spark, data_dir))


def health_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each system's streaks of unhealthy days, with their worst status and recovery date."""
    return health.find_incidents(health.daily_health(_read_silver(spark, data_dir)))


def health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's daily volume and mean to its baseline over the previous seven days."""
    return health.compare_to_baseline(_read_silver(spark, data_dir))


def silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a system has no data; these gaps do not appear in the health report."""
    return health.find_data_gaps(_read_silver(spark, data_dir))


def worst_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most extreme negative and outlier values per system and day."""
    return distributions.worst_values(_read_silver(spark, data_dir))


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each system's distribution of amounts."""
    return distributions.weekly_drift(_read_silver(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of amounts per system, daily and over all days."""
    return sketches.estimate_value_percentiles(_read_silver(spark, data_dir))


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_metrics")
