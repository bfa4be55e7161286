"""Alarm and dashboard queries over metric data points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import alarms, metrics
from crosstally.plans.alarm import evaluate_alarm
from crosstally.sources.tables import read_table
from crosstally.support.scratch import new_scratch_path


def alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum issue counts per non-empty five-minute period and flag threshold breaches."""
    return alarms.windows(alarms.period_sums(_read_points(spark, data_dir)))


def alarm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each five-minute period's state and store a notification per transition to ALARM."""
    return evaluate_alarm(
        _read_points(spark, data_dir), new_scratch_path(spark, "notifications")
    )


def configured_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm's episodes, using its configured period, threshold and evaluation periods."""
    configs_df = read_table(spark, data_dir, "alarm_configs")
    return alarms.configured_episodes(_read_points(spark, data_dir), configs_df)


def alarm_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing sources for each breaching period."""
    return alarms.top_contributors(_read_points(spark, data_dir))


def alarms_missed_by_late_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods with late-arriving points and flag breaches the live alarm missed."""
    return alarms.find_late_point_periods(_read_points(spark, data_dir))


def alarm_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (250, 500, 1000, 2000, 5000),
    evaluation_periods: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Count how often the alarm would have fired per threshold and number of evaluation periods."""
    return alarms.backtest(
        alarms.period_sums(_read_points(spark, data_dir)),
        thresholds,
        evaluation_periods,
    )


def metric_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics for each metric by source and severity."""
    return metrics.compute_hourly_statistics(_read_points(spark, data_dir))


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")
