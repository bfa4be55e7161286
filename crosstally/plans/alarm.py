"""Alarm evaluation over stored metric points."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import alarms
from crosstally.operators.alarms import VOLUME_ALARM, Alarm
from crosstally.sources.append_once import AppendOnceTable
from crosstally.support.scratch import materialize

NOTIFICATION_SCHEMA = (
    "metric_namespace string, period_start timestamp, issues_sum double"
)


def get_notification_table(spark: SparkSession, path: str) -> AppendOnceTable:
    """Return the table of transitions into alarm, kept separate from the alerts the handler reads."""
    keys = ["period_start", "metric_namespace"]
    return AppendOnceTable(spark, path, NOTIFICATION_SCHEMA, keys, "period_start")


def evaluate_alarm(
    points: DataFrame, notification_path: str, alarm: Alarm = VOLUME_ALARM
) -> DataFrame:
    """Append any new transitions into alarm and return the state of every period."""
    period_sums = materialize(alarms.period_sums(points, alarm), "period-sums")
    notifications = alarms.notifications(period_sums, alarm).drop("period")
    get_notification_table(points.sparkSession, notification_path).append(notifications)
    return alarms.evaluate_states(period_sums, alarm)
