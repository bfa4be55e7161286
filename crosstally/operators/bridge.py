"""Reconcile the daily totals of two systems."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, when, zeroifnull

from crosstally.functions.numbers import is_finite, round_reported


def daily_bridge(latest_reports: DataFrame, system_a: str, system_b: str) -> DataFrame:
    """Compute both systems' totals per UTC day and break their ``gap`` down into four causes.

    ``only_a`` and ``only_b`` cover events with no valid report in the other system, ``timing``
    covers events with mismatched dates, and ``amounts`` covers the rest. Each uses the same sign
    convention as the gap, ``total_a - total_b``. A report is valid if it is its system's latest
    and has a timestamp and a finite amount.
    """
    source = col("source_system")
    value = col("metric_value")
    day = col("event_date")
    is_a = source == system_a
    event_window = Window.partitionBy("event_id")
    cause = (
        when(
            count("*").over(event_window) == 1, when(is_a, "only_a").otherwise("only_b")
        )
        .when(F.min(day).over(event_window) < F.max(day).over(event_window), "timing")
        .otherwise("amounts")
    )
    signed_value = when(is_a, value).otherwise(-value)

    def sum_amounts(amount: Column, name: str) -> Column:
        return round_reported(zeroifnull(F.sum(amount))).alias(name)

    return (
        latest_reports.filter(source.isin(system_a, system_b) & is_finite(value))
        .withColumn("event_date", to_date("event_ts"))
        .filter(day.isNotNull())
        .withColumn("cause", cause)
        .groupBy(day)
        .agg(
            sum_amounts(when(is_a, value), "total_a"),
            sum_amounts(when(~is_a, value), "total_b"),
            sum_amounts(signed_value, "gap"),
            *(
                sum_amounts(when(col("cause") == name, signed_value), name)
                for name in ("only_a", "only_b", "timing", "amounts")
            ),
        )
    )
