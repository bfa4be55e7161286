"""Threshold alarms on aggregated metric points.

Points are summed per period before any sort. A window partition then holds one row per breaching
period, about 100,000 for a year of five-minute periods, regardless of the number of points.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from crosstally.functions import periods
from crosstally.functions.numbers import is_finite
from crosstally.operators.metrics import get_dimension, filter_finite_points
from crosstally.operators.ordered import streak_id
from crosstally.operators.reactions import ISSUES_METRIC
from crosstally.support.sizing import broadcast_if_small

NAMESPACE_PERIOD = ["metric_namespace", "period"]

# Generate the period spine in blocks so an outlier timestamp (e.g. 1970) can't create a huge array.
_PERIODS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Alarm:
    """An alarm on one metric, evaluated per namespace across all dimensions.

    It fires once ``evaluation_periods`` consecutive periods each sum to more than ``threshold``;
    an empty period does not breach. In streaming, a period closes ``grace_seconds`` after its end.
    """

    metric_name: str = ISSUES_METRIC
    period_seconds: int = 300
    threshold: float = 500.0
    evaluation_periods: int = 1
    grace_seconds: int = 600

    def __post_init__(self) -> None:
        if self.period_seconds < 1 or self.evaluation_periods < 1:
            raise ValueError("period_seconds and evaluation_periods must be at least 1")

    def watches(self) -> Column:
        """Return a predicate matching finite points of this alarm's metric."""
        return (col("metric_name") == self.metric_name) & is_finite(col("point_value"))

    def period(self) -> Column:
        """Return the period index of a point's timestamp."""
        return periods.period_index("point_ts", self.period_seconds)

    def start_of(self, period: Column) -> Column:
        """Return the start timestamp for a period index."""
        return periods.period_start(period, self.period_seconds)

    def deadline_of(self, period: Column) -> Column:
        """Return the latest on-time arrival timestamp for a period index."""
        return timestamp_seconds(
            (period + 1) * self.period_seconds + self.grace_seconds
        )


VOLUME_ALARM = Alarm()


def period_sums(points: DataFrame, alarm: Alarm = VOLUME_ALARM) -> DataFrame:
    """Count and sum the alarm's points per namespace and non-empty period."""
    return (
        _filter_alarm_points(points, alarm)
        .groupBy(*NAMESPACE_PERIOD)
        .agg(
            F.count("*").alias("point_count"), F.sum("point_value").alias("issues_sum")
        )
    )


def windows(sums: DataFrame, alarm: Alarm = VOLUME_ALARM) -> DataFrame:
    """Return period sums with start and end timestamps and a breach flag."""
    period = col("period")
    return sums.select(
        "metric_namespace",
        alarm.start_of(period).alias("period_start"),
        alarm.start_of(period + 1).alias("period_end"),
        "point_count",
        "issues_sum",
        (col("issues_sum") > alarm.threshold).alias("breached"),
    )


def periods_in_alarm(sums: DataFrame, alarm: Alarm = VOLUME_ALARM) -> DataFrame:
    """Return the period sums in the ALARM state; ``notify`` flags each transition into it."""
    period = col("period")
    breach_window = Window.partitionBy("metric_namespace").orderBy(period)

    def follows_breaches(count: int) -> Column:
        return lag(period, count).over(breach_window).eqNullSafe(period - count)

    required = alarm.evaluation_periods
    return (
        sums.filter(col("issues_sum") > alarm.threshold)
        .withColumns(
            {
                "raised": follows_breaches(required - 1),
                "notify": ~follows_breaches(required),
            }
        )
        .filter("raised")
        .drop("raised")
    )


def notifications(sums: DataFrame, alarm: Alarm = VOLUME_ALARM) -> DataFrame:
    """Return one row per transition into the ALARM state."""
    period_start = alarm.start_of(col("period")).alias("period_start")
    transitions = periods_in_alarm(sums, alarm).filter("notify")
    return transitions.select(*NAMESPACE_PERIOD, period_start, "issues_sum")


def evaluate_states(sums: DataFrame, alarm: Alarm = VOLUME_ALARM) -> DataFrame:
    """Return the state of every period, empty or not, from a namespace's first to last point."""
    alarm_periods = periods_in_alarm(sums, alarm).select(*NAMESPACE_PERIOD, "notify")
    return (
        _build_period_spine(sums)
        .join(sums, NAMESPACE_PERIOD, "left")
        .join(alarm_periods, NAMESPACE_PERIOD, "left")
        .select(
            "metric_namespace",
            alarm.start_of(col("period")).alias("period_start"),
            "issues_sum",
            when(col("notify").isNull(), "OK").otherwise("ALARM").alias("alarm_state"),
            coalesce("notify", lit(False)).alias("notify"),
        )
    )


def top_contributors(
    points: DataFrame, alarm: Alarm = VOLUME_ALARM, top: int = 3
) -> DataFrame:
    """Return the ``top`` sources with the largest sums in each breaching period."""
    period_window = Window.partitionBy(*NAMESPACE_PERIOD)
    rank_window = period_window.orderBy(
        desc("source_sum"), asc_nulls_last("source_system")
    )
    return (
        _filter_alarm_points(points, alarm)
        .groupBy(
            *NAMESPACE_PERIOD, get_dimension("SourceSystem").alias("source_system")
        )
        .agg(F.sum("point_value").alias("source_sum"))
        .withColumn("source_rank", row_number().over(rank_window))
        .withColumn("issues_sum", F.sum("source_sum").over(period_window))
        .filter((col("issues_sum") > alarm.threshold) & (col("source_rank") <= top))
        .select(
            "metric_namespace",
            alarm.start_of(col("period")).alias("period_start"),
            "source_rank",
            "source_system",
            "source_sum",
            "issues_sum",
            try_divide("source_sum", "issues_sum").alias("source_share"),
        )
    )


def find_late_point_periods(
    points: DataFrame, alarm: Alarm = VOLUME_ALARM
) -> DataFrame:
    """Find periods with late-arriving points and flag any breach missed as a result."""
    is_late = col("arrived_at") > alarm.deadline_of(col("period"))
    on_time_sum = F.sum(when(is_late, 0.0).otherwise(col("point_value")))
    final_sum = F.sum("point_value")
    missed_breach = (final_sum > alarm.threshold) & (on_time_sum <= alarm.threshold)
    return (
        _filter_alarm_points(points, alarm)
        .groupBy(
            "metric_namespace", alarm.start_of(col("period")).alias("period_start")
        )
        .agg(
            count_if(is_late).alias("late_points"),
            on_time_sum.alias("on_time_sum"),
            final_sum.alias("final_sum"),
            missed_breach.alias("missed_breach"),
            F.max("arrived_at").alias("complete_at"),
        )
        .filter("late_points > 0")
    )


def configured_episodes(points: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute episodes for all alarms in a configuration table in a single scan of the points."""
    period = col("period")
    seconds = col("period_seconds")
    source = col("source_system")
    valid_configs = configs.filter("period_seconds >= 1 AND evaluation_periods >= 1")
    streak_window = Window.partitionBy("alarm_name", "streak").orderBy(period)
    return (
        filter_finite_points(points)
        .withColumn("point_source", get_dimension("SourceSystem"))
        .join(broadcast_if_small(valid_configs), ["metric_namespace", "metric_name"])
        .filter(source.isNull() | (source == col("point_source")))
        .withColumn("period", periods.period_index("point_ts", seconds))
        .groupBy("alarm_name", seconds, "threshold", "evaluation_periods", period)
        .agg(F.sum("point_value").alias("period_sum"))
        .filter("period_sum > threshold")
        .withColumn("streak", streak_id(["alarm_name"], period))
        .withColumn("breaches_in_a_row", row_number().over(streak_window))
        .filter("breaches_in_a_row >= evaluation_periods")
        .groupBy("alarm_name", "streak", seconds)
        .agg(
            periods.period_start(F.min(period), seconds).alias("episode_start"),
            periods.period_start(F.max(period) + 1, seconds).alias("episode_end"),
            F.count("*").alias("periods"),
            F.max("period_sum").alias("peak_sum"),
        )
        .drop("streak", "period_seconds")
    )


def backtest(
    sums: DataFrame, thresholds: Sequence[float], num_periods: Sequence[int]
) -> DataFrame:
    """Measure how often and how long the alarm would fire, per namespace and parameter combination.

    ``num_periods`` lists the candidate values of ``evaluation_periods``. Streaks of breaching
    periods are computed once per threshold; a combination that never fires reports 0.
    """
    keys = ["metric_namespace", "threshold"]
    candidates = sums.withColumn(
        "threshold", explode(lit(sorted({*map(float, thresholds)})))
    )
    streak = when(col("breached"), streak_id([*keys, "breached"], col("period")))
    episode_length = greatest(col("breaches") - col("evaluation_periods") + 1, lit(0))
    return (
        candidates.withColumn("breached", col("issues_sum") > col("threshold"))
        .withColumn("streak", streak)
        .groupBy(*keys, "streak")
        .agg(count_if("breached").alias("breaches"))
        .withColumn("evaluation_periods", explode(lit(sorted({*num_periods}))))
        .groupBy(*keys, "evaluation_periods")
        .agg(
            count_if(episode_length > 0).alias("notifications"),
            F.sum(episode_length).alias("periods_in_alarm"),
            F.max(episode_length).alias("longest_episode"),
        )
    )


def _filter_alarm_points(points: DataFrame, alarm: Alarm) -> DataFrame:
    return points.filter(alarm.watches()).withColumn("period", alarm.period())


def _build_period_spine(sums: DataFrame) -> DataFrame:
    block, last_period = col("block"), col("last")
    block_periods = sequence(block, least(block + _PERIODS_PER_BLOCK - 1, last_period))
    return (
        sums.groupBy("metric_namespace")
        .agg(F.min("period").alias("first"), F.max("period").alias("last"))
        .withColumn(
            "block", explode(sequence("first", last_period, lit(_PERIODS_PER_BLOCK)))
        )
        .repartition(
            sums.sparkSession.sparkContext.defaultParallelism, "metric_namespace", block
        )
        .select("metric_namespace", explode(block_periods).alias("period"))
    )
