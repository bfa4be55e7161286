"""Streaming jobs that evaluate alarms on metric points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from crosstally.operators import alarms
from crosstally.operators.alarms import NAMESPACE_PERIOD, VOLUME_ALARM, Alarm
from crosstally.plans.alarm import NOTIFICATION_SCHEMA
from crosstally.schemas import METRIC_POINTS_SCHEMA
from crosstally.streaming.job import StreamJob
from crosstally.streaming.reports import ReportStream
from crosstally.streaming.tables import BatchTable

_PERIODS_SCHEMA = (
    "metric_namespace string, period bigint, issues_sum double, last_arrival timestamp"
)


class AlarmWindowStream(ReportStream):
    """Computes each period's sum and breach flag, including arbitrarily late points.

    No watermark is set, as it would drop late data. The state is one row per namespace and period.
    """

    schema = """
        metric_namespace string, period_start timestamp, period_end timestamp,
        point_count bigint, issues_sum double, breached boolean
    """
    keys = ("metric_namespace", "period_start")

    def __init__(
        self, spark: SparkSession, root: str, alarm: Alarm = VOLUME_ALARM
    ) -> None:
        super().__init__(spark, root)
        self.alarm = alarm

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return alarms.windows(alarms.period_sums(stream_df, self.alarm), self.alarm)


class AlarmNotificationStream(StreamJob):
    """Emits one notification per transition into the alarm state, as soon as the period closes.

    Points must be processed in arrival order. The maximum ``arrived_at`` serves as the high-water
    mark, because one future-dated point would advance a Spark watermark on ``point_ts`` past every
    open period. Each batch carries forward only the open periods and the few before them, which
    keeps the state bounded.

    Points that miss their period's deadline, either by arrival time or because their file landed
    out of order, are written to ``late_points``.
    """

    arrival = "arrived_at"

    def __init__(
        self, spark: SparkSession, root: str, alarm: Alarm = VOLUME_ALARM
    ) -> None:
        super().__init__(spark, root)
        self.alarm = alarm
        self.periods = BatchTable(
            spark, f"{root}/periods", _PERIODS_SCHEMA, compacts=False
        )
        self.notifications = BatchTable(
            spark, f"{root}/notifications", NOTIFICATION_SCHEMA
        )
        self.late_points = BatchTable(
            spark, f"{root}/late_points", METRIC_POINTS_SCHEMA
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "period", when(self.alarm.watches(), self.alarm.period())
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        period = col("period")
        previous_state_df = self.periods.read_batches(
            [batch_id - 1] if batch_id else []
        ).drop("batch_id")
        previous_high_water_mark = _get_latest_arrival_micros(previous_state_df)
        was_open = ~self._closed(period, previous_high_water_mark)
        should_retain = ~self._closed(
            period + self.alarm.evaluation_periods, previous_high_water_mark
        )
        is_on_time = was_open & (col("arrived_at") <= self.alarm.deadline_of(period))
        self.late_points.write(
            batch_df.filter(~is_on_time).drop(period).hint("rebalance"), batch_id
        )
        # Excluded points are kept under a null period so they still advance the high-water mark.
        updates_df = batch_df.select(
            "metric_namespace",
            when(is_on_time, period).alias("period"),
            when(is_on_time, col("point_value")).alias("issues_sum"),
            col("arrived_at").alias("last_arrival"),
        )
        self.periods.write(
            previous_state_df.filter(should_retain)
            .unionByName(updates_df)
            .groupBy(*NAMESPACE_PERIOD)
            .agg(
                F.sum("issues_sum").alias("issues_sum"),
                F.max("last_arrival").alias("last_arrival"),
            ),
            batch_id,
        )
        sums_df = self.periods.read_batches([batch_id])
        self._notify(
            sums_df,
            was_open & self._closed(period, _get_latest_arrival_micros(sums_df)),
            batch_id,
        )

    def finish(self) -> None:
        """Evaluate the periods that are still open after the stream has ended.

        Their notifications are written under the next batch ID. If the stream resumes, that batch
        overwrites them, and they are emitted when their periods actually close.
        """
        for last_batch_id in self.periods.latest_batch_ids()[-1:]:
            sums_df = self.periods.read_batches([last_batch_id])
            self._notify(
                sums_df,
                ~self._closed(col("period"), _get_latest_arrival_micros(sums_df)),
                last_batch_id + 1,
            )

    def read(self) -> DataFrame:
        return self.notifications.read()

    def _notify(self, sums_df: DataFrame, is_due: Column, batch_id: int) -> None:
        notifications_df = alarms.notifications(sums_df, self.alarm).filter(is_due)
        self.notifications.write(notifications_df.drop("period"), batch_id)

    def _closed(self, period: Column, high_water_mark: int | None) -> Column:
        if high_water_mark is None:
            return lit(False)
        return period.isNotNull() & (
            unix_micros(self.alarm.deadline_of(period)) < high_water_mark
        )


def _get_latest_arrival_micros(periods_df: DataFrame) -> int | None:
    return periods_df.select(unix_micros(F.max("last_arrival"))).first()[0]
