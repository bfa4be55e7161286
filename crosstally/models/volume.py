"""Forecast daily row counts per source system."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    weekday,
    when,
    zeroifnull,
)

from crosstally.functions.fields import is_non_empty
from crosstally.operators.health import SOURCE_DAY
from crosstally.support.scratch import materialize

# A count below half the weekday median is an outage, unless Poisson noise could explain the drop.
_OUTAGE_SHARE = 0.5
_OUTAGE_SIGMAS = 3.0

# Prior standard deviations of the relative daily growth rate: overall, and between systems.
_COMMON_GROWTH_SPREAD = 0.01
_OWN_GROWTH_SPREAD = 0.002

_SOURCE_WEEKDAY = ["source_system", "weekday"]


def forecast_volume(
    silver: DataFrame,
    last_training_day: date,
    training_weeks: int = 7,
    horizon_days: int = 7,
) -> DataFrame:
    """Return predicted and actual daily row counts per system after ``last_training_day``.

    The model multiplies a level per system and weekday by a linear trend. ``baseline_count``, the
    simple mean for the same weekday, is included for comparison. Days without rows count as 0.
    """
    day = col("event_date")
    first_day = last_training_day - timedelta(weeks=training_weeks, days=-1)
    last_day = last_training_day + timedelta(days=horizon_days)
    daily_counts = materialize(
        silver.filter(is_non_empty("source_system") & day.between(first_day, last_day))
        .groupBy(*SOURCE_DAY)
        .count(),
        "daily-counts",
    )
    filled_counts = (
        daily_counts.filter(day <= last_training_day)
        .select("source_system")
        .distinct()
        .withColumn("event_date", explode(sequence(lit(first_day), lit(last_day))))
        .join(daily_counts, list(SOURCE_DAY), "left")
        .select(
            *SOURCE_DAY,
            zeroifnull("count").alias("actual_count"),
            weekday(day).alias("weekday"),
            datediff(day, lit(first_day)).alias("age"),
        )
    )
    model = _fit(filled_counts.filter(day <= last_training_day))
    predicted = col("level") * (1 + col("growth") * (col("age") - col("mean_age")))
    return (
        filled_counts.filter(day > last_training_day)
        .join(model, _SOURCE_WEEKDAY)
        .select(
            *SOURCE_DAY,
            "actual_count",
            "baseline_count",
            F.round(greatest(predicted, lit(0.0)), 3).alias("predicted_count"),
        )
    )


def _fit(training: DataFrame) -> DataFrame:
    """Return the level, mean age and growth rate per system and weekday, excluding outages.

    Growth is the Poisson-weighted slope of the counts. Estimates for low-volume systems are
    noisy, so they are shrunk towards the pooled growth rate of all systems.
    """
    count = col("actual_count")
    median = col("typical")
    is_outage = count < least(
        _OUTAGE_SHARE * median, median - _OUTAGE_SIGMAS * sqrt(median)
    )
    normal_count = when(~is_outage, count)
    normal_age = when(~is_outage, col("age"))
    weekday_stats = materialize(
        training.withColumn(
            "typical", F.median(count).over(Window.partitionBy(*_SOURCE_WEEKDAY))
        )
        .groupBy(*_SOURCE_WEEKDAY)
        .agg(
            avg(count).alias("baseline_count"),
            avg(normal_count).alias("level"),
            avg(normal_age).alias("mean_age"),
            regr_sxy(normal_count, normal_age).alias("evidence"),
            (avg(normal_count) * regr_sxx(normal_count, normal_age)).alias("precision"),
        ),
        "weekdays",
    )
    pooled_prior = _COMMON_GROWTH_SPREAD**-2
    system_prior = _OWN_GROWTH_SPREAD**-2
    pooled_growth = weekday_stats.select(
        F.sum("evidence") / (F.sum("precision") + pooled_prior)
    ).scalar()
    system_window = Window.partitionBy("source_system")
    sxy = F.sum("evidence").over(system_window)
    precision = F.sum("precision").over(system_window)
    return weekday_stats.withColumn(
        "growth", (sxy + system_prior * pooled_growth) / (precision + system_prior)
    )
