"""Control limits for each source system's amounts, fitted on historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, stddev_samp, when

from crosstally.functions.fields import is_non_empty
from crosstally.functions.numbers import is_finite, is_plausible
from crosstally.support.sizing import broadcast_if_small

LIMITS_SCHEMA = "source_system string, lower_limit double, upper_limit double"


def fit_limits(
    silver: DataFrame, sigmas: float = 3.0, min_values: int = 30
) -> DataFrame:
    """Fit log-normal limits per system with ``min_values`` or more plausible amounts that vary."""
    value = col("metric_value")
    log_mean = avg(log(value))
    margin = sigmas * stddev_samp(log(value))
    return (
        silver.filter(is_non_empty("source_system") & is_plausible(value))
        .groupBy("source_system")
        .agg(
            exp(log_mean - margin).alias("lower_limit"),
            exp(log_mean + margin).alias("upper_limit"),
            ((count("*") >= min_values) & (F.min(value) < F.max(value))).alias(
                "enough"
            ),
        )
        .filter("enough")
        .drop("enough")
    )


def filter_outside_limits(cleaned: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the cleaned rows with a finite amount outside their source system's limits."""
    value = col("metric_value")
    side = when(value < col("lower_limit"), "low").when(
        value > col("upper_limit"), "high"
    )
    return (
        cleaned.filter(is_finite(value))
        .join(broadcast_if_small(limits), "source_system")
        .select(
            *(
                name
                for name in ("execution_date", "event_id")
                if name in cleaned.columns
            ),
            "source_system",
            "metric_value",
            "lower_limit",
            "upper_limit",
            side.alias("side"),
        )
        .filter("side IS NOT NULL")
    )
