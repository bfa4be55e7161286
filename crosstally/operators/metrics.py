"""Filter and aggregate data points from the metric store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, date_trunc, get

from crosstally.functions.numbers import is_finite


def get_dimension(name: str) -> Column:
    """Return the value of a point's first dimension with this name, or null if there is none."""
    position = array_position("dimensions.dim_name", name).cast("int")
    return get("dimensions.dim_value", position - 1)


def filter_finite_points(points: DataFrame) -> DataFrame:
    """Keep only points with a finite value, which are safe to aggregate."""
    return points.filter(is_finite(col("point_value")))


def compute_hourly_statistics(points: DataFrame) -> DataFrame:
    """Compute each metric's count, sum, min, max and mean per source, severity and UTC hour."""
    return (
        filter_finite_points(points)
        .groupBy(
            "metric_namespace",
            "metric_name",
            get_dimension("SourceSystem").alias("source_system"),
            get_dimension("Severity").alias("severity"),
            date_trunc("hour", "point_ts").alias("hour_start"),
        )
        .agg(
            count("*").alias("sample_count"),
            F.sum("point_value").alias("value_sum"),
            F.min("point_value").alias("value_min"),
            F.max("point_value").alias("value_max"),
            avg("point_value").alias("value_avg"),
        )
    )
