"""Outlier-robust daily means using iterative sigma clipping."""

from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, covar_pop, lit, sqrt, try_divide

from crosstally.functions.numbers import round_reported
from crosstally.operators.distributions import filter_finite_rows
from crosstally.operators.health import SOURCE_DAY
from crosstally.support.frames import join_null_safe
from crosstally.support.scratch import materialize, workspace
from crosstally.support.sizing import fits_broadcast, for_skewed_join

_PASSES_PER_CHECKPOINT = 4


def clipped_means(
    silver: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the sigma-clipped mean amount per source system and day.

    Each pass drops values more than ``sigmas`` sample standard deviations from the mean, and
    ``rounds`` counts the passes that dropped any. Silver is scanned once to build a histogram of
    distinct amounts. A group's retained values always form a range, so each pass is a single
    aggregation over the histogram. Every few passes, converged groups are saved and pruned from it.
    """
    value = col("metric_value")
    frequency = col("copies")
    histogram = (
        filter_finite_rows(silver)
        .groupBy(*SOURCE_DAY, value)
        .agg(F.count("*").alias("copies"))
    )
    statistics = _weighted_statistics(value, frequency)

    all_equal = col("kept_min") == col("kept_max")
    is_outlier = F.abs(value - col("mean")) > sigmas * col("deviation")
    is_inlier = value.between(col("kept_min"), col("kept_max")) & (
        all_equal | ~is_outlier
    )
    any_clipped = F.sum(frequency) < F.max("kept_count")
    counters = [
        F.max("value_count").alias("value_count"),
        (F.max("rounds") + any_clipped.cast("int")).alias("rounds"),
    ]

    with workspace(silver.sparkSession, "clipping") as checkpoint:
        histogram, converged = checkpoint(histogram), []
        initial_counters = F.sum(frequency).alias("value_count"), lit(0).alias("rounds")
        groups = checkpoint(
            histogram.groupBy(*SOURCE_DAY).agg(*initial_counters, *statistics)
        )
        join_hint = broadcast if fits_broadcast(groups) else for_skewed_join
        for passes in batched(range(1, max_passes + 1), _PASSES_PER_CHECKPOINT):
            if converged:
                if groups.isEmpty():
                    break
                histogram = checkpoint(
                    join_null_safe(histogram, join_hint(groups), SOURCE_DAY, "semi")
                )
            for _ in passes:
                inliers = join_null_safe(
                    histogram, join_hint(groups), SOURCE_DAY
                ).filter(is_inlier)
                groups = inliers.groupBy(*SOURCE_DAY).agg(*counters, *statistics)
            groups, is_active = checkpoint(groups), col("rounds") == passes[-1]
            converged.append(groups.filter(~is_active))
            groups = groups.filter(is_active)
        clipped = materialize(reduce(DataFrame.union, converged, groups), "clipped")
    return clipped.select(
        *SOURCE_DAY,
        "value_count",
        "kept_count",
        "rounds",
        round_reported(col("mean")).alias("clipped_mean"),
        "kept_min",
        "kept_max",
    )


def _weighted_statistics(value: Column, frequency: Column) -> list[Column]:
    count = F.sum(frequency)
    mean = F.sum(frequency * value) / count
    # Equivalent to sum(frequency * (value - mean) ** 2). Spark's covariance centres its inputs,
    # avoiding the precision loss of a naive sum of squares on large, closely spaced amounts.
    mean_squared_deviation = covar_pop(frequency * value, value) - mean * covar_pop(
        frequency, value
    )
    sum_squared_deviations = F.count("*") * mean_squared_deviation
    return [
        count.alias("kept_count"),
        mean.alias("mean"),
        sqrt(try_divide(sum_squared_deviations, count - 1)).alias("deviation"),
        F.min(value).alias("kept_min"),
        F.max(value).alias("kept_max"),
    ]
