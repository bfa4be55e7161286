"""Estimate consensus values and per-system bias from events reported by multiple systems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    size,
    sort_array,
)

from crosstally.functions.numbers import is_plausible
from crosstally.models.iteration import iterate
from crosstally.support.frames import cached
from crosstally.support.scratch import materialize
from crosstally.support.sizing import broadcast_if_small

# Added to a system's mean disagreement, so that perfect agreement gives a finite weight.
_DISAGREEMENT_FLOOR = 0.01


def estimate_consensus_values(
    latest_reports: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each event's amount as the mean of its reports, weighted by source reliability.

    All systems start with equal weights. Each iteration computes the weighted means, then sets
    each system's weight to the inverse of its mean relative distance from them. Reports are cached
    partitioned by event, so each iteration shuffles only the per-system partial aggregates.
    """
    value = col("metric_value")
    weight = col("weight")
    consensus = col("consensus")
    event_window = Window.partitionBy("event_id")
    weighted_mean = F.sum(weight * value).over(event_window) / F.sum(weight).over(
        event_window
    )
    disagreement = avg(F.abs(value - consensus) / (value + consensus))
    new_weight = (1 / (_DISAGREEMENT_FLOOR + disagreement)).alias("weight")

    with cached(_filter_multi_report_events(latest_reports)) as reports:

        def update_weights(weights: DataFrame) -> DataFrame:
            with_consensus = reports.join(weights, "source_system").withColumn(
                "consensus", weighted_mean
            )
            return with_consensus.groupBy("source_system").agg(new_weight)

        initial_weights = reports.select(
            "source_system", lit(1.0).alias("weight")
        ).distinct()
        # Skip the last weight update, which would only take effect after the final consensus.
        weights = iterate(initial_weights, update_weights, iterations - 1)
        mean = F.sum(weight * value) / F.sum(weight)
        clamped_mean = least(greatest(mean, F.min(value)), F.max(value))
        consensus_values = (
            reports.join(broadcast_if_small(weights), "source_system")
            .groupBy("event_id")
            .agg(count("*").alias("systems"), clamped_mean.alias("consensus_value"))
        )
        return materialize(consensus_values, "consensus")


def estimate_scale_factors(
    latest_reports: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate each system's multiplicative bias (e.g. added tax) by alternating least squares.

    The model is ``log(amount) = event level + system offset``. After substituting out the levels,
    each new offset is the system's mean residual from the per-event mean log amount, plus a
    weighted mean of the previous offsets. The residuals and weights are constant, so reports are
    scanned once and the iterations run on one row per pair of systems.
    """
    event_window = Window.partitionBy("event_id")
    log_value = log("metric_value")
    num_reporters = size("reporters")
    pair_stats = materialize(
        _filter_multi_report_events(latest_reports)
        .select(
            "source_system",
            sort_array(collect_list("source_system").over(event_window)).alias(
                "reporters"
            ),
            (log_value - avg(log_value).over(event_window)).alias("excess"),
        )
        .groupBy("source_system", "reporters")
        .agg(count("*").alias("events"), F.sum("excess").alias("excess"))
        .withColumn("peer", explode("reporters"))
        .groupBy("source_system", "peer")
        .agg(
            F.sum("events").alias("events"),
            F.sum(col("events") / num_reporters).alias("weight"),
            F.sum(col("excess") / num_reporters).alias("excess"),
        ),
        "coupling",
    )
    new_offset = expr("sum(excess + weight * offset) / sum(weight) AS offset")
    systems = pair_stats.filter("peer = source_system")
    initial_offsets = systems.select("source_system", lit(0.0).alias("offset"))

    with cached(pair_stats.repartition("source_system")) as pairs_by_system:

        def update_offsets(offsets: DataFrame) -> DataFrame:
            peer_offsets = offsets.withColumnRenamed("source_system", "peer")
            return (
                pairs_by_system.join(peer_offsets, "peer")
                .groupBy("source_system")
                .agg(new_offset)
            )

        fitted_offsets = iterate(initial_offsets, update_offsets, iterations)
    return systems.join(fitted_offsets, "source_system").select(
        "source_system",
        col("events").alias("reports"),
        exp("offset").alias("scale_factor"),
    )


def _filter_multi_report_events(latest_reports: DataFrame) -> DataFrame:
    """Return the plausible amounts of events that have at least two, partitioned by event."""
    return (
        latest_reports.filter(is_plausible(col("metric_value")))
        .withColumn("systems", count("*").over(Window.partitionBy("event_id")))
        .filter("systems >= 2")
        .select("event_id", "source_system", "metric_value")
    )
