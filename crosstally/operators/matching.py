"""Suggest event ids for reports that are missing one.

An orphan is a report without an id. Its candidates are reports from other systems with the same
amount, within a time tolerance. A direct join would be quadratic for frequent amounts, so each
amount's reports are ordered by time and orphans are matched using window functions instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from crosstally.functions.fields import is_non_empty
from crosstally.functions.numbers import is_finite
from crosstally.functions.periods import period_index
from crosstally.operators.cleaning import cast_reports
from crosstally.operators.ordered import (
    ROWS_PER_BUCKET,
    find_skewed_keys,
    with_bucketed_window,
    with_range_buckets_if_skewed,
)
from crosstally.support.frames import computed_once
from crosstally.support.scratch import materialize
from crosstally.support.sizing import broadcast_if_small

_MICROS_PER_SECOND = 1_000_000
_ORPHAN_KEYS = ["system", "amount", "at"]

# Sentinel ``lane`` for the count across all systems. Safe because empty system names are excluded.
_ALL_SYSTEMS_KEY = ""

_Bucketizer = Callable[[DataFrame, Sequence[str]], DataFrame]


def match_missing_ids(
    reports: DataFrame,
    tolerance_seconds: int = 3600,
    stretch_rows: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Find the nearest candidate in time and the number of candidate ids for each distinct orphan.

    Ties are broken by the smallest id, then the smallest source. Amounts with more than
    ``stretch_rows`` reports are split into range buckets that are processed separately.
    """
    valid_reports = (
        computed_once(cast_reports(reports), "metric_value", "event_ts")
        .filter(is_finite(col("metric_value")) & is_non_empty("source_system"))
        .filter("event_ts IS NOT NULL")
        .select(
            "event_id",
            col("source_system").alias("system"),
            col("metric_value").alias("amount"),
            unix_micros("event_ts").alias("at"),
            period_index("event_ts", tolerance_seconds).alias("period"),
        )
    )
    orphans = (
        valid_reports.filter(~is_non_empty("event_id")).drop("event_id").distinct()
    )
    orphans = materialize(orphans, "orphans")
    search_periods = orphans.selectExpr(
        "amount", "explode(sequence(period - 1, period + 1)) AS period"
    )
    candidates = materialize(
        valid_reports.filter(is_non_empty("event_id"))
        .join(
            broadcast_if_small(search_periods.distinct()), ["amount", "period"], "semi"
        )
        .distinct(),
        "candidates",
    )
    amounts = orphans.select("amount").union(candidates.select("amount"))
    skewed_amounts = find_skewed_keys(amounts, ["amount"], stretch_rows)

    def bucketize(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
        return with_range_buckets_if_skewed(
            timeline, keys, "at", skewed_amounts, stretch_rows
        )

    tolerance_us = tolerance_seconds * _MICROS_PER_SECOND
    return (
        _find_nearest_candidates(orphans, candidates, tolerance_us, bucketize)
        .join(
            _count_candidates(orphans, candidates, tolerance_us, bucketize),
            _ORPHAN_KEYS,
        )
        .select(
            col("system").alias("source_system"),
            col("amount").alias("metric_value"),
            timestamp_micros("at").alias("event_ts"),
            col("match.event_id").alias("matched_id"),
            col("match.system").alias("matched_system"),
            (col("match.gap") / _MICROS_PER_SECOND).alias("gap_seconds"),
            "candidate_ids",
        )
    )


def _find_nearest_candidates(
    orphans: DataFrame, candidates: DataFrame, tolerance_us: int, bucketize: _Bucketizer
) -> DataFrame:
    """Return each orphan's nearest eligible candidate as ``match``.

    Only the orphan's own system is excluded, so it is enough to track two candidates from
    different systems at its timestamp, two before it and two after it.
    """
    candidate_struct = when(
        col("event_id").isNotNull(), struct("event_id", "system", "at")
    )
    sorted_candidates = sort_array(collect_list(candidate_struct))
    # The first aggregation leaves one row per system, amount and timestamp, bounding both lists.
    timeline = (
        candidates.unionByName(orphans, allowMissingColumns=True)
        .groupBy(*_ORPHAN_KEYS)
        .agg(
            F.min("event_id").alias("event_id"),
            bool_or(isnull("event_id")).alias("asks"),
        )
        .groupBy("amount", "at")
        .agg(
            get(sorted_candidates, 0).alias("best"),
            get(sorted_candidates, 1).alias("runner_up"),
            collect_list(when(col("asks"), col("system"))).alias("askers"),
        )
        .transform(bucketize, ["amount"])
    )
    with_neighbours = with_bucketed_window(
        timeline,
        ["amount"],
        "at",
        last_before={"before": col("best")},
        first_after={"after": col("best")},
    )

    def get_fallback(neighbour: str) -> Column:
        """Return a candidate from a different system than ``best``, if this row has one."""
        is_other_system = col(f"{neighbour}.system") != col("best.system")
        return coalesce("runner_up", when(is_other_system, col(neighbour)))

    with_fallbacks = with_bucketed_window(
        with_neighbours,
        ["amount"],
        "at",
        last_before={"other_before": get_fallback("before")},
        first_after={"other_after": get_fallback("after")},
    )

    def score_if_eligible(candidate: Column) -> Column:
        gap = F.abs(candidate["at"] - col("at"))
        sort_key = struct(gap.alias("gap"), candidate["event_id"], candidate["system"])
        return when(
            (candidate["system"] != col("system")) & (gap <= tolerance_us), sort_key
        )

    candidate_columns = (
        "best",
        "runner_up",
        "before",
        "other_before",
        "after",
        "other_after",
    )
    match = least(*(score_if_eligible(col(name)) for name in candidate_columns))
    return with_fallbacks.withColumn("system", explode("askers")).select(
        *_ORPHAN_KEYS, match.alias("match")
    )


def _count_candidates(
    orphans: DataFrame, candidates: DataFrame, tolerance_us: int, bucketize: _Bucketizer
) -> DataFrame:
    """Count each orphan's distinct ``candidate_ids`` using running sums over time.

    The global ``lane`` counts all ids within the tolerance. Each per-system ``lane`` subtracts the
    ids reported only by that system, so an orphan's count is the sum of the two at its timestamp.
    """

    def build_delta(key: Column, time_column: str, delta: int) -> Column:
        return struct(
            key.alias("lane"), col(time_column).alias("at"), lit(delta).alias("change")
        )

    global_key = lit(_ALL_SYSTEMS_KEY)
    system_key = col("sole_system")
    deltas = array(
        build_delta(global_key, "start", 1),
        build_delta(global_key, "end", -1),
        build_delta(system_key, "start", -1),
        build_delta(system_key, "end", 1),
    )
    boundaries = (
        _build_coverage_intervals(candidates, tolerance_us)
        .select("amount", inline(deltas))
        .dropna(subset="lane")
    )
    lookups = orphans.select(
        *_ORPHAN_KEYS, explode(array(global_key, "system")).alias("lane")
    )
    timeline = (
        boundaries.unionByName(lookups, allowMissingColumns=True)
        .fillna(0, "change")
        .groupBy("amount", "lane", "at")
        .agg(F.sum("change").alias("change"), collect_list("system").alias("askers"))
        .transform(bucketize, ["amount", "lane"])
    )
    return (
        with_bucketed_window(
            timeline, ["amount", "lane"], "at", sum_before={"level": col("change")}
        )
        .withColumn("system", explode("askers"))
        .groupBy(*_ORPHAN_KEYS)
        .agg(F.sum(col("level") + col("change")).alias("candidate_ids"))
    )


def _build_coverage_intervals(candidates: DataFrame, tolerance_us: int) -> DataFrame:
    """Build the disjoint ``[start, end)`` intervals within the tolerance, per amount and id.

    ``sole_system`` is set when only one system covers the interval. A system's intervals within
    one period overlap and are merged, so window size grows with the time range, not the row count.
    """
    start, end = col("opens"), col("closes")
    system_window = Window.partitionBy("amount", "event_id", "system").orderBy(end)
    sweep_window = Window.partitionBy("amount", "event_id").orderBy("start")
    active_count = F.sum("change").over(sweep_window)
    # If only one interval is active, it is the one that ends last among those started so far.
    last_ending_system = max_by("system", end).over(sweep_window)
    return (
        candidates.groupBy("amount", "event_id", "system", "period")
        .agg(
            (F.min("at") - tolerance_us).alias("opens"),
            (F.max("at") + tolerance_us + 1).alias("closes"),
        )
        .repartition("amount", "event_id")
        .withColumn("opens", greatest(start, lag(end).over(system_window)))
        .selectExpr("*", "stack(2, opens, 1, closes, -1) AS (start, change)")
        .select(
            "amount",
            "start",
            lead("start").over(sweep_window).alias("end"),
            active_count.alias("open_spans"),
            when(active_count == 1, last_ending_system).alias("sole_system"),
        )
        .filter((col("open_spans") > 0) & (col("end") > col("start")))
    )
