"""Event-level reconciliation across source systems.

:func:`get_latest_reports` deduplicates each event to one row per system, with partial aggregation
before the shuffle. Downstream operators can therefore assume small per-event groups, even for a
heavily skewed placeholder id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from crosstally.functions.fields import is_non_empty
from crosstally.functions.numbers import finite_or_null, is_finite
from crosstally.operators.cleaning import cast_reports
from crosstally.operators.divergence import PAIR
from crosstally.operators.ordered import (
    ROWS_PER_BUCKET,
    find_skewed_keys,
    with_bucketed_window,
    with_range_buckets_if_skewed,
)
from crosstally.support.scratch import materialize

# The systems that are expected to report the same events.
CORE_SYSTEMS = ("crm", "erp", "billing")

_EVENT_SYSTEM_KEYS = ("event_id", "source_system")


def get_identified_reports(reports: DataFrame) -> DataFrame:
    """Cast the reports and keep those with a non-empty event id and source system."""
    return cast_reports(reports).filter(
        is_non_empty("event_id") & is_non_empty("source_system")
    )


def report_version() -> Column:
    """Return a sort key whose maximum is the latest report, with ties broken by largest amount."""
    return struct("event_ts", "metric_value")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per event and system across all runs."""
    latest_version = F.max(report_version())
    return (
        get_identified_reports(reports)
        .groupBy(*_EVENT_SYSTEM_KEYS)
        .agg(
            latest_version["metric_value"].alias("metric_value"),
            latest_version["event_ts"].alias("event_ts"),
            count("*").alias("report_rows"),
            F.min("execution_date").alias("first_execution_date"),
        )
    )


def find_value_mismatches(latest_df: DataFrame) -> DataFrame:
    """Find events whose latest finite amounts differ, with the min, max and their source systems."""
    value = col("metric_value")
    return (
        latest_df.filter(is_finite(value))
        .repartition("event_id")
        .groupBy("event_id")
        .agg(
            count("*").alias("systems"),
            count_distinct(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(struct(value, "source_system"))["source_system"].alias("min_system"),
            F.min(struct(0 - value, "source_system"))["source_system"].alias(
                "max_system"
            ),
        )
        .filter("distinct_values > 1")
        .withColumn("spread", col("max_value") - col("min_value"))
    )


def find_missing_counterparts(
    reports: DataFrame, systems: Sequence[str] = CORE_SYSTEMS
) -> DataFrame:
    """Return one row per missing system for each event reported by only some of ``systems``."""
    last_run_date = reports.select(F.max("execution_date")).scalar()
    expected_systems = lit(list(systems))
    return (
        get_identified_reports(reports)
        .filter(col("source_system").isin(*systems))
        .groupBy("event_id")
        .agg(
            sort_array(collect_set("source_system")).alias("reporters"),
            F.min("execution_date").alias("first_execution_date"),
        )
        .select(
            "event_id",
            explode(array_except(expected_systems, "reporters")).alias(
                "missing_system"
            ),
            array_join("reporters", ",").alias("reported_by"),
            "first_execution_date",
            datediff(last_run_date, "first_execution_date").alias("days_open"),
        )
    )


def count_majority_disagreements(
    latest_df: DataFrame, min_reports: int = 3
) -> DataFrame:
    """Count how often each system disagrees with an event's majority amount."""
    value = col("metric_value")
    majority = col("majority")
    event_window = Window.partitionBy("event_id")
    vote_counts = {
        "voters": count("*").over(event_window),
        "votes": count("*").over(Window.partitionBy("event_id", value)),
    }
    is_majority = (col("voters") >= min_reports) & (2 * col("votes") > col("voters"))
    return (
        latest_df.filter(is_finite(value))
        .repartition("event_id")
        .withColumns(vote_counts)
        .withColumn("majority", F.max(when(is_majority, value)).over(event_window))
        .filter(majority.isNotNull())
        .groupBy("source_system")
        .agg(
            count("*").alias("decided_events"),
            count_if(value > majority).alias("above_majority"),
            count_if(value < majority).alias("below_majority"),
        )
        .withColumn(
            "outvoted_share", expr("(above_majority + below_majority) / decided_events")
        )
    )


def compute_pair_agreement(latest_df: DataFrame) -> DataFrame:
    """Compute shared event counts and amount agreement for each pair of systems.

    To avoid exploding every event into pairs, events are first grouped by ranking (their systems
    ordered by amount, identified by ``lineup``) and the gaps between adjacent amounts are summed.
    The distance between two systems is the sum of the gaps between their positions, so pairs are
    generated once per ranking, regardless of its event count. Long rankings, such as a placeholder
    id's, are repartitioned by position to spread the work across tasks.
    """
    rankings_with_id = _aggregate_by_ranking(latest_df).withColumn(
        "lineup", monotonically_increasing_id()
    )
    rankings = materialize(rankings_with_id, "lineups")
    rank, other_rank, distance = map(col, ("rank", "other_rank", "distance"))
    is_comparable = rank.isNotNull() & other_rank.isNotNull()

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("events")).otherwise(0))

    def count_events_per_system(side: str) -> DataFrame:
        systems = rankings.select(explode("systems").alias(f"system_{side}"), "events")
        return systems.groupBy(f"system_{side}").agg(
            F.sum("events").alias(f"events_{side}")
        )

    return (
        _explode_system_pairs(rankings)
        .groupBy(
            least("system", "other").alias("system_a"),
            greatest("system", "other").alias("system_b"),
        )
        .agg(
            F.sum("events").alias("shared_events"),
            count_events_if(is_comparable).alias("compared_events"),
            count_events_if(rank == other_rank).alias("equal_events"),
            F.sum(when(is_comparable, distance)).alias("total_distance"),
        )
        .join(count_events_per_system("a"), "system_a")
        .join(count_events_per_system("b"), "system_b")
        .select(
            *PAIR,
            "shared_events",
            expr("events_a - shared_events").alias("only_a"),
            expr("events_b - shared_events").alias("only_b"),
            "compared_events",
            "equal_events",
            try_divide("total_distance", "compared_events").alias("mean_abs_diff"),
        )
    )


def build_version_history(
    reports: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Build an SCD Type 2 history per event and system, with each version's validity interval.

    Histories longer than ``rows_per_bucket``, such as a placeholder id's, are split into range
    buckets that are processed separately.
    """
    identified_df = get_identified_reports(reports)
    skewed_keys = find_skewed_keys(identified_df, _EVENT_SYSTEM_KEYS, rows_per_bucket)
    versions = with_range_buckets_if_skewed(
        identified_df,
        _EVENT_SYSTEM_KEYS,
        "valid_from",
        skewed_keys,
        rows_per_bucket,
        prepare=_aggregate_versions,
    )
    return with_bucketed_window(
        versions,
        _EVENT_SYSTEM_KEYS,
        "valid_from",
        sum_before={"earlier_versions": lit(1)},
        last_before={"previous": struct("metric_value")},
        first_after={"valid_to": col("valid_from")},
    ).select(
        *_EVENT_SYSTEM_KEYS,
        (col("earlier_versions") + 1).alias("version_no"),
        "valid_from",
        "valid_to",
        "metric_value",
        col("previous.metric_value").alias("previous_value"),
    )


def _aggregate_versions(identified_df: DataFrame) -> DataFrame:
    # A filter on event_ts would be pushed down below the cast and parse every timestamp twice.
    return (
        identified_df.groupBy(*_EVENT_SYSTEM_KEYS, col("event_ts").alias("valid_from"))
        .agg(
            F.max("metric_value").alias("metric_value"),
            count("event_ts").alias("timed_rows"),
        )
        .filter("timed_rows > 0")
        .drop("timed_rows")
    )


def _explode_system_pairs(rankings: DataFrame) -> DataFrame:
    """Pair each ``system`` in a ranking with every ``other`` below it, with ranks and ``distance``.

    Gaps are summed from the higher position down, because subtracting running totals would lose
    precision on small gaps when the ranking contains one very large amount.
    """
    lower_systems = expr("""
        transform(slice(systems, 1, place), (other, lower_place) ->
            struct(other AS other, lower_place AS lower_place,
                   ranks[lower_place] AS other_rank, gaps[lower_place + 1] AS gap))""")
    base_columns = ["lineup", "place", "system", "events"]
    descending_window = Window.partitionBy("lineup", "place").orderBy(
        desc("lower_place")
    )
    cumulative_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rankings.select("*", posexplode("systems").alias("place", "system"))
        .select(
            *base_columns, expr("ranks[place] AS rank"), lower_systems.alias("below")
        )
        .repartition("lineup", "place")
        .select(*base_columns, "rank", inline("below"))
        .withColumn("distance", F.sum("gap").over(cumulative_window))
    )


def _aggregate_by_ranking(latest_df: DataFrame) -> DataFrame:
    """Count events per ranking: their ``systems`` in ascending order of amount, and their ``ranks``.

    Equal amounts share a rank. Null and non-finite amounts sort first and have a null rank.
    ``gaps`` holds, for each position, the summed difference from the previous position's amount.
    """
    entry = struct(finite_or_null(col("metric_value")).alias("amount"), "source_system")
    return (
        latest_df.groupBy("event_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr("entries.source_system AS systems", "entries.amount AS amounts")
        .withColumn(
            "ranks", transform("amounts", lambda x: array_position("amounts", x))
        )
        .select("*", posexplode("amounts").alias("place", "amount"))
        .groupBy("systems", "ranks", "place")
        .agg(
            count("*").alias("events"),
            F.sum(expr("amount - get(amounts, place - 1)")).alias("gap"),
        )
        .groupBy("systems", "ranks", "events")
        .agg(sort_array(collect_list(struct("place", "gap")))["gap"].alias("gaps"))
    )
