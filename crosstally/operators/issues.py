"""Aggregate, track and sample data quality issues across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from crosstally.functions.fields import empty_as_null, is_non_empty
from crosstally.operators import cleaning
from crosstally.operators.alerts import alert_severity
from crosstally.operators.rules import (
    BUILT_IN_RULES,
    Rule,
    violates_rule,
    evaluate_rules,
    get_rule_label,
)
from crosstally.schemas import ALL_SOURCES
from crosstally.support.frames import join_null_safe
from crosstally.support.scratch import materialize
from crosstally.support.sizing import broadcast_if_small


def aggregate_totals(
    cleaned: DataFrame, keys: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Count rows read, silver rows and issues per group. ``cleaned`` must include ``raw_rows``.

    ``per_rule`` breaks down ``issues_count`` by rule, in the order of ``rules``.
    """
    # Slot 0 counts all rows and slot n counts violations of rule n, avoiding a plan branch per rule.
    slots = posexplode(array_prepend("verdicts", True)).alias("slot", "counts")
    slot, row_count = col("slot"), col("rows")
    counts_by_slot = map_from_entries(collect_list(struct(slot, row_count))).alias(
        "by_slot"
    )
    rule_slots = array_remove(sequence(lit(0), lit(len(rules))), 0)
    return (
        evaluate_rules(cleaned, rules)
        .select(*keys, "raw_rows", slots)
        .filter("counts")
        .groupBy(*keys, slot)
        .agg(F.sum("raw_rows").alias("raw_rows"), count("*").alias("rows"))
        .groupBy(*keys)
        .agg(
            F.max("raw_rows").alias("rows_read"),
            F.max(row_count).alias("silver_rows"),
            (F.sum(row_count) - F.max(row_count)).alias("issues_count"),
            counts_by_slot,
        )
        .withColumn(
            "per_rule", transform(rule_slots, lambda n: zeroifnull(col("by_slot")[n]))
        )
        .drop("by_slot")
    )


def run_counts(reports: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES) -> DataFrame:
    """Compute ``rows_read``, ``silver_rows`` and ``issues_count`` per run from raw reports."""
    cleaned = cleaning.clean(reports, count_as="raw_rows")
    return aggregate_totals(cleaned, ["execution_date"], rules).drop("per_rule")


def counts_by_rule(
    reports: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES
) -> DataFrame:
    """Count issues in raw reports per run and violated rule, alongside the run totals."""
    return (
        aggregate_totals(
            cleaning.clean(reports, count_as="raw_rows"), ["execution_date"], rules
        )
        .select("*", posexplode_outer("per_rule").alias("position", "issue_count"))
        .filter("issue_count > 0")
        .select(
            "execution_date",
            get_rule_label(rules, "rule_id"),
            get_rule_label(rules, "severity"),
            "issue_count",
            "rows_read",
            col("silver_rows").alias("rows_checked"),
            col("issues_count").alias("run_issues"),
        )
    )


def request_outcomes(
    requests: DataFrame, reports: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES
) -> DataFrame:
    """Compute the daily job's outcome for each request's ``date_arg`` and ``source_arg``.

    A report matches at most two source filters (all systems and its own system), so the work
    does not grow with the number of requests.
    """
    request_keys = ["date_arg", "source_arg"]
    dated_reports = reports.withColumn("date_arg", col("execution_date").cast("string"))
    report_source = nullif("source_system", lit(ALL_SOURCES))
    cleaned = (
        dated_reports.drop("execution_date")
        .withColumn("source_arg", explode(array(lit(ALL_SOURCES), report_source)))
        .join(
            broadcast_if_small(requests.select(*request_keys).distinct()),
            request_keys,
            "semi",
        )
        .transform(cleaning.cast_types)
        .transform(
            cleaning.keep_latest, ["event_id", *request_keys], count_as="raw_rows"
        )
        .transform(cleaning.normalize_sources)
        .transform(cleaning.add_metadata)
    )
    run_dates = reports.select("execution_date").distinct()
    has_input = col("execution_date").isNotNull()
    return (
        requests.join(
            run_dates, col("date_arg") == col("execution_date").cast("string"), "left"
        )
        .join(aggregate_totals(cleaned, request_keys, rules), request_keys, "left")
        .select(
            "request_id",
            when(has_input, "SUCCEEDED").otherwise("FAILED").alias("run_status"),
            *(
                when(has_input, zeroifnull(name)).alias(name)
                for name in ("rows_read", "silver_rows", "issues_count")
            ),
            alert_severity(col("issues_count")).alias("alert_severity"),
        )
    )


def track_lifecycle(
    cleaned: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES
) -> DataFrame:
    """Report when each issue opened and whether it was fixed, per event and violated rule."""
    # Cleaning leaves one row per event and run, so a history is bounded by the number of run dates.
    histories = (
        evaluate_rules(cleaned.filter(is_non_empty("event_id")), rules)
        .groupBy("event_id")
        .agg(
            sort_array(collect_list(struct("execution_date", "verdicts"))).alias(
                "runs"
            ),
            array(*(bool_or(violates_rule(i)) for i in range(len(rules)))).alias(
                "ever_broken"
            ),
        )
        .select("*", posexplode_outer("ever_broken").alias("position", "was_broken"))
        .filter(col("was_broken").cast("boolean"))
    )
    failed_dates = expr("filter(runs, run -> run.verdicts[position]).execution_date")
    passed_dates = expr(
        "filter(runs, run -> NOT run.verdicts[position]).execution_date"
    )
    return histories.withColumn("opened_on", array_min(failed_dates)).select(
        "event_id",
        get_rule_label(rules, "rule_id"),
        "opened_on",
        F.size(failed_dates).cast("bigint").alias("broken_runs"),
        array_min(F.filter(passed_dates, lambda day: day > col("opened_on"))).alias(
            "fixed_on"
        ),
        expr("element_at(runs, -1).verdicts[position]").alias("still_open"),
    )


def stratified_sample(issues: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` issues per rule and system, uniformly and deterministically.

    Selects the issues with the smallest key hashes. Spark keeps only ``size`` rows per stratum in
    each task before the shuffle, so a large stratum costs no more than a small one.
    """
    stratum_keys = ["rule_id", "source_system"]
    issue_keys = ["execution_date", "event_id"]
    issues = issues.withColumn("source_system", empty_as_null("source_system"))
    issues = materialize(issues.select(*stratum_keys, *issue_keys), "issues")
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), "rule_id", *issue_keys), *issue_keys
    )
    ranked = issues.withColumn("sample_no", row_number().over(sample_window))
    counts = issues.groupBy(*stratum_keys).agg(count("*").alias("stratum_issues"))
    return join_null_safe(
        ranked.filter(col("sample_no") <= size), counts, stratum_keys
    ).select(*stratum_keys, "sample_no", *issue_keys, "stratum_issues")
