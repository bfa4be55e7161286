"""Data quality queries that clean, validate and profile the raw reports."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import (
    cleaning,
    issues,
    profiling,
    rule_catalog,
    rules,
    sketches,
)
from crosstally.plans.quality_gate import QualityGate
from crosstally.schemas import REPORT_FIELDS
from crosstally.sources.tables import read_table
from crosstally.support.frames import collect_distinct_dates
from crosstally.support.scratch import new_scratch_path


def filter_source(spark: SparkSession, data_dir: str, source: str = "crm") -> DataFrame:
    """Filter raw reports by exact source system name, as a single-source run does."""
    return cleaning.select_source(_read_reports(spark, data_dir), source)


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw reports' amounts and timestamps; unparseable values become null."""
    return cleaning.cast_types(_read_reports(spark, data_dir))


def normalize_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim the source system name of every raw report."""
    return cleaning.normalize_sources(_read_reports(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest typed report per event and run, with its raw row count."""
    return cleaning.keep_latest(cast_types(spark, data_dir), count_as="raw_rows")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run's typed, deduplicated and normalized silver rows with their event date."""
    return _read_cleaned_reports(spark, data_dir).select(
        "execution_date", *REPORT_FIELDS, "event_date", "pipeline_version"
    )


def find_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one issue per built-in rule violation in the cleaned rows."""
    return _find_issues(spark, data_dir, *rules.BUILT_IN_RULES)


def rule_negative_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues for cleaned rows with a negative amount."""
    return _find_issues(spark, data_dir, rules.NEGATIVE_VALUE)


def rule_missing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues for cleaned rows with a missing event ID."""
    return _find_issues(spark, data_dir, rules.MISSING_ID)


def rule_missing_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues for cleaned rows whose source system is null or empty."""
    return _find_issues(spark, data_dir, rules.MISSING_SOURCE)


def rule_outlier_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues for cleaned rows whose amount exceeds one million or is NaN."""
    return _find_issues(spark, data_dir, rules.OUTLIER_VALUE)


def rule_missing_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues for cleaned rows whose timestamp is missing or unparseable."""
    return _find_issues(spark, data_dir, rules.MISSING_TIME)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows, silver rows and issues for each run."""
    return issues.run_counts(_read_reports(spark, data_dir))


def issue_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per run and rule, along with the number of rows the run read and validated."""
    return issues.counts_by_rule(_read_reports(spark, data_dir))


def custom_rule_issues(
    spark: SparkSession, data_dir: str, rule_set: str = "finance"
) -> DataFrame:
    """Return the issues found by one team's catalog rule set instead of the built-in rules."""
    team_rules = rule_catalog.load_rules(
        read_table(spark, data_dir, "validation_rules"), rule_set
    )
    return rule_catalog.apply_rules(
        _read_cleaned_reports(spark, data_dir), team_rules
    ).drop("rule_set", "detected_at")


def combined_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined issues from the built-in rules and every team's rule set."""
    team_rules = rule_catalog.load_rules(
        read_table(spark, data_dir, "validation_rules")
    )
    issues_df = rule_catalog.apply_rules(
        _read_cleaned_reports(spark, data_dir), [*rules.BUILT_IN_RULES, *team_rules]
    )
    return issues_df.drop("description", "detected_at")


def rule_catalog_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each catalog rule on silver history to check its validity and count flagged rows."""
    catalog_df = read_table(spark, data_dir, "validation_rules")
    return rule_catalog.dry_run(
        read_table(spark, data_dir, "silver_metrics"), catalog_df
    )


def publish_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid rows, hold back invalid rows, and revalidate the published output."""
    reports_df = _read_reports(spark, data_dir)
    quality_gate = QualityGate(spark, new_scratch_path(spark, "gate"))
    quality_gate.sort_out(
        cleaning.clean(reports_df), collect_distinct_dates(reports_df)
    )
    return quality_gate.audit()


def issue_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each issue opened, whether a later report fixed it, and if it is still open."""
    return issues.track_lifecycle(_read_cleaned_reports(spark, data_dir))


def issue_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 issues per rule and system for manual review."""
    return issues.stratified_sample(find_issues(spark, data_dir))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, source name variants and parse errors per run and system."""
    return profiling.profile_feed(_read_reports(spark, data_dir))


def unreadable_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each system's amounts and times are unreadable, such as a decimal comma."""
    return profiling.summarize_parse_errors(_read_reports(spark, data_dir))


def source_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized source names that are likely aliases of another system."""
    return profiling.find_source_aliases(_read_reports(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows dropped by deduplication, plus cross-source and cross-run duplicates."""
    return profiling.duplicate_audit(_read_reports(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, future-dated and undated rows per run and system."""
    return profiling.count_late_arrivals(_read_reports(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each system's distinct event count, per run and cumulatively."""
    return sketches.estimate_distinct_events(_read_reports(spark, data_dir))


def approx_hot_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as placeholder or resent IDs, with roughly 1% or more of a run's rows."""
    return sketches.find_hot_event_ids(_read_reports(spark, data_dir))


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_events")


def _read_cleaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(_read_reports(spark, data_dir))


def _find_issues(spark: SparkSession, data_dir: str, *applied: rules.Rule) -> DataFrame:
    return rules.find_issues(_read_cleaned_reports(spark, data_dir), applied).drop(
        "rule_set", "detected_at"
    )
