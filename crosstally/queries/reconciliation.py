"""Event-level reconciliation of raw reports across source systems."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import bridge, matching, reconciliation
from crosstally.sources.tables import read_table


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report per event and source system across all runs."""
    return reconciliation.get_latest_reports(_read_reports(spark, data_dir))


def event_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose latest reported amounts differ between systems."""
    return reconciliation.find_value_mismatches(latest_reports(spark, data_dir))


def missing_counterparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events reported by some but not all of crm, erp and billing."""
    return reconciliation.find_missing_counterparts(_read_reports(spark, data_dir))


def system_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared events and matching amounts for each pair of systems."""
    return reconciliation.compute_pair_agreement(latest_reports(spark, data_dir))


def outvoted_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each system disagrees with the majority amount for an event."""
    return reconciliation.count_majority_disagreements(latest_reports(spark, data_dir))


def reconciliation_bridge(
    spark: SparkSession, data_dir: str, system_a: str = "crm", system_b: str = "erp"
) -> DataFrame:
    """Break down the gap in two systems' daily totals by missing events, timing and amounts."""
    return bridge.daily_bridge(latest_reports(spark, data_dir), system_a, system_b)


def match_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing event IDs from other systems' reports with the same amount within one hour."""
    return matching.match_missing_ids(_read_reports(spark, data_dir))


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history per event and system, with each version's validity interval."""
    return reconciliation.build_version_history(_read_reports(spark, data_dir))


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_events")
