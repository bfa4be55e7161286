"""A data quality gate that publishes only the rows with no rule violations."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from crosstally.functions.fields import empty_as_null
from crosstally.operators.rules import (
    BUILT_IN_RULES,
    Rule,
    count_violations,
    get_violated_rule_ids,
    evaluate_rules,
    find_issues,
)
from crosstally.schemas import CRITICAL, LINE_DETAILS_SCHEMA, SILVER_SCHEMA
from crosstally.sources import parquet
from crosstally.support import files
from crosstally.support.frames import count_rows_by_key

_ROW_SCHEMA = f"""
    {SILVER_SCHEMA}, {LINE_DETAILS_SCHEMA}, broken_rule_ids array<string>, critical boolean, execution_date date
"""
_PARTITION_COLUMNS = ("status", "execution_date")
_PUBLISHED, _HELD = "published", "held"


@dataclass(frozen=True)
class QualityGate:
    """Splits rows into ``<root>/status=published`` and ``<root>/status=held`` in a single write."""

    spark: SparkSession
    root: str
    rules: Sequence[Rule] = BUILT_IN_RULES

    def sort_out(self, cleaned_df: DataFrame, days: Sequence[date]) -> None:
        """Publish valid rows and hold invalid ones, overwriting the given runs' partitions."""
        evaluated_df = evaluate_rules(cleaned_df, self.rules).withColumns(
            {
                "status": when(count_violations(self.rules) == 0, _PUBLISHED).otherwise(
                    _HELD
                ),
                "broken_rule_ids": get_violated_rule_ids(self.rules),
                "critical": count_violations(self.rules, CRITICAL) > 0,
            }
        )
        output_df = parquet.rebalance_by_partition(
            evaluated_df.drop("verdicts"), _PARTITION_COLUMNS
        )
        owned_partitions = [
            {"status": status, "execution_date": day}
            for status in (_PUBLISHED, _HELD)
            for day in days
        ]
        parquet.overwrite_owned_partitions(
            output_df, self.root, _PARTITION_COLUMNS, owned_partitions
        )

    def published(self) -> DataFrame:
        """Return the rows with no rule violations."""
        return self._read(_PUBLISHED).drop("broken_rule_ids", "critical")

    def held(self) -> DataFrame:
        """Return the invalid rows, with ``broken_rule_ids`` and a ``critical`` violation flag."""
        return self._read(_HELD)

    def audit(self) -> DataFrame:
        """Count both tables' rows per run and source system, and revalidate the published rows."""
        published_df, held_df = (
            df.withColumn("source_system", empty_as_null("source_system"))
            for df in (self.published(), self.held())
        )
        return count_rows_by_key(
            ["execution_date", "source_system"],
            published_rows=published_df,
            held_rows=held_df,
            critical_rows=held_df.filter("critical"),
            recheck_issues=find_issues(published_df, self.rules),
        )

    def _read(self, status: str) -> DataFrame:
        partition_path = files.build_partition_path(self.root, {"status": status})
        return parquet.read_or_empty(self.spark, _ROW_SCHEMA, partition_path)
