"""A persisted health report, refreshed incrementally from new runs without rescanning silver."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.types import StructType

from crosstally.operators.health import (
    SOURCE_DAY,
    daily_totals,
    health_status,
    rounded_mean,
)
from crosstally.sources import parquet
from crosstally.support.frames import join_null_safe
from crosstally.support.scratch import materialize

_TOTALS_SCHEMA = """
    source_system string, event_date date, record_count bigint, value_count bigint,
    value_sum double, negative_count bigint, outlier_count bigint, run string
"""
_REPORT_SCHEMA = """
    source_system string, event_date date, record_count bigint, avg_value double,
    negative_count bigint, outlier_count bigint, health_status string, previous_status string,
    refreshed boolean
"""
_HISTORY = "history"


@dataclass(frozen=True)
class StoredHealthReport:
    """A health report stored in ``<root>/report``, with per-run aggregates in ``<root>/totals``.

    Reapplying a run replaces its aggregates, so it is never double-counted.
    """

    spark: SparkSession
    root: str

    def start(self, silver_df: DataFrame) -> None:
        """Initialize the report from the existing silver rows."""
        self._refresh(silver_df.withColumn("run", lit(_HISTORY)), [_HISTORY])

    def apply(self, cleaned_df: DataFrame, days: Sequence[date]) -> None:
        """Aggregate the cleaned rows of the given runs and update only the affected groups.

        These groups are marked ``refreshed``; ``previous_status`` is their status excluding the runs.
        """
        runs_df = cleaned_df.withColumn("run", col("execution_date").cast("string"))
        self._refresh(runs_df, [day.isoformat() for day in days])

    def read(self) -> DataFrame:
        """Return the current report."""
        return (
            self._report()
            .filter("record_count > 0")
            .to(StructType.fromDDL(_REPORT_SCHEMA))
        )

    def _refresh(self, df: DataFrame, runs: Sequence[str]) -> None:
        totals_path = f"{self.root}/totals"
        totals_df = daily_totals(df, also_by=["run"]).to(
            StructType.fromDDL(_TOTALS_SCHEMA)
        )
        incoming_df = materialize(totals_df, "run-totals")
        stored_df = parquet.read_or_empty(self.spark, _TOTALS_SCHEMA, totals_path)
        changed_df = materialize(
            _recompute_affected_groups(stored_df, incoming_df, runs), "changed-groups"
        )
        affected_df = self._report().join(changed_df, "event_date", "semi")
        updated_df = join_null_safe(
            affected_df, changed_df, SOURCE_DAY, "anti"
        ).unionByName(changed_df)

        # Write the totals last, so a retry after a failure between writes computes the same changes.
        by_date_df = parquet.rebalance_by_partition(updated_df, ["event_date"])
        parquet.overwrite_partitions(by_date_df, f"{self.root}/report", ["event_date"])
        by_run_df = parquet.rebalance_by_partition(incoming_df, ["run"])
        parquet.overwrite_owned_partitions(
            by_run_df, totals_path, ["run"], [{"run": run} for run in runs]
        )

    def _report(self) -> DataFrame:
        return parquet.read_or_empty(self.spark, _REPORT_SCHEMA, f"{self.root}/report")


def _recompute_affected_groups(
    stored_df: DataFrame, incoming_df: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Recompute the groups with old or new rows from ``runs``; emptied groups get a count of 0."""
    is_new = col("is_new")
    is_other_run = ~col("run").isin(list(runs))
    in_current = is_new | is_other_run
    in_previous = is_other_run | (is_new & (col("run") == _HISTORY))

    def sum_if(name: str, condition: Column = in_current) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    def compute_status(condition: Column) -> Column:
        return health_status(
            sum_if("negative_count", condition), sum_if("record_count", condition)
        )

    return (
        stored_df.withColumn("is_new", lit(False))
        .unionByName(incoming_df.withColumn("is_new", lit(True)))
        .groupBy(*SOURCE_DAY)
        .agg(
            sum_if("record_count").alias("record_count"),
            rounded_mean(sum_if("value_sum"), sum_if("value_count")).alias("avg_value"),
            sum_if("negative_count").alias("negative_count"),
            sum_if("outlier_count").alias("outlier_count"),
            compute_status(in_current).alias("health_status"),
            compute_status(in_previous).alias("previous_status"),
            bool_or(col("run") != _HISTORY).alias("refreshed"),
            bool_or(~is_other_run).alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )
