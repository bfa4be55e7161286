"""Streaming reports that are updated incrementally as rows arrive.

Late rows must always be counted, so these streams have no watermark. They keep one state row per
system and day, except for reconciliation, whose larger state is stored on disk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from crosstally.functions.fields import empty_as_null
from crosstally.functions.numbers import finite_or_null
from crosstally.operators import divergence, health, rules
from crosstally.operators.alerts import alert_severity
from crosstally.operators.cleaning import cast_reports
from crosstally.operators.reconciliation import get_identified_reports, report_version
from crosstally.streaming.job import StateSize, StreamJob
from crosstally.streaming.tables import KeyedTable
from crosstally.support.frames import cached, collect_distinct_dates, quoted

# Maps each violation count column to its built-in rule.
RULE_COUNTERS = {
    "negative_values": rules.NEGATIVE_VALUE,
    "missing_ids": rules.MISSING_ID,
    "missing_sources": rules.MISSING_SOURCE,
    "outlier_values": rules.OUTLIER_VALUE,
    "missing_times": rules.MISSING_TIME,
}


class ReportStream(StreamJob):
    """A streaming aggregation that upserts its changed rows after every micro-batch."""

    state = StateSize.SMALL
    schema: str
    keys: Sequence[str]

    @property
    def report(self) -> KeyedTable:
        """The table that stores the report."""
        return KeyedTable(self.spark, f"{self.root}/report", self.schema, self.keys)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.report.update(batch, batch_id)

    def read(self) -> DataFrame:
        return self.report.read()


class IssueCountStream(ReportStream):
    """Counts rule violations in raw reports per run and system, before deduplication."""

    schema = f"""
        execution_date date, source_system string, row_count bigint,
        {", ".join(f"{name} bigint" for name in RULE_COUNTERS)},
        issues_count bigint, alert_severity string
    """
    keys = ("execution_date", "source_system")

    def plan(self, stream: DataFrame) -> DataFrame:
        violation_counts = (
            count_if(rules.violates_rule(i)).alias(name)
            for i, name in enumerate(RULE_COUNTERS)
        )
        return (
            rules.evaluate_rules(cast_reports(stream), list(RULE_COUNTERS.values()))
            .groupBy(
                "execution_date", empty_as_null("source_system").alias("source_system")
            )
            .agg(count("*").alias("row_count"), *violation_counts)
            .withColumn("issues_count", expr(" + ".join(RULE_COUNTERS)))
            .withColumn("alert_severity", alert_severity(col("issues_count")))
        )


class HealthStream(ReportStream):
    """Computes the daily health report from a stream of silver rows."""

    schema = """
        source_system string, event_date date, record_count bigint, avg_value double,
        min_value double, max_value double, negative_count bigint, outlier_count bigint,
        issues_pct double, health_status string
    """
    keys = health.SOURCE_DAY

    def plan(self, stream: DataFrame) -> DataFrame:
        return health.daily_health(stream)


class DivergenceStream(ReportStream):
    """Computes the divergence report from a stream of silver rows.

    The stream maintains the daily means. Each batch compares the means for the dates it changed,
    and deletes any pairs on those dates that no longer diverge.
    """

    schema = """
        event_date date, system_a string, system_b string, avg_a double, avg_b double,
        absolute_diff double, pct_diff double
    """
    keys = ("event_date", *divergence.PAIR)

    def __init__(
        self, spark: SparkSession, root: str, tolerance: float = divergence.TOLERANCE
    ) -> None:
        super().__init__(spark, root)
        self.tolerance = tolerance
        means_schema = "source_system string, event_date date, avg double"
        self.means = KeyedTable(spark, f"{root}/means", means_schema, health.SOURCE_DAY)

    def plan(self, stream: DataFrame) -> DataFrame:
        return divergence.daily_means(stream).drop("valid_avg")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as changed_means:
            self.means.update(changed_means, batch_id)
            date_filter = col("event_date").isin(
                collect_distinct_dates(changed_means, "event_date")
            )
        pairs = divergence.find_divergent_pairs(
            self.means.read().filter(date_filter), self.tolerance
        )
        existing_keys = (
            self.report.read(before=batch_id).filter(date_filter).select(*self.keys)
        )
        changes = pairs.join(existing_keys, list(self.keys), "full")
        self.report.update(changes, batch_id, withdrawn=isnull("absolute_diff"))


class ReconciliationStream(ReportStream):
    """Finds events where two systems' latest reports disagree, from a stream of raw reports.

    Reconciled events stay in state because a late correction can introduce a new mismatch.
    """

    state = StateSize.LARGE
    keys = ("event_id",)

    def __init__(
        self, spark: SparkSession, root: str, systems: tuple[str, str] = ("crm", "erp")
    ) -> None:
        super().__init__(spark, root)
        self.systems = systems
        system_fields = (
            f"{quoted(s + '_value')} double, {quoted(s + '_ts')} timestamp"
            for s in systems
        )
        self.schema = f"event_id string, difference string, {', '.join(system_fields)}"

    def plan(self, stream: DataFrame) -> DataFrame:
        source = col("source_system")
        left = col("one")
        right = col("other")
        left_system, right_system = self.systems
        is_mismatch = finite_or_null(left["metric_value"]) != finite_or_null(
            right["metric_value"]
        )
        difference = (
            when(right.isNull(), f"only_{left_system}")
            .when(left.isNull(), f"only_{right_system}")
            .when(is_mismatch.isNull(), "unusable_value")
            .when(is_mismatch, "value_differs")
        )
        return (
            get_identified_reports(stream)
            .filter(source.isin(*self.systems))
            .groupBy("event_id")
            .agg(
                F.max(when(source == left_system, report_version())).alias("one"),
                F.max(when(source == right_system, report_version())).alias("other"),
            )
            .select(
                "event_id",
                difference.alias("difference"),
                left["metric_value"].alias(f"{left_system}_value"),
                left["event_ts"].alias(f"{left_system}_ts"),
                right["metric_value"].alias(f"{right_system}_value"),
                right["event_ts"].alias(f"{right_system}_ts"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.report.update(batch, batch_id, withdrawn=isnull("difference"))
