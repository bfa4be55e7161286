"""The daily job: ingest a day's raw data, quarantine malformed lines, write silver and alert."""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from crosstally.operators import alerts, cleaning, issues, lines, rule_catalog
from crosstally.operators.rules import BUILT_IN_RULES, Rule
from crosstally.runs import Run, get_run_source
from crosstally.schemas import ALL_SOURCES
from crosstally.session import configure
from crosstally.sources.outbox import Outbox
from crosstally.sources.raw import RawFeed
from crosstally.sources.silver import RunPartitionedStore, BaseSilverStore
from crosstally.support.frames import cached, create_literal_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport(Run):
    """Row and issue counts for a run. Only rules with violations are listed."""

    rejected_lines: int = 0
    rows_read: int = 0
    silver_rows: int = 0
    issues_by_rule: Mapping[str, int] = field(default_factory=dict)

    @property
    def issues_count(self) -> int:
        """The total number of violations, one per silver row and violated rule."""
        return sum(self.issues_by_rule.values())

    def __str__(self) -> str:
        return (
            f"{self.execution_date} ({self.source}): {self.rejected_lines} lines rejected, "
            f"{self.rows_read} rows read, {self.silver_rows} stored, "
            f"{self.issues_count} issues {dict(self.issues_by_rule)}"
        )


@dataclass(frozen=True)
class DailyJob:
    """The daily job, with the storage locations and options shared by all its runs.

    ``any_spelling`` makes a single-system run match the system name ignoring case and padding.
    ``keep_null_ids`` keeps every report with a null id instead of only the latest one.
    ``epoch_times`` parses numeric JSON timestamps as Unix epoch seconds.
    """

    name: str
    feed: RawFeed
    silver: BaseSilverStore
    outbox: Outbox
    rules: Sequence[Rule] = BUILT_IN_RULES
    any_spelling: bool = False
    keep_null_ids: bool = False
    epoch_times: bool = False

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        name: str,
        raw_path: str,
        silver_path: str,
        alert_path: str,
        *,
        layout: type[BaseSilverStore] = RunPartitionedStore,
        **options,
    ) -> Self:
        """Create a job from raw, silver and alert paths. ``layout`` is the silver store class."""
        configure(spark)
        silver = layout(spark, silver_path)
        return cls(
            name, RawFeed(spark, raw_path), silver, Outbox(spark, alert_path), **options
        )

    def run(self, day: date, source: str = ALL_SOURCES, **run_metadata) -> RunReport:
        """Process one day for one or all systems, overwriting its previous output.

        To retry a run without a duplicate alert, pass its ``run_id`` and ``started_at``.
        """
        return self.run_together([Run(day, source, **run_metadata)])[0]

    def run_together(self, runs: Sequence[Run]) -> list[RunReport]:
        """Execute runs for different days as a single batch.

        Failures propagate. Alerts are written last, so a failure never leaves an alert for rows
        that are missing from silver.
        """
        reports = self.store_silver(runs)
        self.store_alerts(reports)
        return reports

    def store_silver(self, runs: Sequence[Run]) -> list[RunReport]:
        """Run the first step: quarantine, clean, validate and write to silver.

        A rule that raises an error on a row is logged, and flags nothing in that row's run.
        """
        with self.ingest(runs) as (cleaned, rejected_counts):
            results_by_day = self._findings(
                cleaned, [run.execution_date for run in runs]
            )
            self.silver.replace(cleaned, runs, any_spelling=self.any_spelling)
        return [
            _report(
                run,
                rejected_counts[run.execution_date],
                *results_by_day[run.execution_date],
            )
            for run in runs
        ]

    def store_alerts(self, reports: Sequence[RunReport]) -> None:
        """Run the second step: publish one alert per run with issues."""
        counts = [
            (report.execution_date, report.source, report.issues_count)
            for report in reports
        ]
        schema = "execution_date date, source string, issues_count bigint"
        runs_df = create_literal_df(self.outbox.spark, schema, counts)
        alerts_df = alerts.build_alerts(runs_df, col("source"))
        self.outbox.publish(alerts.with_messages(alerts_df), reports)
        for report in reports:
            logger.info("%s finished %s", self.name, report)

    @contextmanager
    def ingest(
        self, runs: Sequence[Run]
    ) -> Iterator[tuple[DataFrame, dict[date, int]]]:
        """Quarantine the malformed lines; yield the cleaned rows and each day's reject count.

        The feed is read once. Only the deduplicated and rejected lines are cached, until the
        context exits.
        """
        days = [run.execution_date for run in runs]
        if len(set(days)) < len(days):
            raise ValueError("runs of the same day cannot share a pass")
        parsed_df = lines.parse_lines(
            self.feed.read_lines(days), epoch_times=self.epoch_times
        )
        should_keep = ~col("accepted") | cleaning.is_selected(
            get_run_source(runs), self.any_spelling
        )
        now = max((run.started_at for run in runs), default=None)
        with cached(
            lines.deduplicate_lines(parsed_df.filter(should_keep), self.keep_null_ids)
        ) as latest_df:
            rejected_counts = self.feed.quarantine(
                lines.rejected_lines(latest_df), days
            )
            yield lines.silver_rows(latest_df, now), rejected_counts

    def run_store(self, operation: str) -> RunPartitionedStore:
        """Return the silver store, which multi-run operations require to be partitioned by run."""
        if not isinstance(self.silver, RunPartitionedStore):
            raise ValueError(
                f"{operation} needs the per-run layout, or days would erase each other"
            )
        return self.silver

    def _findings(
        self, cleaned: DataFrame, days: Sequence[date]
    ) -> dict[date, tuple[Row | None, Sequence[Rule]]]:
        """Return each day's totals and applied rules. A rule is skipped only on the days it fails."""
        if len(days) > 1:
            with suppress(*rule_catalog.SPARK_ERRORS):
                totals = _collect_daily_totals(cleaned, self.rules)
                return {day: (totals.get(day), self.rules) for day in days}
        results_by_day = {}
        for day in days:
            day_df = cleaned.filter(col("execution_date") == day)
            totals, rules = rule_catalog.run_skipping_failed_rules(
                partial(_collect_daily_totals, day_df), day_df, self.rules
            )
            results_by_day[day] = totals.get(day), rules
        return results_by_day


def _collect_daily_totals(cleaned: DataFrame, rules: Sequence[Rule]) -> dict[date, Row]:
    daily_totals = issues.aggregate_totals(cleaned, ["execution_date"], rules).collect()
    return {row.execution_date: row for row in daily_totals}


def _report(
    run: Run, rejected_lines: int, totals: Row | None, rules: Sequence[Rule]
) -> RunReport:
    report = RunReport(**asdict(run), rejected_lines=rejected_lines)
    if totals is None:
        return report
    violation_counts = Counter()
    for rule, count in zip(rules, totals.per_rule, strict=True):
        if count:
            violation_counts[rule.rule_id] += count
    row_counts = {"rows_read": totals.rows_read, "silver_rows": totals.silver_rows}
    return replace(report, **row_counts, issues_by_rule=dict(violation_counts))


def run_daily(
    spark: SparkSession,
    job_name: str,
    raw_path: str,
    silver_path: str,
    alert_path: str,
    execution_date: date,
    source: str = ALL_SOURCES,
    **options,
) -> RunReport:
    """Run the daily job once; ``options`` are passed to :meth:`DailyJob.from_paths`."""
    job = DailyJob.from_paths(
        spark, job_name, raw_path, silver_path, alert_path, **options
    )
    return job.run(execution_date, source)
