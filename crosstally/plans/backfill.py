"""Backfill of the daily job over multiple days."""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from crosstally.plans.daily import DailyJob, RunReport
from crosstally.runs import Run
from crosstally.schemas import ALL_SOURCES
from crosstally.sources import parquet
from crosstally.sources.raw import RawFeed
from crosstally.support.frames import create_literal_df

# The days in a batch share one scan and one shuffle. Capping their count and raw size limits how
# much is cached at once and how much work a failure loses.
DAYS_PER_PASS = 31
PASS_BYTES_PER_CORE = 2 * 1024**3

_REPORTS = """
    execution_date date, source string, run_id bigint, started_at timestamp,
    rejected_lines bigint, rows_read bigint, silver_rows bigint, issues_by_rule map<string, bigint>
"""


def run_backfill(
    job: DailyJob,
    days: Sequence[date],
    source: str = ALL_SOURCES,
    *,
    progress_path: str | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> list[RunReport]:
    """Run the job for each day and return the run reports in date order.

    If ``progress_path`` is set, each run is checkpointed there once its silver rows are written.
    Restarting with the same path only republishes the alerts of checkpointed runs, using their
    original ``run_id`` and ``started_at``. The batch size never affects the output.
    """
    job.run_store("a backfill")
    days = sorted(set(days))
    checkpoint = (
        BackfillCheckpoint(job.feed.spark, progress_path) if progress_path else None
    )
    reports_by_day = (
        {run.execution_date: run for run in checkpoint.read(source)}
        if checkpoint
        else {}
    )
    for batch in batch_days(job.feed, days, days_per_pass):
        if pending_days := [day for day in batch if day not in reports_by_day]:
            reports = job.store_silver([Run(day, source) for day in pending_days])
            if checkpoint:
                checkpoint.note(reports)
            reports_by_day.update(zip(pending_days, reports, strict=True))
        job.store_alerts([reports_by_day[day] for day in batch])
    return [reports_by_day[day] for day in days]


def batch_days(
    feed: RawFeed, days: Sequence[date], days_per_pass: int
) -> Iterator[list[date]]:
    """Group days, in order, into batches that fit the cluster. An oversized day gets its own batch."""
    max_bytes = PASS_BYTES_PER_CORE * feed.spark.sparkContext.defaultParallelism
    batch, batch_bytes = [], 0
    for day, day_bytes in feed.sizes(days).items():
        if batch and (
            len(batch) >= days_per_pass or batch_bytes + day_bytes > max_bytes
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(day)
        batch_bytes += day_bytes
    if batch:
        yield batch


@dataclass(frozen=True)
class BackfillCheckpoint:
    """Tracks the backfill runs whose silver rows have been written, with one report row per day."""

    spark: SparkSession
    root: str

    def note(self, reports: Sequence[RunReport]) -> None:
        """Append the reports as a single file so that the write is atomic."""
        reports_df = create_literal_df(
            self.spark, _REPORTS, [astuple(report) for report in reports]
        )
        reports_df.coalesce(1).write.mode("append").parquet(self.root)

    def read(self, source: str) -> list[RunReport]:
        """Return the checkpointed reports for the given ``source`` argument."""
        reports_df = parquet.read_or_empty(self.spark, _REPORTS, self.root)
        rows = (
            reports_df.filter(col("source") == source)
            .toArrow()
            .to_pylist(maps_as_pydicts="strict")
        )
        return [RunReport(**row) for row in rows]
