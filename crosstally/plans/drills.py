"""Fault injection drills that verify a job recovers on restart."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from crosstally.plans.backfill import run_backfill
from crosstally.plans.daily import DailyJob, RunReport
from crosstally.runs import Run
from crosstally.sources.outbox import Outbox

logger = logging.getLogger(__name__)


class SimulatedOutageError(ConnectionError):
    """Raised by a drill to simulate an outage."""


@dataclass(frozen=True)
class _FailingOutbox(Outbox):
    down_on: Sequence[date]

    def publish(self, messages: DataFrame, runs: Sequence[Run]) -> None:
        if outage_days := {run.execution_date for run in runs} & set(self.down_on):
            raise SimulatedOutageError(
                f"restart drill: the outbox refuses the alert of {min(outage_days)}"
            )
        super().publish(messages, runs)


def with_alert_outage(job: DailyJob, days: Sequence[date]) -> DailyJob:
    """Return a copy of the job that fails on ``days`` after writing silver and before alerting."""
    return replace(job, outbox=_FailingOutbox(job.outbox.spark, job.outbox.root, days))


def backfill_with_restart(
    job: DailyJob, days: Sequence[date], progress_path: str
) -> list[RunReport]:
    """Run a backfill that fails before its last day's alert, then resume it from the checkpoint."""
    failing_job = with_alert_outage(job, sorted(days)[-1:])
    try:
        run_backfill(failing_job, days, progress_path=progress_path)
    except SimulatedOutageError as error:
        logger.warning("starting the backfill again after: %s", error)
    return run_backfill(job, days, progress_path=progress_path)
