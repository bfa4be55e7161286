"""Process a table of run requests for the daily job."""

import logging
from collections import defaultdict
from itertools import zip_longest

from pyspark.sql import DataFrame

from crosstally.plans.backfill import DAYS_PER_PASS, batch_days
from crosstally.plans.daily import DailyJob, RunReport
from crosstally.runs import Run

logger = logging.getLogger(__name__)


def run_requests(
    job: DailyJob, requests_df: DataFrame
) -> tuple[list[RunReport], list[int]]:
    """Run the job for each request and return the run reports and the failed request ids.

    A request fails, without stopping the others, if its ``date_arg`` has no raw folder. Each run
    takes its request's id and timestamp, so retries do not duplicate alerts. Requests for one day
    run in order of time, then id. Requests for different days are independent and are batched.
    """
    job.run_store("a table of requests")
    available_days = {day.isoformat(): day for day in job.feed.days()}
    runs_by_day, failed_ids = defaultdict(list), []
    for request in (
        requests_df.orderBy("requested_at", "request_id").toArrow().to_pylist()
    ):
        if day := available_days.get(request["date_arg"]):
            run_metadata = {
                "run_id": request["request_id"],
                "started_at": request["requested_at"],
            }
            runs_by_day[day].append(Run(day, request["source_arg"], **run_metadata))
        else:
            logger.error(
                "request %(request_id)d failed: no raw folder for %(date_arg)r", request
            )
            failed_ids.append(request["request_id"])

    reports = []
    for next_runs in zip_longest(*runs_by_day.values()):
        next_run_by_day = {run.execution_date: run for run in next_runs if run}
        for batch in batch_days(job.feed, sorted(next_run_by_day), DAYS_PER_PASS):
            reports += job.run_together([next_run_by_day[day] for day in batch])
    return reports, failed_ids
