"""A test data lake with synthetic JSON Lines input for the daily job."""

import json
from pathlib import Path

from crosstally.plans.daily import DailyJob
from tests.rows import day


def make_raw_line(
    event_id, source="crm", value=10, time="2025-05-01T10:00:00Z", **extra
) -> str:
    fields = {"event_id": event_id, "source_system": source, "metric_value": value}
    return json.dumps(fields | {"event_ts": time} | extra)


FIRST_DAY_LINES = [
    make_raw_line("a", "CRM", 40, currency="EUR"),
    make_raw_line("b", "crm", 1),
    make_raw_line("b", "erp", -20, "2025-05-01T11:00:00Z"),
    make_raw_line(None, "erp", 30),
    make_raw_line("c", "", 3e6, None),
    '{"event_id": "cut off',
    "",
]


class Lake:
    """The raw, silver and alerts directories for a single test."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.paths = [str(root / name) for name in ("raw", "silver", "alerts")]
        self.job = self.job_with()

    def job_with(self, **options) -> DailyJob:
        return DailyJob.from_paths(self.spark, "test", *self.paths, **options)

    def deliver(self, run: int, *lines: str) -> None:
        partition_dir = self.root / "raw" / f"event_date={day(run)}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "part.jsonl").write_text("\n".join(lines))

    def rows(self):
        return self.job.silver.read().select(
            "execution_date", "event_id", "source_system"
        )

    def alerts(self):
        return self.job.outbox.read().select(
            "execution_date", "source_system", "issues_count"
        )
