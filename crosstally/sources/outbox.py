"""Outbox of alert messages awaiting delivery, partitioned by run."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from crosstally.runs import Run
from crosstally.schemas import ALERT_FIELDS
from crosstally.sources import parquet
from crosstally.support.frames import create_literal_df

_RUN_SCHEMA = (
    "execution_date string, source_system string, run_id bigint, started_at timestamp"
)
_ROW_SCHEMA = f"""
    {_RUN_SCHEMA}, event string, issues_count bigint, severity string, subject string, message string
"""
_MESSAGE_COLUMNS = (*ALERT_FIELDS, "subject", "message")
_RUN_ARGUMENT_COLUMNS = ["execution_date", "source_system"]


@dataclass(frozen=True)
class Outbox:
    """One row per run, with its message if any, in ``<root>/execution_date=<day>/run_id=<id>/``."""

    spark: SparkSession
    root: str

    def publish(self, messages_df: DataFrame, runs: Sequence[Run]) -> None:
        """Write messages for runs with distinct dates. A retried run overwrites its own partition."""
        run_rows = [
            (str(run.execution_date), run.source, run.run_id, run.started_at)
            for run in runs
        ]
        outbox_df = create_literal_df(self.spark, _RUN_SCHEMA, run_rows).join(
            messages_df, _RUN_ARGUMENT_COLUMNS, "left"
        )
        parquet.overwrite_partitions(outbox_df, self.root, ["execution_date", "run_id"])

    def read(self) -> DataFrame:
        """Return the latest run's message per date and source. A rerun with no alert clears it."""
        latest_message = max_by(
            struct(*_MESSAGE_COLUMNS), struct("started_at", "run_id")
        ).alias("latest")
        latest_df = (
            self._rows()
            .groupBy(*_RUN_ARGUMENT_COLUMNS)
            .agg(latest_message)
            .select("latest.*")
        )
        return latest_df.filter("message IS NOT NULL")

    def read_all(self) -> DataFrame:
        """Return every run's message for delivery, with ``run_id`` and ``started_at``."""
        return (
            self._rows()
            .filter("message IS NOT NULL")
            .select(*_MESSAGE_COLUMNS, "run_id", "started_at")
        )

    def _rows(self) -> DataFrame:
        return parquet.read_or_empty(self.spark, _ROW_SCHEMA, self.root)
