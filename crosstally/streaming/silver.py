"""Streaming ingestion of raw lines into the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import lines
from crosstally.plans.upsert import RunUpsertStore
from crosstally.sources.raw import QUARANTINE_SCHEMA
from crosstally.sources.silver import RunPartitionedStore
from crosstally.streaming.job import StreamJob
from crosstally.streaming.tables import BatchTable
from crosstally.support.frames import cached


class SilverStream(StreamJob):
    """Upserts each batch of lines into a silver store with the same layout as the daily job's.

    Each batch writes only its own latest records, as a delta. Deltas are compacted into the store's
    partitions once they have roughly doubled the size of the affected days, so a day is rewritten
    only a few times regardless of the batch count. :meth:`read` always includes pending deltas;
    the partitions alone are complete after :meth:`finish`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silver_path: str | None = None,
        *,
        epoch_times: bool = False,
    ) -> None:
        super().__init__(spark, root)
        self.epoch_times = epoch_times
        self.silver = RunUpsertStore(
            RunPartitionedStore(spark, silver_path or f"{root}/silver")
        )
        self.quarantine = BatchTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def plan(self, stream: DataFrame) -> DataFrame:
        return lines.parse_lines(stream, epoch_times=self.epoch_times)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(lines.deduplicate_lines(batch)) as deduped_df:
            self.quarantine.write(
                lines.rejected_lines(deduped_df).hint("rebalance"), batch_id
            )
            self.silver.add(lines.silver_rows(deduped_df))

    def finish(self) -> None:
        """Compact any pending deltas into the store's partitions."""
        self.silver.fold()

    def read(self) -> DataFrame:
        return self.silver.read()
