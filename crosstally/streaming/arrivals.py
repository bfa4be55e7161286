"""Run streaming jobs on a directory of Parquet files, in arrival order where required."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    percentile_approx,
    size,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from crosstally.sources import parquet
from crosstally.sources.tables import BATCH_BYTES, create_stream_reader
from crosstally.streaming.job import StreamJob
from crosstally.support import files


def run_file_stream(
    job: StreamJob,
    input_path: str,
    schema: StructType | str,
    *,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> None:
    """Run ``job`` on the files available in ``input_path``, or indefinitely at interval ``every``.

    The batch size does not affect the result.
    """
    reader = create_stream_reader(
        job.spark, schema, None if job.arrival else batch_bytes
    )
    consumer = _ArrivalOrderedJob(job, batch_bytes) if job.arrival else job
    consumer.catch_up(reader.parquet(input_path), every)


def assign_deliveries(df: DataFrame, arrival: Column, num_deliveries: int) -> DataFrame:
    """Add a ``delivery`` column that buckets rows by approximate quantiles of numeric ``arrival``."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = (
        quantiles
        and df.select(
            percentile_approx(arrival, quantiles, 100 * num_deliveries)
        ).first()[0]
    )
    delivery_id = (
        size(F.filter(lit(bounds), lambda bound: arrival > bound)) if bounds else lit(0)
    )
    return df.withColumn("delivery", delivery_id)


def move_staged_deliveries(
    spark: SparkSession, staging_path: str, inbox_path: str
) -> Iterator[int]:
    """Move staged deliveries to the inbox in order, yielding each delivery ID after its move."""
    delivery_ids = (
        int(path.rpartition("=")[2])
        for path in files.find(spark, staging_path, "delivery=*")
    )
    for delivery_id in sorted(delivery_ids):
        files.move(
            spark,
            f"{staging_path}/delivery={delivery_id}",
            f"{inbox_path}/delivery={delivery_id}",
        )
        yield delivery_id


class _ArrivalOrderedJob(StreamJob):
    """Reads all available files and forwards their rows to another job in arrival-ordered batches.

    Files overlap in arrival time, so batching by file would break the ordering. Re-batching the
    rows needs no shuffle or cache, so a backlog of any size can be processed at once.
    """

    def __init__(self, job: StreamJob, batch_bytes: int) -> None:
        super().__init__(job.spark, f"{job.root}/arrivals")
        self.job, self.batch_bytes = job, batch_bytes

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "file", struct("_metadata.file_path", "_metadata.file_size")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.drop("file")
        staging_path = f"{self.root}/cut/{batch_id}"
        inbox_path = f"{self.root}/inbox"
        # A retried batch resumes with the deliveries that have not been forwarded yet.
        if not parquet.is_complete(self.spark, staging_path):
            files_df = batch_df.select("file").distinct()
            file_count, total_bytes = files_df.agg(
                count("*"), F.sum("file.file_size")
            ).first()
            num_deliveries = min(
                file_count, ceil((total_bytes or 0) / self.batch_bytes)
            )
            deliveries_df = assign_deliveries(
                df, unix_micros(self.job.arrival), num_deliveries
            )
            parquet.overwrite_folder(deliveries_df, staging_path, ["delivery"])
        elif files.exists(self.spark, inbox_path):
            self._hand_over(inbox_path, df.schema)
        for _ in move_staged_deliveries(
            self.spark, staging_path, f"{inbox_path}/backlog={batch_id}"
        ):
            self._hand_over(inbox_path, df.schema)

    def read(self) -> DataFrame:
        return self.job.read()

    def _hand_over(self, inbox_path: str, schema: StructType) -> None:
        reader = create_stream_reader(self.spark, schema, None).option(
            "recursiveFileLookup", True
        )
        self.job.catch_up(reader.parquet(inbox_path))
