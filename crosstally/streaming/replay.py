"""Replay a stored table through a streaming job to bootstrap its state or test restart recovery.

The table is split into deliveries of roughly equal size, in arrival order. After each one
lands, the job resumes from its checkpoint, processes the delivery and stops.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from crosstally.sources.raw import RawFeed, to_file_lines
from crosstally.streaming.arrivals import (
    run_file_stream,
    move_staged_deliveries,
    assign_deliveries,
)
from crosstally.streaming.job import StreamJob
from crosstally.support.scratch import new_scratch_path

DEFAULT_NUM_DELIVERIES = 3


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival: Column,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Stream ``df`` as Parquet files ordered by the integer column ``arrival``, then finish the job.

    Rows with equal ``arrival`` are kept in the same delivery only if the job requires arrival order.
    """
    spark = job.spark
    staging_path = new_scratch_path(spark, "staged")
    inbox_path = new_scratch_path(spark, "inbox")
    order_key = arrival if job.arrival else _add_tiebreaker(arrival)
    assign_deliveries(df, order_key, num_deliveries).write.partitionBy(
        "delivery"
    ).parquet(staging_path)
    for _ in move_staged_deliveries(spark, staging_path, inbox_path):
        run_file_stream(job, f"{inbox_path}/*", df.schema)
    job.finish()


def replay_lines(
    job: StreamJob, lines_df: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> None:
    """Stream raw lines as date-partitioned JSON Lines files, then finish the job."""
    spark = job.spark
    staging_path = new_scratch_path(spark, "staged")
    inbox_path = new_scratch_path(spark, "inbox")
    deliveries_df = assign_deliveries(
        lines_df, _add_tiebreaker(unix_date("execution_date")), num_deliveries
    )
    to_file_lines(deliveries_df, "delivery").write.partitionBy(
        "delivery", "event_date"
    ).text(staging_path)
    for _ in move_staged_deliveries(spark, staging_path, inbox_path):
        job.catch_up(RawFeed(spark, inbox_path).stream_lines())
    job.finish()


def _add_tiebreaker(arrival: Column) -> Column:
    return arrival + F.hash("*") / 2**32
